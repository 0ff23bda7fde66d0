-- Per staging table and delivery: rows received, keys inserted and updated, rows rejected.
SELECT 'customer' AS target, d.received_at, d.rows_received, coalesce(i.inserted, 0) AS inserted, coalesce(a.applied, 0) - coalesce(i.inserted, 0) AS updated, coalesce(j.rejected, 0) AS rejected FROM (SELECT received_at, count(*) AS rows_received FROM customer_staged GROUP BY received_at) d LEFT JOIN (SELECT received_at, count(*) AS applied FROM (SELECT DISTINCT customer_id, received_at FROM customer_verdicts WHERE reason IS NULL) x GROUP BY received_at) a USING (received_at) LEFT JOIN (SELECT first_at AS received_at, count(*) AS inserted FROM (SELECT customer_id, min(received_at) AS first_at FROM customer_verdicts WHERE reason IS NULL GROUP BY customer_id) y GROUP BY first_at) i USING (received_at) LEFT JOIN (SELECT received_at, count(*) AS rejected FROM (SELECT DISTINCT customer_id, age, annual_income_amt, employment_length_yrs, employment_type, education_level, marital_status, dependents_count, received_at FROM customer_verdicts WHERE reason IS NOT NULL) z GROUP BY received_at) j USING (received_at)
UNION ALL
SELECT 'application' AS target, d.received_at, d.rows_received, coalesce(i.inserted, 0) AS inserted, coalesce(a.applied, 0) - coalesce(i.inserted, 0) AS updated, coalesce(j.rejected, 0) AS rejected FROM (SELECT received_at, count(*) AS rows_received FROM application_staged GROUP BY received_at) d LEFT JOIN (SELECT received_at, count(*) AS applied FROM (SELECT DISTINCT customer_id, application_id, received_at FROM application_verdicts WHERE reason IS NULL) x GROUP BY received_at) a USING (received_at) LEFT JOIN (SELECT first_at AS received_at, count(*) AS inserted FROM (SELECT customer_id, application_id, min(received_at) AS first_at FROM application_verdicts WHERE reason IS NULL GROUP BY customer_id, application_id) y GROUP BY first_at) i USING (received_at) LEFT JOIN (SELECT received_at, count(*) AS rejected FROM (SELECT DISTINCT customer_id, application_id, application_hour, application_dow, account_open_year, preferred_contact_method, referral_code, account_status_code, random_noise_1, login_sessions_count, customer_service_calls_count, has_mobile_app_flag, paperless_billing_flag, default_flag, received_at FROM application_verdicts WHERE reason IS NOT NULL) z GROUP BY received_at) j USING (received_at)
UNION ALL
SELECT 'financial_profile' AS target, d.received_at, d.rows_received, coalesce(i.inserted, 0) AS inserted, coalesce(a.applied, 0) - coalesce(i.inserted, 0) AS updated, coalesce(j.rejected, 0) AS rejected FROM (SELECT received_at, count(*) AS rows_received FROM financial_profile_staged GROUP BY received_at) d LEFT JOIN (SELECT received_at, count(*) AS applied FROM (SELECT DISTINCT customer_id, received_at FROM financial_profile_verdicts WHERE reason IS NULL) x GROUP BY received_at) a USING (received_at) LEFT JOIN (SELECT first_at AS received_at, count(*) AS inserted FROM (SELECT customer_id, min(received_at) AS first_at FROM financial_profile_verdicts WHERE reason IS NULL GROUP BY customer_id) y GROUP BY first_at) i USING (received_at) LEFT JOIN (SELECT received_at, count(*) AS rejected FROM (SELECT DISTINCT customer_id, monthly_income_amt, existing_monthly_debt_amt, loan_monthly_payment_amt, debt_to_income_ratio, debt_service_ratio, payment_to_income_ratio, credit_utilization_ratio, revolving_balance_amt, credit_usage_amt, available_credit_amt, total_monthly_debt_payment_amt, annual_debt_payment_amt, loan_to_annual_income_ratio, total_debt_amt, monthly_free_cash_flow_amt, received_at FROM financial_profile_verdicts WHERE reason IS NOT NULL) z GROUP BY received_at) j USING (received_at)
UNION ALL
SELECT 'loan' AS target, d.received_at, d.rows_received, coalesce(i.inserted, 0) AS inserted, coalesce(a.applied, 0) - coalesce(i.inserted, 0) AS updated, coalesce(j.rejected, 0) AS rejected FROM (SELECT received_at, count(*) AS rows_received FROM loan_staged GROUP BY received_at) d LEFT JOIN (SELECT received_at, count(*) AS applied FROM (SELECT DISTINCT customer_id, received_at FROM loan_verdicts WHERE reason IS NULL) x GROUP BY received_at) a USING (received_at) LEFT JOIN (SELECT first_at AS received_at, count(*) AS inserted FROM (SELECT customer_id, min(received_at) AS first_at FROM loan_verdicts WHERE reason IS NULL GROUP BY customer_id) y GROUP BY first_at) i USING (received_at) LEFT JOIN (SELECT received_at, count(*) AS rejected FROM (SELECT DISTINCT customer_id, loan_type, loan_amount_amt, loan_term_months, interest_rate_pct, loan_purpose, loan_to_value_ratio, origination_channel, loan_officer_id, marketing_campaign_code, received_at FROM loan_verdicts WHERE reason IS NOT NULL) z GROUP BY received_at) j USING (received_at)
UNION ALL
SELECT 'credit_profile' AS target, d.received_at, d.rows_received, coalesce(i.inserted, 0) AS inserted, coalesce(a.applied, 0) - coalesce(i.inserted, 0) AS updated, coalesce(j.rejected, 0) AS rejected FROM (SELECT received_at, count(*) AS rows_received FROM credit_profile_staged GROUP BY received_at) d LEFT JOIN (SELECT received_at, count(*) AS applied FROM (SELECT DISTINCT customer_id, received_at FROM credit_profile_verdicts WHERE reason IS NULL) x GROUP BY received_at) a USING (received_at) LEFT JOIN (SELECT first_at AS received_at, count(*) AS inserted FROM (SELECT customer_id, min(received_at) AS first_at FROM credit_profile_verdicts WHERE reason IS NULL GROUP BY customer_id) y GROUP BY first_at) i USING (received_at) LEFT JOIN (SELECT received_at, count(*) AS rejected FROM (SELECT DISTINCT customer_id, credit_score, num_credit_accounts, oldest_credit_line_age_yrs, oldest_account_age_months, total_credit_limit_amt, num_delinquencies_2yrs, num_inquiries_6mo, recent_inquiry_count, num_public_records, num_collections, account_diversity_index, received_at FROM credit_profile_verdicts WHERE reason IS NOT NULL) z GROUP BY received_at) j USING (received_at)
UNION ALL
SELECT 'geography' AS target, d.received_at, d.rows_received, coalesce(i.inserted, 0) AS inserted, coalesce(a.applied, 0) - coalesce(i.inserted, 0) AS updated, coalesce(j.rejected, 0) AS rejected FROM (SELECT received_at, count(*) AS rows_received FROM geography_staged GROUP BY received_at) d LEFT JOIN (SELECT received_at, count(*) AS applied FROM (SELECT DISTINCT customer_id, received_at FROM geography_verdicts WHERE reason IS NULL) x GROUP BY received_at) a USING (received_at) LEFT JOIN (SELECT first_at AS received_at, count(*) AS inserted FROM (SELECT customer_id, min(received_at) AS first_at FROM geography_verdicts WHERE reason IS NULL GROUP BY customer_id) y GROUP BY first_at) i USING (received_at) LEFT JOIN (SELECT received_at, count(*) AS rejected FROM (SELECT DISTINCT customer_id, state, regional_unemployment_rate, regional_median_income_amt, regional_median_rent_amt, housing_price_index, cost_of_living_index, previous_zip_code, received_at FROM geography_verdicts WHERE reason IS NOT NULL) z GROUP BY received_at) j USING (received_at)
