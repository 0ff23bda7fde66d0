-- Keys in two or more raw rows of one delivery, with distinct staged versions.
SELECT 'customer' AS table_name, customer_id, CAST(NULL AS BIGINT) AS application_id, received_at, count(*) AS copies, count(DISTINCT row(age, annual_income_amt, employment_length_yrs, employment_type, education_level, marital_status, dependents_count)) AS versions FROM customer_staged WHERE customer_id IS NOT NULL GROUP BY customer_id, received_at HAVING count(*) >= 2
UNION ALL
SELECT 'application' AS table_name, customer_id, application_id, received_at, count(*) AS copies, count(DISTINCT row(application_hour, application_dow, account_open_year, preferred_contact_method, referral_code, account_status_code, random_noise_1, login_sessions_count, customer_service_calls_count, has_mobile_app_flag, paperless_billing_flag, default_flag)) AS versions FROM application_staged WHERE customer_id IS NOT NULL AND application_id IS NOT NULL GROUP BY customer_id, application_id, received_at HAVING count(*) >= 2
UNION ALL
SELECT 'financial_profile' AS table_name, customer_id, CAST(NULL AS BIGINT) AS application_id, received_at, count(*) AS copies, count(DISTINCT row(monthly_income_amt, existing_monthly_debt_amt, loan_monthly_payment_amt, debt_to_income_ratio, debt_service_ratio, payment_to_income_ratio, credit_utilization_ratio, revolving_balance_amt, credit_usage_amt, available_credit_amt, total_monthly_debt_payment_amt, annual_debt_payment_amt, loan_to_annual_income_ratio, total_debt_amt, monthly_free_cash_flow_amt)) AS versions FROM financial_profile_staged WHERE customer_id IS NOT NULL GROUP BY customer_id, received_at HAVING count(*) >= 2
UNION ALL
SELECT 'loan' AS table_name, customer_id, CAST(NULL AS BIGINT) AS application_id, received_at, count(*) AS copies, count(DISTINCT row(loan_type, loan_amount_amt, loan_term_months, interest_rate_pct, loan_purpose, loan_to_value_ratio, origination_channel, loan_officer_id, marketing_campaign_code)) AS versions FROM loan_staged WHERE customer_id IS NOT NULL GROUP BY customer_id, received_at HAVING count(*) >= 2
UNION ALL
SELECT 'credit_profile' AS table_name, customer_id, CAST(NULL AS BIGINT) AS application_id, received_at, count(*) AS copies, count(DISTINCT row(credit_score, num_credit_accounts, oldest_credit_line_age_yrs, oldest_account_age_months, total_credit_limit_amt, num_delinquencies_2yrs, num_inquiries_6mo, recent_inquiry_count, num_public_records, num_collections, account_diversity_index)) AS versions FROM credit_profile_staged WHERE customer_id IS NOT NULL GROUP BY customer_id, received_at HAVING count(*) >= 2
UNION ALL
SELECT 'geography' AS table_name, customer_id, CAST(NULL AS BIGINT) AS application_id, received_at, count(*) AS copies, count(DISTINCT row(state, regional_unemployment_rate, regional_median_income_amt, regional_median_rent_amt, housing_price_index, cost_of_living_index, previous_zip_code)) AS versions FROM geography_staged WHERE customer_id IS NOT NULL GROUP BY customer_id, received_at HAVING count(*) >= 2
