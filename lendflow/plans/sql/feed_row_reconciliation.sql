-- Per raw feed: raw, distinct and keyed rows against staged and rejected rows.
SELECT 'demographics' AS table_name, (SELECT count(*) FROM demographics) AS raw_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM demographics) d) AS distinct_rows, (SELECT count(*) FROM (SELECT DISTINCT "cust_id" FROM demographics WHERE "cust_id" IS NOT NULL) k) AS distinct_keys, (SELECT count(*) FROM customer_final) AS staged_rows, (SELECT count(*) FROM (SELECT DISTINCT customer_id, age, annual_income_amt, employment_length_yrs, employment_type, education_level, marital_status, dependents_count, received_at FROM customer_verdicts WHERE reason IS NOT NULL) r) AS rejected_rows
UNION ALL
SELECT 'application_metadata' AS table_name, (SELECT count(*) FROM application_metadata) AS raw_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM application_metadata) d) AS distinct_rows, (SELECT count(*) FROM (SELECT DISTINCT "customer_ref", "application_id" FROM application_metadata WHERE "customer_ref" IS NOT NULL AND "application_id" IS NOT NULL) k) AS distinct_keys, (SELECT count(*) FROM application_final) AS staged_rows, (SELECT count(*) FROM (SELECT DISTINCT customer_id, application_id, application_hour, application_dow, account_open_year, preferred_contact_method, referral_code, account_status_code, random_noise_1, login_sessions_count, customer_service_calls_count, has_mobile_app_flag, paperless_billing_flag, default_flag, received_at FROM application_verdicts WHERE reason IS NOT NULL) r) AS rejected_rows
UNION ALL
SELECT 'financial_ratios' AS table_name, (SELECT count(*) FROM financial_ratios) AS raw_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM financial_ratios) d) AS distinct_rows, (SELECT count(*) FROM (SELECT DISTINCT "cust_num" FROM financial_ratios WHERE "cust_num" IS NOT NULL) k) AS distinct_keys, (SELECT count(*) FROM financial_profile_final) AS staged_rows, (SELECT count(*) FROM (SELECT DISTINCT customer_id, monthly_income_amt, existing_monthly_debt_amt, loan_monthly_payment_amt, debt_to_income_ratio, debt_service_ratio, payment_to_income_ratio, credit_utilization_ratio, revolving_balance_amt, credit_usage_amt, available_credit_amt, total_monthly_debt_payment_amt, annual_debt_payment_amt, loan_to_annual_income_ratio, total_debt_amt, monthly_free_cash_flow_amt, received_at FROM financial_profile_verdicts WHERE reason IS NOT NULL) r) AS rejected_rows
UNION ALL
SELECT 'loan_details' AS table_name, (SELECT count(*) FROM loan_details) AS raw_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM loan_details) d) AS distinct_rows, (SELECT count(*) FROM (SELECT DISTINCT "customer_id" FROM loan_details WHERE "customer_id" IS NOT NULL) k) AS distinct_keys, (SELECT count(*) FROM loan_final) AS staged_rows, (SELECT count(*) FROM (SELECT DISTINCT customer_id, loan_type, loan_amount_amt, loan_term_months, interest_rate_pct, loan_purpose, loan_to_value_ratio, origination_channel, loan_officer_id, marketing_campaign_code, received_at FROM loan_verdicts WHERE reason IS NOT NULL) r) AS rejected_rows
UNION ALL
SELECT 'credit_history' AS table_name, (SELECT count(*) FROM credit_history) AS raw_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM credit_history) d) AS distinct_rows, (SELECT count(*) FROM (SELECT DISTINCT "customer_number" FROM credit_history WHERE "customer_number" IS NOT NULL) k) AS distinct_keys, (SELECT count(*) FROM credit_profile_final) AS staged_rows, (SELECT count(*) FROM (SELECT DISTINCT customer_id, credit_score, num_credit_accounts, oldest_credit_line_age_yrs, oldest_account_age_months, total_credit_limit_amt, num_delinquencies_2yrs, num_inquiries_6mo, recent_inquiry_count, num_public_records, num_collections, account_diversity_index, received_at FROM credit_profile_verdicts WHERE reason IS NOT NULL) r) AS rejected_rows
UNION ALL
SELECT 'geographic_data' AS table_name, (SELECT count(*) FROM geographic_data) AS raw_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM geographic_data) d) AS distinct_rows, (SELECT count(*) FROM (SELECT DISTINCT "id" FROM geographic_data WHERE "id" IS NOT NULL) k) AS distinct_keys, (SELECT count(*) FROM geography_final) AS staged_rows, (SELECT count(*) FROM (SELECT DISTINCT customer_id, state, regional_unemployment_rate, regional_median_income_amt, regional_median_rent_amt, housing_price_index, cost_of_living_index, previous_zip_code, received_at FROM geography_verdicts WHERE reason IS NOT NULL) r) AS rejected_rows
