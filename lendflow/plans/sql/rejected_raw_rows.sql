-- Every distinct raw row the staging load rejects, with the first reason.
SELECT 'customer' AS table_name, customer_id, CAST(NULL AS BIGINT) AS application_id, received_at, reason FROM (SELECT DISTINCT r_cust_id, r_age, r_annual_income, r_employment_length, r_employment_type, r_education, r_marital_status, r_num_dependents, r_received_at, customer_id, received_at, reason FROM customer_verdicts WHERE reason IS NOT NULL) d
UNION ALL
SELECT 'application' AS table_name, customer_id, application_id, received_at, reason FROM (SELECT DISTINCT r_customer_ref, r_application_id, r_application_hour, r_application_day_of_week, r_account_open_year, r_preferred_contact, r_referral_code, r_account_status_code, r_random_noise_1, r_num_login_sessions, r_num_customer_service_calls, r_has_mobile_app, r_paperless_billing, r_default, r_submitted_at, r_received_at, customer_id, application_id, received_at, reason FROM application_verdicts WHERE reason IS NOT NULL) d
UNION ALL
SELECT 'financial_profile' AS table_name, customer_id, CAST(NULL AS BIGINT) AS application_id, received_at, reason FROM (SELECT DISTINCT r_cust_num, r_monthly_income, r_existing_monthly_debt, r_monthly_payment, r_debt_to_income_ratio, r_debt_service_ratio, r_payment_to_income_ratio, r_credit_utilization, r_revolving_balance, r_credit_usage_amount, r_available_credit, r_total_monthly_debt_payment, r_annual_debt_payment, r_loan_to_annual_income, r_total_debt_amount, r_monthly_free_cash_flow, r_received_at, customer_id, received_at, reason FROM financial_profile_verdicts WHERE reason IS NOT NULL) d
UNION ALL
SELECT 'loan' AS table_name, customer_id, CAST(NULL AS BIGINT) AS application_id, received_at, reason FROM (SELECT DISTINCT r_customer_id, r_loan_type, r_loan_amount, r_loan_term, r_interest_rate, r_loan_purpose, r_loan_to_value_ratio, r_origination_channel, r_loan_officer_id, r_marketing_campaign, r_received_at, customer_id, received_at, reason FROM loan_verdicts WHERE reason IS NOT NULL) d
UNION ALL
SELECT 'credit_profile' AS table_name, customer_id, CAST(NULL AS BIGINT) AS application_id, received_at, reason FROM (SELECT DISTINCT r_customer_number, r_credit_score, r_num_credit_accounts, r_oldest_credit_line_age, r_oldest_account_age_months, r_total_credit_limit, r_num_delinquencies_2yrs, r_num_inquiries_6mo, r_recent_inquiry_count, r_num_public_records, r_num_collections, r_account_diversity_index, r_received_at, customer_id, received_at, reason FROM credit_profile_verdicts WHERE reason IS NOT NULL) d
UNION ALL
SELECT 'geography' AS table_name, customer_id, CAST(NULL AS BIGINT) AS application_id, received_at, reason FROM (SELECT DISTINCT r_id, r_state, r_regional_unemployment_rate, r_regional_median_income, r_regional_median_rent, r_housing_price_index, r_cost_of_living_index, r_previous_zip_code, r_received_at, customer_id, received_at, reason FROM geography_verdicts WHERE reason IS NOT NULL) d
