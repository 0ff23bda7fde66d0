-- Each application's first applied version with its customer's profile at that moment and the latest label.
, arrivals AS (
  SELECT DISTINCT customer_id, application_id, received_at, application_hour, application_dow, account_open_year, preferred_contact_method, referral_code, account_status_code, random_noise_1, login_sessions_count, customer_service_calls_count, has_mobile_app_flag, paperless_billing_flag
  FROM application_verdicts WHERE reason IS NULL
  QUALIFY rank() OVER (PARTITION BY customer_id, application_id ORDER BY received_at) = 1
)
SELECT m.customer_id, m.application_id, m.received_at AS arrived_at, application_hour, application_dow, account_open_year, preferred_contact_method, referral_code, account_status_code, random_noise_1, login_sessions_count, customer_service_calls_count, has_mobile_app_flag, paperless_billing_flag, age, annual_income_amt, employment_length_yrs, employment_type, education_level, marital_status, dependents_count, monthly_income_amt, existing_monthly_debt_amt, loan_monthly_payment_amt, debt_to_income_ratio, debt_service_ratio, payment_to_income_ratio, credit_utilization_ratio, revolving_balance_amt, credit_usage_amt, available_credit_amt, total_monthly_debt_payment_amt, annual_debt_payment_amt, loan_to_annual_income_ratio, total_debt_amt, monthly_free_cash_flow_amt, loan_type, loan_amount_amt, loan_term_months, interest_rate_pct, loan_purpose, loan_to_value_ratio, origination_channel, loan_officer_id, marketing_campaign_code, credit_score, num_credit_accounts, oldest_credit_line_age_yrs, oldest_account_age_months, total_credit_limit_amt, num_delinquencies_2yrs, num_inquiries_6mo, recent_inquiry_count, num_public_records, num_collections, account_diversity_index, state, regional_unemployment_rate, regional_median_income_amt, regional_median_rent_amt, housing_price_index, cost_of_living_index, previous_zip_code, CAST(latest.default_flag AS INTEGER) AS target_default_flag
FROM arrivals m
  JOIN (SELECT customer_id, application_id, default_flag FROM application_final) latest
    ON latest.customer_id = m.customer_id AND latest.application_id = m.application_id
  ASOF LEFT JOIN (SELECT DISTINCT customer_id, received_at, age, annual_income_amt, employment_length_yrs, employment_type, education_level, marital_status, dependents_count FROM customer_verdicts WHERE reason IS NULL) customer_then
    ON customer_then.customer_id = m.customer_id AND customer_then.received_at <= m.received_at
  ASOF LEFT JOIN (SELECT DISTINCT customer_id, received_at, monthly_income_amt, existing_monthly_debt_amt, loan_monthly_payment_amt, debt_to_income_ratio, debt_service_ratio, payment_to_income_ratio, credit_utilization_ratio, revolving_balance_amt, credit_usage_amt, available_credit_amt, total_monthly_debt_payment_amt, annual_debt_payment_amt, loan_to_annual_income_ratio, total_debt_amt, monthly_free_cash_flow_amt FROM financial_profile_verdicts WHERE reason IS NULL) financial_profile_then
    ON financial_profile_then.customer_id = m.customer_id AND financial_profile_then.received_at <= m.received_at
  ASOF LEFT JOIN (SELECT DISTINCT customer_id, received_at, loan_type, loan_amount_amt, loan_term_months, interest_rate_pct, loan_purpose, loan_to_value_ratio, origination_channel, loan_officer_id, marketing_campaign_code FROM loan_verdicts WHERE reason IS NULL) loan_then
    ON loan_then.customer_id = m.customer_id AND loan_then.received_at <= m.received_at
  ASOF LEFT JOIN (SELECT DISTINCT customer_id, received_at, credit_score, num_credit_accounts, oldest_credit_line_age_yrs, oldest_account_age_months, total_credit_limit_amt, num_delinquencies_2yrs, num_inquiries_6mo, recent_inquiry_count, num_public_records, num_collections, account_diversity_index FROM credit_profile_verdicts WHERE reason IS NULL) credit_profile_then
    ON credit_profile_then.customer_id = m.customer_id AND credit_profile_then.received_at <= m.received_at
  ASOF LEFT JOIN (SELECT DISTINCT customer_id, received_at, state, regional_unemployment_rate, regional_median_income_amt, regional_median_rent_amt, housing_price_index, cost_of_living_index, previous_zip_code FROM geography_verdicts WHERE reason IS NULL) geography_then
    ON geography_then.customer_id = m.customer_id AND geography_then.received_at <= m.received_at
