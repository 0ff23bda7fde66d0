-- Rows, NULLs, blank texts, distinct values and longest text of every raw feed column.
SELECT 'demographics' AS table_name, 'cust_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "cust_id" IS NULL) AS nulls, CAST(NULL AS BIGINT) AS blanks, count(DISTINCT "cust_id") AS distinct_values, CAST(NULL AS INTEGER) AS max_length FROM demographics
UNION ALL
SELECT 'demographics' AS table_name, 'age' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "age" IS NULL) AS nulls, CAST(NULL AS BIGINT) AS blanks, count(DISTINCT "age") AS distinct_values, CAST(NULL AS INTEGER) AS max_length FROM demographics
UNION ALL
SELECT 'demographics' AS table_name, 'annual_income' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "annual_income" IS NULL) AS nulls, count(*) FILTER (WHERE regexp_full_match("annual_income", '[ \t\n\r\f\v]*')) AS blanks, count(DISTINCT "annual_income") AS distinct_values, CAST(max(length("annual_income")) AS INTEGER) AS max_length FROM demographics
UNION ALL
SELECT 'demographics' AS table_name, 'employment_length' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "employment_length" IS NULL) AS nulls, CAST(NULL AS BIGINT) AS blanks, count(DISTINCT "employment_length") AS distinct_values, CAST(NULL AS INTEGER) AS max_length FROM demographics
UNION ALL
SELECT 'demographics' AS table_name, 'employment_type' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "employment_type" IS NULL) AS nulls, count(*) FILTER (WHERE regexp_full_match("employment_type", '[ \t\n\r\f\v]*')) AS blanks, count(DISTINCT "employment_type") AS distinct_values, CAST(max(length("employment_type")) AS INTEGER) AS max_length FROM demographics
UNION ALL
SELECT 'demographics' AS table_name, 'education' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "education" IS NULL) AS nulls, count(*) FILTER (WHERE regexp_full_match("education", '[ \t\n\r\f\v]*')) AS blanks, count(DISTINCT "education") AS distinct_values, CAST(max(length("education")) AS INTEGER) AS max_length FROM demographics
UNION ALL
SELECT 'demographics' AS table_name, 'marital_status' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "marital_status" IS NULL) AS nulls, count(*) FILTER (WHERE regexp_full_match("marital_status", '[ \t\n\r\f\v]*')) AS blanks, count(DISTINCT "marital_status") AS distinct_values, CAST(max(length("marital_status")) AS INTEGER) AS max_length FROM demographics
UNION ALL
SELECT 'demographics' AS table_name, 'num_dependents' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "num_dependents" IS NULL) AS nulls, CAST(NULL AS BIGINT) AS blanks, count(DISTINCT "num_dependents") AS distinct_values, CAST(NULL AS INTEGER) AS max_length FROM demographics
UNION ALL
SELECT 'demographics' AS table_name, 'received_at' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "received_at" IS NULL) AS nulls, CAST(NULL AS BIGINT) AS blanks, count(DISTINCT "received_at") AS distinct_values, CAST(NULL AS INTEGER) AS max_length FROM demographics
UNION ALL
SELECT 'application_metadata' AS table_name, 'customer_ref' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "customer_ref" IS NULL) AS nulls, CAST(NULL AS BIGINT) AS blanks, count(DISTINCT "customer_ref") AS distinct_values, CAST(NULL AS INTEGER) AS max_length FROM application_metadata
UNION ALL
SELECT 'application_metadata' AS table_name, 'application_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "application_id" IS NULL) AS nulls, CAST(NULL AS BIGINT) AS blanks, count(DISTINCT "application_id") AS distinct_values, CAST(NULL AS INTEGER) AS max_length FROM application_metadata
UNION ALL
SELECT 'application_metadata' AS table_name, 'application_hour' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "application_hour" IS NULL) AS nulls, CAST(NULL AS BIGINT) AS blanks, count(DISTINCT "application_hour") AS distinct_values, CAST(NULL AS INTEGER) AS max_length FROM application_metadata
UNION ALL
SELECT 'application_metadata' AS table_name, 'application_day_of_week' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "application_day_of_week" IS NULL) AS nulls, CAST(NULL AS BIGINT) AS blanks, count(DISTINCT "application_day_of_week") AS distinct_values, CAST(NULL AS INTEGER) AS max_length FROM application_metadata
UNION ALL
SELECT 'application_metadata' AS table_name, 'account_open_year' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "account_open_year" IS NULL) AS nulls, CAST(NULL AS BIGINT) AS blanks, count(DISTINCT "account_open_year") AS distinct_values, CAST(NULL AS INTEGER) AS max_length FROM application_metadata
UNION ALL
SELECT 'application_metadata' AS table_name, 'preferred_contact' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "preferred_contact" IS NULL) AS nulls, count(*) FILTER (WHERE regexp_full_match("preferred_contact", '[ \t\n\r\f\v]*')) AS blanks, count(DISTINCT "preferred_contact") AS distinct_values, CAST(max(length("preferred_contact")) AS INTEGER) AS max_length FROM application_metadata
UNION ALL
SELECT 'application_metadata' AS table_name, 'referral_code' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "referral_code" IS NULL) AS nulls, count(*) FILTER (WHERE regexp_full_match("referral_code", '[ \t\n\r\f\v]*')) AS blanks, count(DISTINCT "referral_code") AS distinct_values, CAST(max(length("referral_code")) AS INTEGER) AS max_length FROM application_metadata
UNION ALL
SELECT 'application_metadata' AS table_name, 'account_status_code' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "account_status_code" IS NULL) AS nulls, count(*) FILTER (WHERE regexp_full_match("account_status_code", '[ \t\n\r\f\v]*')) AS blanks, count(DISTINCT "account_status_code") AS distinct_values, CAST(max(length("account_status_code")) AS INTEGER) AS max_length FROM application_metadata
UNION ALL
SELECT 'application_metadata' AS table_name, 'random_noise_1' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "random_noise_1" IS NULL) AS nulls, CAST(NULL AS BIGINT) AS blanks, count(DISTINCT "random_noise_1") AS distinct_values, CAST(NULL AS INTEGER) AS max_length FROM application_metadata
UNION ALL
SELECT 'application_metadata' AS table_name, 'num_login_sessions' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "num_login_sessions" IS NULL) AS nulls, CAST(NULL AS BIGINT) AS blanks, count(DISTINCT "num_login_sessions") AS distinct_values, CAST(NULL AS INTEGER) AS max_length FROM application_metadata
UNION ALL
SELECT 'application_metadata' AS table_name, 'num_customer_service_calls' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "num_customer_service_calls" IS NULL) AS nulls, CAST(NULL AS BIGINT) AS blanks, count(DISTINCT "num_customer_service_calls") AS distinct_values, CAST(NULL AS INTEGER) AS max_length FROM application_metadata
UNION ALL
SELECT 'application_metadata' AS table_name, 'has_mobile_app' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "has_mobile_app" IS NULL) AS nulls, CAST(NULL AS BIGINT) AS blanks, count(DISTINCT "has_mobile_app") AS distinct_values, CAST(NULL AS INTEGER) AS max_length FROM application_metadata
UNION ALL
SELECT 'application_metadata' AS table_name, 'paperless_billing' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "paperless_billing" IS NULL) AS nulls, CAST(NULL AS BIGINT) AS blanks, count(DISTINCT "paperless_billing") AS distinct_values, CAST(NULL AS INTEGER) AS max_length FROM application_metadata
UNION ALL
SELECT 'application_metadata' AS table_name, 'default' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "default" IS NULL) AS nulls, CAST(NULL AS BIGINT) AS blanks, count(DISTINCT "default") AS distinct_values, CAST(NULL AS INTEGER) AS max_length FROM application_metadata
UNION ALL
SELECT 'application_metadata' AS table_name, 'submitted_at' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "submitted_at" IS NULL) AS nulls, CAST(NULL AS BIGINT) AS blanks, count(DISTINCT "submitted_at") AS distinct_values, CAST(NULL AS INTEGER) AS max_length FROM application_metadata
UNION ALL
SELECT 'application_metadata' AS table_name, 'received_at' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "received_at" IS NULL) AS nulls, CAST(NULL AS BIGINT) AS blanks, count(DISTINCT "received_at") AS distinct_values, CAST(NULL AS INTEGER) AS max_length FROM application_metadata
UNION ALL
SELECT 'financial_ratios' AS table_name, 'cust_num' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "cust_num" IS NULL) AS nulls, CAST(NULL AS BIGINT) AS blanks, count(DISTINCT "cust_num") AS distinct_values, CAST(NULL AS INTEGER) AS max_length FROM financial_ratios
UNION ALL
SELECT 'financial_ratios' AS table_name, 'monthly_income' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "monthly_income" IS NULL) AS nulls, count(*) FILTER (WHERE regexp_full_match("monthly_income", '[ \t\n\r\f\v]*')) AS blanks, count(DISTINCT "monthly_income") AS distinct_values, CAST(max(length("monthly_income")) AS INTEGER) AS max_length FROM financial_ratios
UNION ALL
SELECT 'financial_ratios' AS table_name, 'existing_monthly_debt' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "existing_monthly_debt" IS NULL) AS nulls, count(*) FILTER (WHERE regexp_full_match("existing_monthly_debt", '[ \t\n\r\f\v]*')) AS blanks, count(DISTINCT "existing_monthly_debt") AS distinct_values, CAST(max(length("existing_monthly_debt")) AS INTEGER) AS max_length FROM financial_ratios
UNION ALL
SELECT 'financial_ratios' AS table_name, 'monthly_payment' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "monthly_payment" IS NULL) AS nulls, count(*) FILTER (WHERE regexp_full_match("monthly_payment", '[ \t\n\r\f\v]*')) AS blanks, count(DISTINCT "monthly_payment") AS distinct_values, CAST(max(length("monthly_payment")) AS INTEGER) AS max_length FROM financial_ratios
UNION ALL
SELECT 'financial_ratios' AS table_name, 'debt_to_income_ratio' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "debt_to_income_ratio" IS NULL) AS nulls, count(*) FILTER (WHERE regexp_full_match("debt_to_income_ratio", '[ \t\n\r\f\v]*')) AS blanks, count(DISTINCT "debt_to_income_ratio") AS distinct_values, CAST(max(length("debt_to_income_ratio")) AS INTEGER) AS max_length FROM financial_ratios
UNION ALL
SELECT 'financial_ratios' AS table_name, 'debt_service_ratio' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "debt_service_ratio" IS NULL) AS nulls, count(*) FILTER (WHERE regexp_full_match("debt_service_ratio", '[ \t\n\r\f\v]*')) AS blanks, count(DISTINCT "debt_service_ratio") AS distinct_values, CAST(max(length("debt_service_ratio")) AS INTEGER) AS max_length FROM financial_ratios
UNION ALL
SELECT 'financial_ratios' AS table_name, 'payment_to_income_ratio' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "payment_to_income_ratio" IS NULL) AS nulls, count(*) FILTER (WHERE regexp_full_match("payment_to_income_ratio", '[ \t\n\r\f\v]*')) AS blanks, count(DISTINCT "payment_to_income_ratio") AS distinct_values, CAST(max(length("payment_to_income_ratio")) AS INTEGER) AS max_length FROM financial_ratios
UNION ALL
SELECT 'financial_ratios' AS table_name, 'credit_utilization' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "credit_utilization" IS NULL) AS nulls, count(*) FILTER (WHERE regexp_full_match("credit_utilization", '[ \t\n\r\f\v]*')) AS blanks, count(DISTINCT "credit_utilization") AS distinct_values, CAST(max(length("credit_utilization")) AS INTEGER) AS max_length FROM financial_ratios
UNION ALL
SELECT 'financial_ratios' AS table_name, 'revolving_balance' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "revolving_balance" IS NULL) AS nulls, count(*) FILTER (WHERE regexp_full_match("revolving_balance", '[ \t\n\r\f\v]*')) AS blanks, count(DISTINCT "revolving_balance") AS distinct_values, CAST(max(length("revolving_balance")) AS INTEGER) AS max_length FROM financial_ratios
UNION ALL
SELECT 'financial_ratios' AS table_name, 'credit_usage_amount' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "credit_usage_amount" IS NULL) AS nulls, count(*) FILTER (WHERE regexp_full_match("credit_usage_amount", '[ \t\n\r\f\v]*')) AS blanks, count(DISTINCT "credit_usage_amount") AS distinct_values, CAST(max(length("credit_usage_amount")) AS INTEGER) AS max_length FROM financial_ratios
UNION ALL
SELECT 'financial_ratios' AS table_name, 'available_credit' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "available_credit" IS NULL) AS nulls, count(*) FILTER (WHERE regexp_full_match("available_credit", '[ \t\n\r\f\v]*')) AS blanks, count(DISTINCT "available_credit") AS distinct_values, CAST(max(length("available_credit")) AS INTEGER) AS max_length FROM financial_ratios
UNION ALL
SELECT 'financial_ratios' AS table_name, 'total_monthly_debt_payment' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "total_monthly_debt_payment" IS NULL) AS nulls, count(*) FILTER (WHERE regexp_full_match("total_monthly_debt_payment", '[ \t\n\r\f\v]*')) AS blanks, count(DISTINCT "total_monthly_debt_payment") AS distinct_values, CAST(max(length("total_monthly_debt_payment")) AS INTEGER) AS max_length FROM financial_ratios
UNION ALL
SELECT 'financial_ratios' AS table_name, 'annual_debt_payment' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "annual_debt_payment" IS NULL) AS nulls, count(*) FILTER (WHERE regexp_full_match("annual_debt_payment", '[ \t\n\r\f\v]*')) AS blanks, count(DISTINCT "annual_debt_payment") AS distinct_values, CAST(max(length("annual_debt_payment")) AS INTEGER) AS max_length FROM financial_ratios
UNION ALL
SELECT 'financial_ratios' AS table_name, 'loan_to_annual_income' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "loan_to_annual_income" IS NULL) AS nulls, count(*) FILTER (WHERE regexp_full_match("loan_to_annual_income", '[ \t\n\r\f\v]*')) AS blanks, count(DISTINCT "loan_to_annual_income") AS distinct_values, CAST(max(length("loan_to_annual_income")) AS INTEGER) AS max_length FROM financial_ratios
UNION ALL
SELECT 'financial_ratios' AS table_name, 'total_debt_amount' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "total_debt_amount" IS NULL) AS nulls, count(*) FILTER (WHERE regexp_full_match("total_debt_amount", '[ \t\n\r\f\v]*')) AS blanks, count(DISTINCT "total_debt_amount") AS distinct_values, CAST(max(length("total_debt_amount")) AS INTEGER) AS max_length FROM financial_ratios
UNION ALL
SELECT 'financial_ratios' AS table_name, 'monthly_free_cash_flow' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "monthly_free_cash_flow" IS NULL) AS nulls, count(*) FILTER (WHERE regexp_full_match("monthly_free_cash_flow", '[ \t\n\r\f\v]*')) AS blanks, count(DISTINCT "monthly_free_cash_flow") AS distinct_values, CAST(max(length("monthly_free_cash_flow")) AS INTEGER) AS max_length FROM financial_ratios
UNION ALL
SELECT 'financial_ratios' AS table_name, 'received_at' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "received_at" IS NULL) AS nulls, CAST(NULL AS BIGINT) AS blanks, count(DISTINCT "received_at") AS distinct_values, CAST(NULL AS INTEGER) AS max_length FROM financial_ratios
UNION ALL
SELECT 'loan_details' AS table_name, 'customer_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "customer_id" IS NULL) AS nulls, CAST(NULL AS BIGINT) AS blanks, count(DISTINCT "customer_id") AS distinct_values, CAST(NULL AS INTEGER) AS max_length FROM loan_details
UNION ALL
SELECT 'loan_details' AS table_name, 'loan_type' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "loan_type" IS NULL) AS nulls, count(*) FILTER (WHERE regexp_full_match("loan_type", '[ \t\n\r\f\v]*')) AS blanks, count(DISTINCT "loan_type") AS distinct_values, CAST(max(length("loan_type")) AS INTEGER) AS max_length FROM loan_details
UNION ALL
SELECT 'loan_details' AS table_name, 'loan_amount' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "loan_amount" IS NULL) AS nulls, count(*) FILTER (WHERE regexp_full_match("loan_amount", '[ \t\n\r\f\v]*')) AS blanks, count(DISTINCT "loan_amount") AS distinct_values, CAST(max(length("loan_amount")) AS INTEGER) AS max_length FROM loan_details
UNION ALL
SELECT 'loan_details' AS table_name, 'loan_term' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "loan_term" IS NULL) AS nulls, CAST(NULL AS BIGINT) AS blanks, count(DISTINCT "loan_term") AS distinct_values, CAST(NULL AS INTEGER) AS max_length FROM loan_details
UNION ALL
SELECT 'loan_details' AS table_name, 'interest_rate' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "interest_rate" IS NULL) AS nulls, CAST(NULL AS BIGINT) AS blanks, count(DISTINCT "interest_rate") AS distinct_values, CAST(NULL AS INTEGER) AS max_length FROM loan_details
UNION ALL
SELECT 'loan_details' AS table_name, 'loan_purpose' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "loan_purpose" IS NULL) AS nulls, count(*) FILTER (WHERE regexp_full_match("loan_purpose", '[ \t\n\r\f\v]*')) AS blanks, count(DISTINCT "loan_purpose") AS distinct_values, CAST(max(length("loan_purpose")) AS INTEGER) AS max_length FROM loan_details
UNION ALL
SELECT 'loan_details' AS table_name, 'loan_to_value_ratio' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "loan_to_value_ratio" IS NULL) AS nulls, CAST(NULL AS BIGINT) AS blanks, count(DISTINCT "loan_to_value_ratio") AS distinct_values, CAST(NULL AS INTEGER) AS max_length FROM loan_details
UNION ALL
SELECT 'loan_details' AS table_name, 'origination_channel' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "origination_channel" IS NULL) AS nulls, count(*) FILTER (WHERE regexp_full_match("origination_channel", '[ \t\n\r\f\v]*')) AS blanks, count(DISTINCT "origination_channel") AS distinct_values, CAST(max(length("origination_channel")) AS INTEGER) AS max_length FROM loan_details
UNION ALL
SELECT 'loan_details' AS table_name, 'loan_officer_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "loan_officer_id" IS NULL) AS nulls, CAST(NULL AS BIGINT) AS blanks, count(DISTINCT "loan_officer_id") AS distinct_values, CAST(NULL AS INTEGER) AS max_length FROM loan_details
UNION ALL
SELECT 'loan_details' AS table_name, 'marketing_campaign' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "marketing_campaign" IS NULL) AS nulls, count(*) FILTER (WHERE regexp_full_match("marketing_campaign", '[ \t\n\r\f\v]*')) AS blanks, count(DISTINCT "marketing_campaign") AS distinct_values, CAST(max(length("marketing_campaign")) AS INTEGER) AS max_length FROM loan_details
UNION ALL
SELECT 'loan_details' AS table_name, 'received_at' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "received_at" IS NULL) AS nulls, CAST(NULL AS BIGINT) AS blanks, count(DISTINCT "received_at") AS distinct_values, CAST(NULL AS INTEGER) AS max_length FROM loan_details
UNION ALL
SELECT 'credit_history' AS table_name, 'customer_number' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "customer_number" IS NULL) AS nulls, CAST(NULL AS BIGINT) AS blanks, count(DISTINCT "customer_number") AS distinct_values, CAST(NULL AS INTEGER) AS max_length FROM credit_history
UNION ALL
SELECT 'credit_history' AS table_name, 'credit_score' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "credit_score" IS NULL) AS nulls, CAST(NULL AS BIGINT) AS blanks, count(DISTINCT "credit_score") AS distinct_values, CAST(NULL AS INTEGER) AS max_length FROM credit_history
UNION ALL
SELECT 'credit_history' AS table_name, 'num_credit_accounts' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "num_credit_accounts" IS NULL) AS nulls, CAST(NULL AS BIGINT) AS blanks, count(DISTINCT "num_credit_accounts") AS distinct_values, CAST(NULL AS INTEGER) AS max_length FROM credit_history
UNION ALL
SELECT 'credit_history' AS table_name, 'oldest_credit_line_age' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "oldest_credit_line_age" IS NULL) AS nulls, CAST(NULL AS BIGINT) AS blanks, count(DISTINCT "oldest_credit_line_age") AS distinct_values, CAST(NULL AS INTEGER) AS max_length FROM credit_history
UNION ALL
SELECT 'credit_history' AS table_name, 'oldest_account_age_months' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "oldest_account_age_months" IS NULL) AS nulls, CAST(NULL AS BIGINT) AS blanks, count(DISTINCT "oldest_account_age_months") AS distinct_values, CAST(NULL AS INTEGER) AS max_length FROM credit_history
UNION ALL
SELECT 'credit_history' AS table_name, 'total_credit_limit' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "total_credit_limit" IS NULL) AS nulls, CAST(NULL AS BIGINT) AS blanks, count(DISTINCT "total_credit_limit") AS distinct_values, CAST(NULL AS INTEGER) AS max_length FROM credit_history
UNION ALL
SELECT 'credit_history' AS table_name, 'num_delinquencies_2yrs' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "num_delinquencies_2yrs" IS NULL) AS nulls, CAST(NULL AS BIGINT) AS blanks, count(DISTINCT "num_delinquencies_2yrs") AS distinct_values, CAST(NULL AS INTEGER) AS max_length FROM credit_history
UNION ALL
SELECT 'credit_history' AS table_name, 'num_inquiries_6mo' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "num_inquiries_6mo" IS NULL) AS nulls, CAST(NULL AS BIGINT) AS blanks, count(DISTINCT "num_inquiries_6mo") AS distinct_values, CAST(NULL AS INTEGER) AS max_length FROM credit_history
UNION ALL
SELECT 'credit_history' AS table_name, 'recent_inquiry_count' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "recent_inquiry_count" IS NULL) AS nulls, CAST(NULL AS BIGINT) AS blanks, count(DISTINCT "recent_inquiry_count") AS distinct_values, CAST(NULL AS INTEGER) AS max_length FROM credit_history
UNION ALL
SELECT 'credit_history' AS table_name, 'num_public_records' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "num_public_records" IS NULL) AS nulls, CAST(NULL AS BIGINT) AS blanks, count(DISTINCT "num_public_records") AS distinct_values, CAST(NULL AS INTEGER) AS max_length FROM credit_history
UNION ALL
SELECT 'credit_history' AS table_name, 'num_collections' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "num_collections" IS NULL) AS nulls, CAST(NULL AS BIGINT) AS blanks, count(DISTINCT "num_collections") AS distinct_values, CAST(NULL AS INTEGER) AS max_length FROM credit_history
UNION ALL
SELECT 'credit_history' AS table_name, 'account_diversity_index' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "account_diversity_index" IS NULL) AS nulls, CAST(NULL AS BIGINT) AS blanks, count(DISTINCT "account_diversity_index") AS distinct_values, CAST(NULL AS INTEGER) AS max_length FROM credit_history
UNION ALL
SELECT 'credit_history' AS table_name, 'received_at' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "received_at" IS NULL) AS nulls, CAST(NULL AS BIGINT) AS blanks, count(DISTINCT "received_at") AS distinct_values, CAST(NULL AS INTEGER) AS max_length FROM credit_history
UNION ALL
SELECT 'geographic_data' AS table_name, 'id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "id" IS NULL) AS nulls, CAST(NULL AS BIGINT) AS blanks, count(DISTINCT "id") AS distinct_values, CAST(NULL AS INTEGER) AS max_length FROM geographic_data
UNION ALL
SELECT 'geographic_data' AS table_name, 'state' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "state" IS NULL) AS nulls, count(*) FILTER (WHERE regexp_full_match("state", '[ \t\n\r\f\v]*')) AS blanks, count(DISTINCT "state") AS distinct_values, CAST(max(length("state")) AS INTEGER) AS max_length FROM geographic_data
UNION ALL
SELECT 'geographic_data' AS table_name, 'regional_unemployment_rate' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "regional_unemployment_rate" IS NULL) AS nulls, count(*) FILTER (WHERE regexp_full_match("regional_unemployment_rate", '[ \t\n\r\f\v]*')) AS blanks, count(DISTINCT "regional_unemployment_rate") AS distinct_values, CAST(max(length("regional_unemployment_rate")) AS INTEGER) AS max_length FROM geographic_data
UNION ALL
SELECT 'geographic_data' AS table_name, 'regional_median_income' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "regional_median_income" IS NULL) AS nulls, count(*) FILTER (WHERE regexp_full_match("regional_median_income", '[ \t\n\r\f\v]*')) AS blanks, count(DISTINCT "regional_median_income") AS distinct_values, CAST(max(length("regional_median_income")) AS INTEGER) AS max_length FROM geographic_data
UNION ALL
SELECT 'geographic_data' AS table_name, 'regional_median_rent' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "regional_median_rent" IS NULL) AS nulls, count(*) FILTER (WHERE regexp_full_match("regional_median_rent", '[ \t\n\r\f\v]*')) AS blanks, count(DISTINCT "regional_median_rent") AS distinct_values, CAST(max(length("regional_median_rent")) AS INTEGER) AS max_length FROM geographic_data
UNION ALL
SELECT 'geographic_data' AS table_name, 'housing_price_index' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "housing_price_index" IS NULL) AS nulls, count(*) FILTER (WHERE regexp_full_match("housing_price_index", '[ \t\n\r\f\v]*')) AS blanks, count(DISTINCT "housing_price_index") AS distinct_values, CAST(max(length("housing_price_index")) AS INTEGER) AS max_length FROM geographic_data
UNION ALL
SELECT 'geographic_data' AS table_name, 'cost_of_living_index' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "cost_of_living_index" IS NULL) AS nulls, count(*) FILTER (WHERE regexp_full_match("cost_of_living_index", '[ \t\n\r\f\v]*')) AS blanks, count(DISTINCT "cost_of_living_index") AS distinct_values, CAST(max(length("cost_of_living_index")) AS INTEGER) AS max_length FROM geographic_data
UNION ALL
SELECT 'geographic_data' AS table_name, 'previous_zip_code' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "previous_zip_code" IS NULL) AS nulls, count(*) FILTER (WHERE regexp_full_match("previous_zip_code", '[ \t\n\r\f\v]*')) AS blanks, count(DISTINCT "previous_zip_code") AS distinct_values, CAST(max(length("previous_zip_code")) AS INTEGER) AS max_length FROM geographic_data
UNION ALL
SELECT 'geographic_data' AS table_name, 'received_at' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "received_at" IS NULL) AS nulls, CAST(NULL AS BIGINT) AS blanks, count(DISTINCT "received_at") AS distinct_values, CAST(NULL AS INTEGER) AS max_length FROM geographic_data
