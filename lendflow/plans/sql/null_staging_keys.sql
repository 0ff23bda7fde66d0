-- Raw rows whose staging key would be NULL, per staging table and key column.
SELECT 'customer' AS table_name, 'customer_id' AS key_column, count(*) FILTER (WHERE "cust_id" IS NULL) AS null_rows FROM demographics
UNION ALL
SELECT 'application' AS table_name, 'customer_id' AS key_column, count(*) FILTER (WHERE "customer_ref" IS NULL) AS null_rows FROM application_metadata
UNION ALL
SELECT 'application' AS table_name, 'application_id' AS key_column, count(*) FILTER (WHERE "application_id" IS NULL) AS null_rows FROM application_metadata
UNION ALL
SELECT 'financial_profile' AS table_name, 'customer_id' AS key_column, count(*) FILTER (WHERE "cust_num" IS NULL) AS null_rows FROM financial_ratios
UNION ALL
SELECT 'loan' AS table_name, 'customer_id' AS key_column, count(*) FILTER (WHERE "customer_id" IS NULL) AS null_rows FROM loan_details
UNION ALL
SELECT 'credit_profile' AS table_name, 'customer_id' AS key_column, count(*) FILTER (WHERE "customer_number" IS NULL) AS null_rows FROM credit_history
UNION ALL
SELECT 'geography' AS table_name, 'customer_id' AS key_column, count(*) FILTER (WHERE "id" IS NULL) AS null_rows FROM geographic_data
