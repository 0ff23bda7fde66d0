-- Demographics as read from delivered CSV files: missing-value tokens become NULL.
SELECT
  cust_id,
  age,
  CASE WHEN annual_income IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>') THEN NULL ELSE annual_income END AS annual_income,
  employment_length,
  CASE WHEN employment_type IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>') THEN NULL ELSE employment_type END AS employment_type,
  CASE WHEN education IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>') THEN NULL ELSE education END AS education,
  CASE WHEN marital_status IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>') THEN NULL ELSE marital_status END AS marital_status,
  num_dependents,
  received_at
FROM demographics
