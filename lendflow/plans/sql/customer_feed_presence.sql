-- For every customer key in any feed, which feeds carry it.
SELECT customer_id, bool_or(in_demographics) AS in_demographics, bool_or(in_application_metadata) AS in_application_metadata, bool_or(in_financial_ratios) AS in_financial_ratios, bool_or(in_loan_details) AS in_loan_details, bool_or(in_credit_history) AS in_credit_history, bool_or(in_geographic_data) AS in_geographic_data, CAST(CAST(bool_or(in_demographics) AS INTEGER) + CAST(bool_or(in_application_metadata) AS INTEGER) + CAST(bool_or(in_financial_ratios) AS INTEGER) + CAST(bool_or(in_loan_details) AS INTEGER) + CAST(bool_or(in_credit_history) AS INTEGER) + CAST(bool_or(in_geographic_data) AS INTEGER) AS INTEGER) AS feeds_present
FROM (
  SELECT cust_id AS customer_id, true AS in_demographics, false AS in_application_metadata, false AS in_financial_ratios, false AS in_loan_details, false AS in_credit_history, false AS in_geographic_data FROM demographics WHERE cust_id IS NOT NULL
  UNION ALL
  SELECT customer_ref AS customer_id, false AS in_demographics, true AS in_application_metadata, false AS in_financial_ratios, false AS in_loan_details, false AS in_credit_history, false AS in_geographic_data FROM application_metadata WHERE customer_ref IS NOT NULL
  UNION ALL
  SELECT cust_num AS customer_id, false AS in_demographics, false AS in_application_metadata, true AS in_financial_ratios, false AS in_loan_details, false AS in_credit_history, false AS in_geographic_data FROM financial_ratios WHERE cust_num IS NOT NULL
  UNION ALL
  SELECT customer_id AS customer_id, false AS in_demographics, false AS in_application_metadata, false AS in_financial_ratios, true AS in_loan_details, false AS in_credit_history, false AS in_geographic_data FROM loan_details WHERE customer_id IS NOT NULL
  UNION ALL
  SELECT customer_number AS customer_id, false AS in_demographics, false AS in_application_metadata, false AS in_financial_ratios, false AS in_loan_details, true AS in_credit_history, false AS in_geographic_data FROM credit_history WHERE customer_number IS NOT NULL
  UNION ALL
  SELECT id AS customer_id, false AS in_demographics, false AS in_application_metadata, false AS in_financial_ratios, false AS in_loan_details, false AS in_credit_history, true AS in_geographic_data FROM geographic_data WHERE id IS NOT NULL
) t
GROUP BY customer_id
