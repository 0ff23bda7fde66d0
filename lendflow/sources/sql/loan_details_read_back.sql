-- Loan details as read from delivered workbooks: unchanged.
SELECT
  customer_id,
  loan_type,
  loan_amount,
  loan_term,
  interest_rate,
  loan_purpose,
  loan_to_value_ratio,
  origination_channel,
  loan_officer_id,
  marketing_campaign,
  received_at
FROM loan_details
