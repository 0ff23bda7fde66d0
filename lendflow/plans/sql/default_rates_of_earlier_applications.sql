-- For every application and text feature, the smoothed default rate of its value among earlier applications.
, sent AS (SELECT customer_ref AS customer_id, application_id, min(submitted_at) AS sent_at FROM application_metadata GROUP BY ALL)
, dated AS (
  SELECT m.customer_id, m.application_id, sent_at, target_default_flag AS y, preferred_contact_method, referral_code, account_status_code, employment_type, education_level, marital_status, loan_type, loan_purpose, origination_channel, marketing_campaign_code, state
  FROM mart m JOIN sent s ON s.customer_id = m.customer_id AND s.application_id = m.application_id)
, stacked AS (
  SELECT * FROM dated UNPIVOT INCLUDE NULLS (value FOR feature IN (preferred_contact_method, referral_code, account_status_code, employment_type, education_level, marital_status, loan_type, loan_purpose, origination_channel, marketing_campaign_code, state)))
SELECT customer_id, application_id, feature, value, earlier_rows, earlier_defaults, (earlier_defaults + 0.5) / (earlier_rows + 1) AS encoded
FROM (
  SELECT *, count(*) OVER earlier AS earlier_rows, count(*) FILTER (WHERE y = 1) OVER earlier AS earlier_defaults
  FROM stacked
  WINDOW earlier AS (PARTITION BY feature, value ORDER BY sent_at RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING))
