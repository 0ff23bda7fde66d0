-- Per application, the customer's other applications in the 7 and 30 days before it and the hours since the last one.
WITH once AS (
  SELECT customer_ref, application_id, min(submitted_at) AS submitted_at
  FROM application_metadata WHERE application_id IS NOT NULL GROUP BY ALL
)
SELECT a.customer_ref, a.application_id, a.submitted_at,
  count(p.submitted_at) FILTER (WHERE epoch_us(a.submitted_at) - epoch_us(p.submitted_at) <= 7 * 86400000000) AS previous_7d,
  count(p.submitted_at) FILTER (WHERE epoch_us(a.submitted_at) - epoch_us(p.submitted_at) <= 30 * 86400000000) AS previous_30d,
  min(epoch_us(a.submitted_at) - epoch_us(p.submitted_at)) / 3.6e9 AS hours_since_previous
FROM once a LEFT JOIN once p ON p.customer_ref = a.customer_ref AND p.submitted_at < a.submitted_at
GROUP BY ALL
