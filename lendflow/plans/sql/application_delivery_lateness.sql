-- Per application delivery: rows, distinct applications, rows over 48 hours late, largest lag in hours.
SELECT
  received_at,
  count(*) AS rows,
  count(DISTINCT application_id) AS applications,
  count(*) FILTER (WHERE (epoch_us(received_at) - epoch_us(submitted_at)) / 3.6e9 > 48) AS late_rows,
  max((epoch_us(received_at) - epoch_us(submitted_at)) / 3.6e9) AS max_lag_hours,
  min(submitted_at) AS oldest_submitted_at
FROM application_metadata
GROUP BY received_at
