-- Applications and defaults per submission hour, dropping rows behind a 48-hour watermark:
-- each delivery's watermark is the largest submitted_at of earlier deliveries minus 48 hours.
WITH deliveries AS (
  SELECT received_at, max(submitted_at) AS latest FROM application_metadata GROUP BY received_at
), marks AS (
  SELECT received_at,
         max(latest) OVER (ORDER BY received_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           - INTERVAL 48 HOUR AS watermark
  FROM deliveries
), kept AS (
  SELECT time_bucket(INTERVAL 1 HOUR, CAST(a.submitted_at AS TIMESTAMP)) AS window_start, a.application_id,
         a."default" = 1 AS is_default
  FROM application_metadata a JOIN marks m USING (received_at)
  WHERE a.application_id IS NOT NULL AND (m.watermark IS NULL OR a.submitted_at >= m.watermark)
)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end,
       count(DISTINCT application_id) AS applications,
       count(DISTINCT application_id) FILTER (WHERE is_default) AS defaults
FROM kept
GROUP BY window_start
