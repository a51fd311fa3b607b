-- Runs of queue ends of a detector with at most 180 seconds between neighbours.
WITH e AS (
  SELECT *, epoch_ms(ts) // 1000 AS secs FROM ({{queue_ends}}
  )
), b AS (
  SELECT *, CASE WHEN secs - lag(secs) OVER w <= 180 THEN 0 ELSE 1 END AS begins
  FROM e WINDOW w AS (PARTITION BY road, km_ref, lane ORDER BY ts)
), n AS (
  SELECT *, sum(begins) OVER (PARTITION BY road, km_ref, lane ORDER BY ts) AS number FROM b
)
SELECT road, km_ref, lane, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS queue_ends, max(density) AS peak_density
FROM n GROUP BY road, km_ref, lane, number
