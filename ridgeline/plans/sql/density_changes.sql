-- Density, its change from the detector's previous valid reading, and the time gap.
WITH valid AS (
WITH parsed AS (
  SELECT ts, detector_number, flow_in, average_speed,
         regexp_extract(ds_reference, '^([^ ]*) ([+-]?[0-9]+),([+-]?[0-9]+)$', 1) AS road,
         TRY_CAST(regexp_extract(ds_reference, '^([^ ]*) ([+-]?[0-9]+),([+-]?[0-9]+)$', 2) AS HUGEINT) * 1000
           + TRY_CAST(regexp_extract(ds_reference, '^([^ ]*) ([+-]?[0-9]+),([+-]?[0-9]+)$', 3) AS HUGEINT) AS km
  FROM readings
  WHERE status = 3 AND regexp_full_match(ds_reference, '^([^ ]*) ([+-]?[0-9]+),([+-]?[0-9]+)$')
)
SELECT ts, road, CAST(km AS INTEGER) AS km_ref, CAST(detector_number - 48 AS SMALLINT) AS lane,
       flow_in, average_speed
FROM parsed
WHERE road = 'E4N' AND km BETWEEN -2147483648 AND 2147483647
), d AS (
  SELECT *, CASE WHEN average_speed = 0 THEN NULL
                 ELSE CAST(flow_in * 60 AS DOUBLE) / average_speed END AS density,
         epoch_ms(ts) // 1000 AS secs
  FROM valid WHERE ts IS NOT NULL AND lane IS NOT NULL
)
SELECT ts, road, km_ref, lane, flow_in, average_speed, density,
       density - lag(density) OVER w AS density_diff,
       secs - lag(secs) OVER w AS time_diff
FROM d
WINDOW w AS (PARTITION BY road, km_ref, lane
             ORDER BY ts ASC NULLS FIRST, flow_in ASC NULLS FIRST, average_speed ASC NULLS FIRST)
