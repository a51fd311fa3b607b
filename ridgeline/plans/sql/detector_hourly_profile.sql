-- Mean flow, speed and density of every E4N detector per hour of day.
WITH points AS (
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
)
SELECT *, CASE WHEN average_speed = 0 THEN NULL ELSE CAST(flow_in * 60 AS DOUBLE) / average_speed END AS density,
       CAST(hour(ts) AS INTEGER) AS hour
FROM valid
)
SELECT road, km_ref, lane, hour, count(*) AS readings, avg(flow_in) AS mean_flow,
       avg(average_speed) AS mean_speed, avg(density) AS mean_density
FROM points GROUP BY road, km_ref, lane, hour
