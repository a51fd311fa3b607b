-- Ten equal-width buckets of E4N normal-reading speeds, empty ones included.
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
), s AS (SELECT CAST(average_speed AS DOUBLE) AS v FROM valid WHERE average_speed IS NOT NULL),
e AS (SELECT min(v) AS lo, max(v) AS hi, count(*) AS n FROM s),
b AS (SELECT CAST(LEAST(FLOOR((v - lo) / ((hi - lo) / 10)), 9) AS INTEGER) AS bucket FROM s, e WHERE hi > lo),
c AS (SELECT bucket, count(*) AS f FROM b GROUP BY bucket),
g AS (SELECT CAST(range AS INTEGER) AS bucket FROM range(10))
SELECT g.bucket, lo + g.bucket * ((hi - lo) / 10) AS lower,
       CASE WHEN g.bucket = 9 THEN hi ELSE lo + (g.bucket + 1) * ((hi - lo) / 10) END AS upper,
       CAST(COALESCE(c.f, 0) AS BIGINT) AS frequency
FROM g CROSS JOIN e LEFT JOIN c ON g.bucket = c.bucket
WHERE e.n > 0 AND e.hi > e.lo
UNION ALL
SELECT 0, lo, lo, CAST(n AS BIGINT) FROM e WHERE n > 0 AND hi = lo
