-- Animation frames of all located queue ends with markers aged 0 to 3 minutes.
WITH located AS (
WITH q AS (
WITH changes AS (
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
)
SELECT * FROM changes
WHERE time_diff = 60 AND density > 30 AND density_diff > 20
), d AS (
  SELECT regexp_extract(mcs_ds_refer, '^([^ ]*) ([+-]?[0-9]+),([+-]?[0-9]+)$', 1) AS road,
         CAST(TRY_CAST(regexp_extract(mcs_ds_refer, '^([^ ]*) ([+-]?[0-9]+),([+-]?[0-9]+)$', 2) AS HUGEINT) * 1000
              + TRY_CAST(regexp_extract(mcs_ds_refer, '^([^ ]*) ([+-]?[0-9]+),([+-]?[0-9]+)$', 3) AS HUGEINT) AS INTEGER) AS km_ref,
         lane_id, detector_id, y, x
  FROM detectors
  WHERE regexp_full_match(mcs_ds_refer, '^([^ ]*) ([+-]?[0-9]+),([+-]?[0-9]+)$')
)
SELECT q.ts, q.road, q.km_ref, q.lane, q.density, q.density_diff, d.detector_id, d.y, d.x
FROM q JOIN d ON q.road = d.road AND q.km_ref = d.km_ref AND q.lane = d.lane_id
), styles(age, color, opacity) AS (
  VALUES (0, '#000080', 1.0), (1, '#6495ed', 0.9), (2, '#b0c4de', 0.8), (3, '#e0ffff', 0.7)
), framed AS (
  SELECT l.ts + s.age * INTERVAL 1 MINUTE AS frame_ts, CAST(s.age AS INTEGER) AS age, l.ts, l.road, l.km_ref,
         l.lane, l.detector_id, l.x, l.y, l.density, s.color, CAST(s.opacity AS DOUBLE) AS opacity,
         5 AS weight,
         [[l.x, l.y], [l.x + 0.0005, l.y + 0.0005], [l.x - 0.0005, l.y + 0.0005], [l.x, l.y]] AS ring
  FROM located l, styles s
)
SELECT * FROM framed
WHERE epoch_us(frame_ts) % 60000000 = 0
