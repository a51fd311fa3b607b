-- Previous and next detector position on the same road and lane.
WITH d AS (
  SELECT regexp_extract(mcs_ds_refer, '^([^ ]*) ([+-]?[0-9]+),([+-]?[0-9]+)$', 1) AS road,
         CAST(TRY_CAST(regexp_extract(mcs_ds_refer, '^([^ ]*) ([+-]?[0-9]+),([+-]?[0-9]+)$', 2) AS HUGEINT) * 1000
              + TRY_CAST(regexp_extract(mcs_ds_refer, '^([^ ]*) ([+-]?[0-9]+),([+-]?[0-9]+)$', 3) AS HUGEINT) AS INTEGER) AS km_ref,
         lane_id, detector_id, y, x
  FROM detectors
  WHERE regexp_full_match(mcs_ds_refer, '^([^ ]*) ([+-]?[0-9]+),([+-]?[0-9]+)$')
), s AS (SELECT DISTINCT road, lane_id AS lane, km_ref FROM d)
SELECT road, lane, km_ref,
       lag(km_ref) OVER (PARTITION BY road, lane ORDER BY km_ref) AS prev_km_ref,
       lead(km_ref) OVER (PARTITION BY road, lane ORDER BY km_ref) AS next_km_ref
FROM s
