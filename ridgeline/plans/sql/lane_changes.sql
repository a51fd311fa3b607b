-- Neighbouring sites whose sets of reporting lanes differ.
WITH s AS (
  SELECT road, km_ref, list_sort(list(DISTINCT lane)) AS here
  FROM ({{valid_readings}}
  ) WHERE lane IS NOT NULL GROUP BY road, km_ref
), p AS (
  SELECT *, lead(km_ref) OVER w AS next_km_ref, lead(here) OVER w AS there
  FROM s WINDOW w AS (PARTITION BY road ORDER BY km_ref)
)
SELECT road, km_ref, next_km_ref, CAST(len(here) AS INTEGER) AS lanes, CAST(len(there) AS INTEGER) AS next_lanes,
       list_filter(here, lambda l: NOT list_contains(there, l)) AS ended,
       list_filter(there, lambda l: NOT list_contains(here, l)) AS begun
FROM p WHERE here <> there
