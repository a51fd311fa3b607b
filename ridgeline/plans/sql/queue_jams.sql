-- Chains of episodes of neighbouring detectors, each starting at most 300 seconds after the other ends.
WITH RECURSIVE ep AS (
  SELECT *, row_number() OVER (ORDER BY road, lane, km_ref, start_ts) AS id,
         epoch_ms(start_ts) // 1000 AS first, epoch_ms(end_ts) // 1000 + 300 AS last
  FROM ({{queue_episodes}}
  )
), links AS (
  SELECT a.id AS a, b.id AS b
  FROM ep a JOIN ({{detector_topology}}
  ) t ON t.road = a.road AND t.lane = a.lane AND t.km_ref = a.km_ref
  JOIN ep b ON b.road = a.road AND b.lane = a.lane AND b.km_ref IN (t.prev_km_ref, t.next_km_ref)
           AND b.first <= a.last AND a.first <= b.last
), reached AS (
  SELECT id AS a, id AS b FROM ep
  UNION
  SELECT r.a, l.b FROM reached r JOIN links l ON l.a = r.b
), jam AS (SELECT a AS id, min(b) AS jam FROM reached GROUP BY a)
SELECT road, lane, arg_min(km_ref, (start_ts, km_ref)) AS start_km_ref, min(start_ts) AS start_ts, max(end_ts) AS end_ts,
       min(km_ref) AS from_km_ref, max(km_ref) AS to_km_ref, count(*) AS episodes, max(peak_density) AS peak_density
FROM ep JOIN jam USING (id) GROUP BY road, lane, jam
