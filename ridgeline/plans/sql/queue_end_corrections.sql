-- Queue ends that differ between the readings as they were and with late deliveries merged in.
WITH before AS (
  SELECT * FROM ({{queue_ends}}
  )
), merged AS (
  SELECT * FROM ({{merge_late_readings}}
  )
), after AS (
  WITH readings AS (SELECT * FROM merged)
  SELECT * FROM ({{queue_ends}}
  )
)
SELECT coalesce(b.ts, a.ts) AS ts, coalesce(b.road, a.road) AS road, coalesce(b.km_ref, a.km_ref) AS km_ref,
       coalesce(b.lane, a.lane) AS lane,
       CASE WHEN b.ts IS NULL THEN 'added' WHEN a.ts IS NULL THEN 'removed' ELSE 'changed' END AS change,
       b.density AS old_density, b.density_diff AS old_density_diff,
       a.density AS new_density, a.density_diff AS new_density_diff
FROM before b FULL JOIN after a ON a.ts = b.ts AND a.road = b.road AND a.km_ref = b.km_ref AND a.lane = b.lane
WHERE b.ts IS NULL OR a.ts IS NULL OR a.density <> b.density OR a.density_diff <> b.density_diff
