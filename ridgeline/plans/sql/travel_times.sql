-- Time of the drive along the road in every minute, at the flow-weighted mean speed of each site.
WITH v AS (
  SELECT DISTINCT * FROM ({{valid_readings}}
  ) WHERE ts IS NOT NULL AND flow_in > 0 AND average_speed > 0
), s AS (
  SELECT road, date_trunc('minute', ts) AS minute, km_ref,
         sum(CAST(flow_in AS BIGINT) * average_speed) / sum(flow_in) AS speed
  FROM v GROUP BY ALL
), l AS (
  SELECT *, (km_ref - lag(km_ref) OVER w) * 3.6 / ((speed + lag(speed) OVER w) / 2) AS seconds
  FROM s WINDOW w AS (PARTITION BY road, minute ORDER BY km_ref)
)
SELECT road, minute, min(km_ref) AS from_km_ref, max(km_ref) AS to_km_ref, CAST(count(*) AS INTEGER) AS sites,
       sum(seconds) AS travel_seconds
FROM l GROUP BY road, minute HAVING count(*) > 1
