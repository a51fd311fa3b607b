-- Largest flow of every detector and the smallest density measured with it.
SELECT road, km_ref, lane, flow_in AS max_flow, min(density) AS density_at_max
FROM (
  SELECT *, max(flow_in) OVER (PARTITION BY road, km_ref, lane) AS top
  FROM ({{fundamental_diagram}}
  ) WHERE lane IS NOT NULL AND density IS NOT NULL
) WHERE flow_in = top
GROUP BY road, km_ref, lane, flow_in
