-- One styled triangle marker per detector row, with a validity flag.
WITH m AS (
  SELECT detector_id, mcs_ds_refer, lane_id,
         [[x, y], [x + 0.000001, y + 0.000001], [x - 0.000001, y + 0.000001], [x, y]] AS ring
  FROM detectors
)
SELECT detector_id, mcs_ds_refer, lane_id, ring, '#0000cd' AS color, '#0000cd' AS fill_color,
       1.0::DOUBLE AS fill_opacity, 6 AS weight,
       COALESCE(len(ring) >= 4 AND ring[1] = ring[-1]
                AND list_bool_and(list_transform(ring, lambda p: len(p) = 2 AND list_bool_and(list_transform(p, lambda v: v IS NOT NULL AND isfinite(v))))), false) AS valid
FROM m
