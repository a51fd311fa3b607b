-- Ten-value indicator of each valid image class and its decoding.
WITH v AS (
SELECT image_id, split, label, pixels
FROM (
  SELECT *, row_number() OVER (PARTITION BY image_id) AS rn FROM images
  WHERE split IN ('train', 'test') AND label BETWEEN 0 AND 9 AND len(pixels) = 784
    AND list_bool_and(list_transform(pixels, lambda p: p IS NOT NULL AND NOT isnan(p) AND p >= 0 AND p <= 1))
) WHERE rn = 1
), o AS (
  SELECT image_id, label, list_transform(range(10), lambda c: CAST(CASE WHEN c = label THEN 1.0 ELSE 0.0 END AS FLOAT)) AS one_hot
  FROM v
)
SELECT image_id, label, one_hot, CAST(list_position(one_hot, CAST(1.0 AS FLOAT)) - 1 AS INTEGER) AS decoded FROM o
