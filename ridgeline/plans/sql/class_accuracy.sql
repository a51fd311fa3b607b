-- Share of images whose highest stand-in score is at the true class, per split.
WITH p AS (
WITH v AS (
SELECT image_id, split, label, pixels
FROM (
  SELECT *, row_number() OVER (PARTITION BY image_id) AS rn FROM images
  WHERE split IN ('train', 'test') AND label BETWEEN 0 AND 9 AND len(pixels) = 784
    AND list_bool_and(list_transform(pixels, lambda p: p IS NOT NULL AND NOT isnan(p) AND p >= 0 AND p <= 1))
) WHERE rn = 1
), s AS (
  SELECT image_id, split, label,
         list_transform(range(10), lambda c: list_sum(list_transform(pixels[c * 78 + 1 : c * 78 + 78], lambda p: CAST(p AS DOUBLE)))) AS scores
  FROM v
)
SELECT image_id, split, label, scores, CAST(list_position(scores, list_max(scores)) - 1 AS INTEGER) AS predicted FROM s
)
SELECT split, count(*) AS n, avg(CASE WHEN predicted = label THEN 1.0 ELSE 0.0 END) AS accuracy FROM p GROUP BY split
