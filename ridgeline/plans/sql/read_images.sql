-- Valid images, one row per image_id.
SELECT image_id, split, label, pixels
FROM (
  SELECT *, row_number() OVER (PARTITION BY image_id) AS rn FROM images
  WHERE split IN ('train', 'test') AND label BETWEEN 0 AND 9 AND len(pixels) = 784
    AND list_bool_and(list_transform(pixels, lambda p: p IS NOT NULL AND NOT isnan(p) AND p >= 0 AND p <= 1))
) WHERE rn = 1
