-- Songs with 1998 < year <= 2000.
WITH songs AS (
WITH f AS (
  SELECT line_id, string_split(line, ',') AS f FROM song_lines WHERE source = 'train'
), p AS (
  SELECT line_id, CASE WHEN regexp_full_match(trim(f[1]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(f[1]) AS DOUBLE)) THEN TRY_CAST(trim(f[1]) AS DOUBLE) END AS year, CASE WHEN regexp_full_match(trim(f[2]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(f[2]) AS DOUBLE)) THEN TRY_CAST(trim(f[2]) AS DOUBLE) END AS feature1,
         CASE WHEN regexp_full_match(trim(f[3]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(f[3]) AS DOUBLE)) THEN TRY_CAST(trim(f[3]) AS DOUBLE) END AS feature2, CASE WHEN regexp_full_match(trim(f[4]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(f[4]) AS DOUBLE)) THEN TRY_CAST(trim(f[4]) AS DOUBLE) END AS feature3
  FROM f
)
SELECT * FROM p
WHERE year IS NOT NULL AND feature1 IS NOT NULL AND feature2 IS NOT NULL AND feature3 IS NOT NULL
)
SELECT * FROM songs WHERE year > 1998 AND year <= 2000
