-- RMSE of the weights (40, -25, 30) on training songs.
WITH scored AS (
WITH rows AS (
WITH t AS (
  SELECT line_id, source, list_filter(string_split(lower(line), ','), lambda t: t <> '') AS tokens
  FROM song_lines
), v AS (
  SELECT line_id, source,
         list_transform(tokens, lambda x: CASE WHEN regexp_full_match(trim(x), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(x) AS DOUBLE)) THEN TRY_CAST(trim(x) AS DOUBLE) END) AS vals
  FROM t WHERE len(tokens) = 13
)
SELECT line_id, source, vals[1] - 1922.0 AS label, [vals[2], vals[3], vals[4]] AS features
FROM v WHERE list_bool_and(list_transform(vals, lambda x: x IS NOT NULL))
)
SELECT line_id, source, label, features[1]*40.0 + features[2]*-25.0 + features[3]*30.0 AS prediction
FROM rows
)
SELECT count(*) AS n, sqrt(avg((label - prediction) * (label - prediction))) AS rmse
FROM scored WHERE source = 'train'
