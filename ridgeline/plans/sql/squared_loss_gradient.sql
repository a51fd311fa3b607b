-- Gradient of the summed squared loss at fixed weights over ten features.
WITH rows AS (
WITH t AS (
  SELECT line_id, source, list_filter(string_split(lower(line), ','), lambda t: t <> '') AS tokens
  FROM song_lines
), v AS (
  SELECT line_id, source,
         list_transform(tokens, lambda x: CASE WHEN regexp_full_match(trim(x), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(x) AS DOUBLE)) THEN TRY_CAST(trim(x) AS DOUBLE) END) AS vals
  FROM t WHERE len(tokens) = 13
)
SELECT line_id, source, vals[1] - 1922.0 AS label, [vals[2], vals[3], vals[4], vals[5], vals[6], vals[7], vals[8], vals[9], vals[10], vals[11]] AS features
FROM v WHERE list_bool_and(list_transform(vals, lambda x: x IS NOT NULL))
), r AS (SELECT features, (features[1]*(10.0) + features[2]*(-5.0) + features[3]*(8.0) + features[4]*(2.0) + features[5]*(-3.0) + features[6]*(4.0) + features[7]*(1.0) + features[8]*(-1.0) + features[9]*(6.0) + features[10]*(3.0)) - label AS res FROM rows WHERE source = 'train'),
idx AS (SELECT CAST(range AS INTEGER) AS i FROM range(10))
SELECT i AS "index", sum(res * features[i + 1]) AS gradient FROM r, idx GROUP BY i
