-- Distinct shingles with dense ids in sorted order.
WITH s AS (
WITH s AS (
SELECT line_id,
       CASE WHEN length(line) >= 5 THEN list_sort(list_distinct([substring(line, i, 5) FOR i IN range(1, length(line) - 3)]))
            WHEN length(line) >= 1 THEN [line]
            ELSE []::VARCHAR[] END AS shingles
FROM doc_lines
)
SELECT line_id, shingles, CAST(len(shingles) AS INTEGER) AS n_shingles FROM s
), d AS (SELECT DISTINCT unnest(shingles) AS shingle FROM s)
SELECT shingle, CAST(row_number() OVER (ORDER BY shingle) - 1 AS BIGINT) AS shingle_id FROM d
