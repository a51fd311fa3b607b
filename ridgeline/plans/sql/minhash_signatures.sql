-- Min-hash signatures under the 50 coefficient pairs drawn from seed 0.
WITH s AS (
WITH s AS (
SELECT line_id,
       CASE WHEN length(line) >= 5 THEN list_sort(list_distinct([substring(line, i, 5) FOR i IN range(1, length(line) - 3)]))
            WHEN length(line) >= 1 THEN [line]
            ELSE []::VARCHAR[] END AS shingles
FROM doc_lines
)
SELECT line_id, shingles, CAST(len(shingles) AS INTEGER) AS n_shingles FROM s
), v AS (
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
), coeff(i, a, b) AS (VALUES
  (0, 1826701614, 1640795441),
  (1, 1367864807, 823941273),
  (2, 1097657232, 989821580),
  (3, 579362556, 2141492029),
  (4, 661058652, 1728701086),
  (5, 87989973, 2106327850),
  (6, 161576975, 815020182),
  (7, 35492827, 1472190200),
  (8, 376383646, 2040324894),
  (9, 1746484539, 1396850658),
  (10, 1394609702, 1804554973),
  (11, 1960127675, 1478428095),
  (12, 1081530687, 1511830742),
  (13, 1302740408, 835202397),
  (14, 2084654369, 1879383516),
  (15, 1566581935, 290117534),
  (16, 1357791199, 1243185673),
  (17, 1167425779, 1549384411),
  (18, 1202413558, 1815655708),
  (19, 2008052738, 1128189815),
  (20, 595598246, 806201099),
  (21, 1752032165, 666239354),
  (22, 1440696407, 908297867),
  (23, 5880884, 1043323488),
  (24, 846428920, 1543657888),
  (25, 1841261662, 1910160578),
  (26, 1190382223, 156652360),
  (27, 72124474, 2005843176),
  (28, 1642588603, 1141051469),
  (29, 1566923139, 768359333),
  (30, 1818006482, 1444696807),
  (31, 377217573, 1227350964),
  (32, 191741831, 546762614),
  (33, 1853662620, 691209253),
  (34, 47463575, 1545136976),
  (35, 1162779116, 1276249595),
  (36, 172656924, 1083230752),
  (37, 643626384, 725658830),
  (38, 1033071480, 1633503581),
  (39, 907713895, 840995399),
  (40, 865948038, 704750836),
  (41, 60816031, 1911849612),
  (42, 11494708, 566779217),
  (43, 266896304, 487817217),
  (44, 17790420, 1533673821),
  (45, 1440154964, 1338284201),
  (46, 1128755549, 104252791),
  (47, 1389828892, 180421576),
  (48, 552547096, 809899613),
  (49, 1321529463, 1788089690)
), pairs AS (
  SELECT s.line_id, v.shingle_id FROM (SELECT line_id, unnest(shingles) AS shingle FROM s) s JOIN v USING (shingle)
), h AS (
  SELECT line_id, i, min((CAST(a AS HUGEINT) * (shingle_id % 2147483647) + b) % 2147483647) AS m
  FROM pairs, coeff GROUP BY line_id, i
)
SELECT line_id, list(CAST(m AS BIGINT) ORDER BY i) AS signature FROM h GROUP BY line_id
