-- Typed readings of the late lines that parse.
WITH f AS (
  SELECT batch_id, line_no, line,
         list_transform(string_split(line, ';'), lambda x: regexp_replace(x, '^ +| +$', '', 'g')) AS f
  FROM reading_lines
), t AS (
  SELECT batch_id, line_no, line, f,
         CASE WHEN regexp_full_match(f[1], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}')
              THEN TRY_CAST(f[1] AS TIMESTAMP) END AS ts,
         list_transform(f[3:11], lambda x: CASE WHEN regexp_full_match(x, '[+-]?[0-9]+') THEN TRY_CAST(x AS SMALLINT) END) AS s
  FROM f
), g AS (
  SELECT *, COALESCE(len(f) = 12 AND ts IS NOT NULL AND list_bool_and(list_transform(s, lambda x: x IS NOT NULL)), false) AS good
  FROM t
)
SELECT batch_id, line_no, ts, NULLIF(f[2], '') AS ds_reference,
       s[1] AS detector_number, s[2] AS traffic_direction, s[3] AS flow_in, s[4] AS average_speed,
       s[5] AS sign_aid_det_comms, s[6] AS status, s[7] AS legend_group, s[8] AS legend_sign,
       s[9] AS legend_subsign, NULLIF(f[12], '') AS protocol_version
FROM g WHERE good
