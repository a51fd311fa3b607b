-- Readings with the parsed site struct and lane number.
SELECT ts,
       CASE WHEN regexp_full_match(ds_reference, '^([^ ]*) ([+-]?[0-9]+),([+-]?[0-9]+)$')
                 AND TRY_CAST(regexp_extract(ds_reference, '^([^ ]*) ([+-]?[0-9]+),([+-]?[0-9]+)$', 2) AS HUGEINT) * 1000
                     + TRY_CAST(regexp_extract(ds_reference, '^([^ ]*) ([+-]?[0-9]+),([+-]?[0-9]+)$', 3) AS HUGEINT) BETWEEN -2147483648 AND 2147483647
            THEN {'road': regexp_extract(ds_reference, '^([^ ]*) ([+-]?[0-9]+),([+-]?[0-9]+)$', 1),
                  'km_ref': CAST(TRY_CAST(regexp_extract(ds_reference, '^([^ ]*) ([+-]?[0-9]+),([+-]?[0-9]+)$', 2) AS HUGEINT) * 1000
                                 + TRY_CAST(regexp_extract(ds_reference, '^([^ ]*) ([+-]?[0-9]+),([+-]?[0-9]+)$', 3) AS HUGEINT) AS INTEGER)}
       END AS ds_reference,
       CAST(detector_number - 48 AS SMALLINT) AS detector_number,
       traffic_direction, flow_in, average_speed, sign_aid_det_comms, status,
       legend_group, legend_sign, legend_subsign, protocol_version
FROM readings
