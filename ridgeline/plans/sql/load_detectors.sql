-- Detector metadata with the parsed site struct.
SELECT y, x, detector_id,
       CASE WHEN regexp_full_match(mcs_ds_refer, '^([^ ]*) ([+-]?[0-9]+),([+-]?[0-9]+)$')
                 AND TRY_CAST(regexp_extract(mcs_ds_refer, '^([^ ]*) ([+-]?[0-9]+),([+-]?[0-9]+)$', 2) AS HUGEINT) * 1000
                     + TRY_CAST(regexp_extract(mcs_ds_refer, '^([^ ]*) ([+-]?[0-9]+),([+-]?[0-9]+)$', 3) AS HUGEINT) BETWEEN -2147483648 AND 2147483647
            THEN {'road': regexp_extract(mcs_ds_refer, '^([^ ]*) ([+-]?[0-9]+),([+-]?[0-9]+)$', 1),
                  'km_ref': CAST(TRY_CAST(regexp_extract(mcs_ds_refer, '^([^ ]*) ([+-]?[0-9]+),([+-]?[0-9]+)$', 2) AS HUGEINT) * 1000
                                 + TRY_CAST(regexp_extract(mcs_ds_refer, '^([^ ]*) ([+-]?[0-9]+),([+-]?[0-9]+)$', 3) AS HUGEINT) AS INTEGER)}
       END AS site,
       lane_id, site_valid_from, site_valid_to, detector_valid_from, detector_valid_to
FROM detectors
