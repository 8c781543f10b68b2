-- One row per raw record and field. Text is stripped, and NaN and infinities are null.
WITH cells AS (
    SELECT 'heart' AS cohort, record_id, (num > 0)::INT AS target, field_name, written, false AS is_text
    FROM (SELECT record_id, num, COLUMNS(* EXCLUDE (record_id, num))::VARCHAR FROM heart_records)
    UNPIVOT INCLUDE NULLS (written FOR field_name IN (COLUMNS(* EXCLUDE (record_id, num))))
    UNION ALL
    SELECT 'diabetes', record_id, (outcome = 1)::INT, field_name, written, false
    FROM (SELECT record_id, outcome, COLUMNS(* EXCLUDE (record_id, outcome))::VARCHAR FROM diabetes_records)
    UNPIVOT INCLUDE NULLS (written FOR field_name IN (COLUMNS(* EXCLUDE (record_id, outcome))))
    UNION ALL
    SELECT 'ckd', record_id, regexp_full_match(ckd_class, '[\t-\r\x{85}\pZ]*ckd[\t-\r\x{85}\pZ]*')::INT, field_name,
           written, field_name IN ('rbc', 'pc', 'pcc', 'ba', 'htn', 'dm', 'cad', 'appet', 'pe', 'ane')
    FROM (SELECT record_id, ckd_class, COLUMNS(* EXCLUDE (record_id, ckd_class))::VARCHAR FROM ckd_records)
    UNPIVOT INCLUDE NULLS (written FOR field_name IN (COLUMNS(* EXCLUDE (record_id, ckd_class))))
    UNION ALL
    SELECT 'liver', record_id, (selector = 1)::INT, field_name, written, field_name = 'gender'
    FROM (SELECT record_id, selector, COLUMNS(* EXCLUDE (record_id, selector))::VARCHAR FROM liver_records)
    UNPIVOT INCLUDE NULLS (written FOR field_name IN (COLUMNS(* EXCLUDE (record_id, selector))))
)
SELECT cohort, record_id, target, field_name, field_no, kind, zero_is_missing, is_text,
       if(NOT is_text AND isfinite(try_cast(written AS DOUBLE)), try_cast(written AS DOUBLE), NULL) AS number,
       if(is_text, regexp_replace(written, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g'), NULL) AS text,
       coalesce(text, if(number = 0, '0', regexp_replace(number::VARCHAR, '\.0$', ''))) AS category
FROM cells JOIN field_specs USING (cohort, field_name)
