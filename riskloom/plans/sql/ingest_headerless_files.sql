-- Every non-empty line of the headerless diabetes files, judged and typed.
WITH lines AS (
    SELECT DISTINCT delivery_id, line_no, string_split(line_text, ',') AS written
    FROM source_lines WHERE file_kind = 'headerless' AND cohort = 'diabetes' AND line_text != ''
), judged AS (
    SELECT *, CASE
        WHEN len(written) != 9 THEN 'bad_width'
        WHEN len(list_filter(written, lambda cell: cell NOT IN ('', 'NA', 'NaN')
            AND NOT (regexp_full_match(cell, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                AND isfinite(try_cast(cell AS DOUBLE))))) > 0 THEN 'bad_number'
        ELSE 'ok' END AS status,
        list_transform(written, lambda cell: try_cast(nullif(cell, 'NaN') AS DOUBLE)) AS parsed
    FROM lines
)
SELECT delivery_id, line_no, status, v[1] AS pregnancies, v[2] AS glucose, v[3] AS blood_pressure,
       v[4] AS skin_thickness, v[5] AS insulin, v[6] AS bmi, v[7] AS diabetes_pedigree_function, v[8] AS age,
       v[9] AS outcome
FROM (SELECT *, if(status = 'ok', parsed, NULL) AS v FROM judged)
