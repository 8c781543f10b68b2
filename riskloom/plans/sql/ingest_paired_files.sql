-- Every numbered line of the feature and diagnosis files, paired and judged.
WITH lines AS (
    SELECT DISTINCT * FROM source_lines WHERE line_no >= 1
), pairs AS (
    SELECT delivery_id, cohort, line_no, f.line_text, t.line_text AS target_text,
           string_split(f.line_text, ',') AS written
    FROM (FROM lines WHERE file_kind = 'features') f
    FULL JOIN (FROM lines WHERE file_kind = 'targets') t USING (delivery_id, cohort, line_no)
), judged AS (
    SELECT *, CASE
        WHEN line_text IS NULL OR line_text = '' THEN 'no_features'
        WHEN target_text IS NULL OR target_text IN ('', 'NA', 'NaN') THEN 'no_target'
        WHEN len(written) != len(kinds) THEN 'bad_width'
        WHEN len(list_filter(written, lambda cell, i: kinds[i] = 'numeric' AND cell NOT IN ('', 'NA', 'NaN')
            AND NOT (regexp_full_match(cell, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                AND isfinite(try_cast(cell AS DOUBLE))))) > 0 THEN 'bad_number'
        ELSE 'ok' END AS status
    FROM pairs JOIN (SELECT cohort, list(kind ORDER BY field_no) AS kinds FROM field_specs GROUP BY 1) USING (cohort)
)
SELECT delivery_id, cohort, line_no, status,
       if(status = 'ok', list_transform(written, lambda cell: if(cell IN ('', 'NA', 'NaN'), NULL, cell)),
           NULL) AS cells,
       if(status = 'ok', target_text, NULL) AS diagnosis
FROM judged
