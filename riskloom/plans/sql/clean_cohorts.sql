-- The first record of each distinct labelled patient.
-- uses: raw_cells
SELECT cohort, min(record_id) AS record_id, target, numbers, texts
FROM (
    SELECT cohort, record_id, target,
           list(if(zero_is_missing AND number = 0, NULL, number) ORDER BY field_no) FILTER (NOT is_text) AS numbers,
           coalesce(list(text ORDER BY field_no) FILTER (is_text), []) AS texts
    FROM raw_cells WHERE target IS NOT NULL GROUP BY cohort, record_id, target
)
GROUP BY cohort, target, numbers, texts
