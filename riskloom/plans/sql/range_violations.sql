-- Each numeric field's raw values, counted by how they stand to its limits.
-- uses: raw_cells
SELECT cohort, field_name, count(record_id) AS n_rows,
       count(record_id) FILTER (verdict = 'missing') AS n_missing, count(*) FILTER (verdict = 'mark') AS n_zero_marks,
       count(*) FILTER (verdict = 'below') AS n_below, count(*) FILTER (verdict = 'above') AS n_above,
       count(*) FILTER (verdict = 'valid') AS n_valid,
       min(number) FILTER (verdict != 'mark') AS observed_min, max(number) FILTER (verdict != 'mark') AS observed_max
FROM (
    SELECT cohort, field_name, record_id, number, CASE
        WHEN number IS NULL THEN 'missing' WHEN s.zero_is_missing AND number = 0 THEN 'mark'
        WHEN number < min_value THEN 'below' WHEN number > max_value THEN 'above' ELSE 'valid' END AS verdict
    FROM field_specs s LEFT JOIN raw_cells USING (cohort, field_name) WHERE s.kind = 'numeric'
)
GROUP BY cohort, field_name
