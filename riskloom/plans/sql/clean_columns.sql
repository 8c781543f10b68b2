-- The cleaned cells, with the target as each cohort's last column.
-- uses: clean_cells, clean_cohorts
SELECT cohort, record_id, field_name AS column_name, field_no, is_text, number, text FROM clean_cells
UNION ALL
SELECT cohort, record_id, 'target', 1000000, false, target, NULL FROM clean_cohorts
