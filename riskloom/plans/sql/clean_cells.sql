-- One row per cleaned record and field.
-- uses: raw_cells, clean_cohorts
SELECT * REPLACE (if(zero_is_missing AND number = 0, NULL, number) AS number)
FROM raw_cells SEMI JOIN clean_cohorts USING (cohort, record_id)
