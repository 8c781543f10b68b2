-- The first 500 records of each class, with four key measurements.
-- uses: seeded_places, clean_cells
SELECT cohort, record_id, target,
       max(number) FILTER (field_name = shown[1]) AS value_1, max(number) FILTER (field_name = shown[2]) AS value_2,
       max(number) FILTER (field_name = shown[3]) AS value_3, max(number) FILTER (field_name = shown[4]) AS value_4
FROM seeded_places JOIN clean_cells USING (cohort, record_id, target)
JOIN (VALUES ('heart', ['thalach', 'oldpeak', 'chol', 'age']), ('diabetes', ['glucose', 'bmi', 'age', 'insulin']),
             ('ckd', ['hemo', 'pcv', 'sc', 'bgr']), ('liver', ['tb', 'db', 'sgot', 'sgpt'])) plots (cohort, shown)
    USING (cohort)
WHERE place <= 500 GROUP BY cohort, record_id, target
