-- Three repeats of up to five folds within each class.
-- uses: clean_cohorts
SELECT cohort, record_id, repeat_no, target, n_folds,
       (n_folds * (row_number() OVER (stratum ORDER BY md5('42:' || repeat_no || ':' || record_id), record_id) - 1)
           // count(*) OVER stratum)::INT AS fold
FROM (SELECT *, unnest([0, 1, 2]) AS repeat_no FROM clean_cohorts)
JOIN (SELECT cohort, greatest(2, least(5, sum(target), sum(1 - target)))::INT AS n_folds FROM clean_cohorts GROUP BY 1)
    USING (cohort)
WINDOW stratum AS (PARTITION BY cohort, target, repeat_no)
