-- Each cleaned record's place within its class, in the seeded random order.
-- uses: clean_cohorts
SELECT cohort, record_id, target, count(*) OVER (PARTITION BY cohort, target) AS n_class,
       row_number() OVER (PARTITION BY cohort, target ORDER BY md5('42:' || record_id), record_id) AS place
FROM clean_cohorts
