-- What became of each cohort's raw rows.
-- uses: raw_cells, clean_cohorts
SELECT cohort, count(r.record_id) AS n_raw, count(r.record_id) - count(r.target) AS n_unlabelled,
       count(r.target) - count(c.target) AS n_duplicates, count(c.target) AS n_clean,
       count(*) FILTER (c.target = 1) AS n_positive, count(*) FILTER (c.target = 0) AS n_negative,
       avg(c.target) AS prevalence
FROM (VALUES ('heart'), ('diabetes'), ('ckd'), ('liver')) known (cohort)
LEFT JOIN (SELECT DISTINCT cohort, record_id, target FROM raw_cells) r USING (cohort)
LEFT JOIN clean_cohorts c USING (cohort, record_id)
GROUP BY cohort
