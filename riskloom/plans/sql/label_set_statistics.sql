-- Coverage and set sizes of three methods. CV+ counts every residual against every test case.
-- uses: conformal_label_sets
WITH banded AS (
    FROM conformal_label_sets WHERE half_width IS NOT NULL
), residuals AS (
    SELECT cohort, model, fold, abs(target - probability) AS residual
    FROM holdout_scores WHERE split = 'oof' AND probability IS NOT NULL AND fold BETWEEN 0 AND 4
), label_sets AS (
    SELECT cohort, model, 'band' AS method, target, has_negative, has_positive FROM banded
    UNION ALL
    SELECT cohort, model, 'label_set', target, probability <= half_width, 1 - probability <= half_width FROM banded
    UNION ALL
    SELECT cohort, model, 'cv_plus', target,
           count(*) FILTER (means[fold + 1] - residual <= 0) >= floor(0.1 * (count(residual) + 1)),
           count(*) FILTER (means[fold + 1] + residual < 1) < ceil(0.9 * (count(residual) + 1))
    FROM banded JOIN (SELECT case_id, model, fold_probabilities AS means FROM holdout_scores) USING (case_id, model)
    LEFT JOIN residuals USING (cohort, model)
    WHERE len(means) = 5 AND list_count(means) = 5 GROUP BY cohort, model, case_id, target
)
SELECT cohort, model, method, count(*) AS n_test, avg(if(target = 1, has_positive, has_negative)::INT) AS coverage,
       avg(has_negative::INT + has_positive::INT) AS mean_set_size,
       avg((has_negative != has_positive)::INT) AS singleton_rate,
       avg((has_negative AND has_positive)::INT) AS both_labels_rate,
       avg((NOT has_negative AND NOT has_positive)::INT) AS empty_rate
FROM label_sets GROUP BY cohort, model, method
