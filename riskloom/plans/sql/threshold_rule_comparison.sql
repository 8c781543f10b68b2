-- Four thresholds from the out-of-fold cases, scored on the test cases.
-- uses: youden_threshold
WITH grid AS (
    SELECT cohort, model, k / 100 AS threshold,
           2 * count(*) FILTER (target = 1 AND probability >= k / 100)
               / greatest(1, sum(target) + count(*) FILTER (probability >= k / 100)) AS f1
    FROM (SELECT *, unnest(range(5, 96)) AS k FROM holdout_scores WHERE split = 'oof' AND probability IS NOT NULL)
    GROUP BY cohort, model, k
), rules AS (
    SELECT cohort, model, 'f1' AS rule, first(threshold ORDER BY f1 DESC, threshold) AS threshold FROM grid GROUP BY 1,
           2
    UNION ALL
    SELECT cohort, model, unnest(['fixed', 'youden', 'prevalence']),
           unnest([0.5, decision_threshold, n_positive / (n_positive + n_negative)])
    FROM youden_threshold
), scored AS (
    SELECT cohort, model, rule, threshold,
           avg((probability >= threshold)::INT) FILTER (target = 1) AS found,
           avg((probability < threshold)::INT) FILTER (target = 0) AS specificity,
           coalesce(avg(target) FILTER (probability >= threshold), 0) AS "precision"
    FROM rules JOIN holdout_scores USING (cohort, model) WHERE split = 'test' AND probability IS NOT NULL
    GROUP BY cohort, model, rule, threshold
)
SELECT cohort, model, rule, threshold, list_avg([found, specificity]) AS balanced_accuracy,
       coalesce(found, 0) AS sensitivity, specificity, "precision",
       coalesce(2 * "precision" * found / nullif("precision" + found, 0), 0) AS f1
FROM scored
