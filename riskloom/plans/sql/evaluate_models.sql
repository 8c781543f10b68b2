-- Test scores under the default rule and at the learned threshold. The ROC area is the rank-sum statistic.
-- uses: youden_threshold
WITH cases AS (
    SELECT cohort, model, target = 1 AS ill, coalesce(y.decision_threshold, 0.5) AS threshold,
           probability > 0.5 AS called, probability >= threshold AS served,
           rank() OVER (PARTITION BY cohort, model ORDER BY probability)
               + (count(*) OVER (PARTITION BY cohort, model, probability) - 1) / 2 AS mean_rank
    FROM holdout_scores LEFT JOIN youden_threshold y USING (cohort, model)
    WHERE split = 'test' AND probability IS NOT NULL
), counts AS (
    SELECT cohort, model, threshold, count(*) AS n, count(*) FILTER (ill) AS p, sum(mean_rank) FILTER (ill) AS rank_sum,
           count(*) FILTER (ill AND called) AS tp, count(*) FILTER (NOT ill AND called) AS fp,
           count(*) FILTER (ill AND served) AS served_tp, count(*) FILTER (NOT ill AND served) AS served_fp
    FROM cases GROUP BY cohort, model, threshold
)
SELECT cohort, model, n AS n_test, (rank_sum - p * (p + 1) / 2) / nullif(p * (n - p), 0) AS roc_auc,
       n - p - fp AS tn, fp, p - tp AS fn, tp, (tp + tn) / n AS accuracy,
       tp / greatest(tp + fp, 1) AS "precision", tp / greatest(p, 1) AS recall, 2 * tp / greatest(tp + fp + p, 1) AS f1,
       threshold AS decision_threshold,
       n - p - served_fp AS served_tn, served_fp, p - served_tp AS served_fn, served_tp,
       (served_tp + served_tn) / n AS served_accuracy,
       served_tp / greatest(served_tp + served_fp, 1) AS served_precision,
       served_tp / greatest(p, 1) AS served_recall, 2 * served_tp / greatest(served_tp + served_fp + p, 1) AS served_f1
FROM counts
