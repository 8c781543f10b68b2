-- The origin and one point per distinct test probability.
-- uses: score_steps
SELECT cohort, model, row_number() OVER (PARTITION BY cohort, model
       ORDER BY threshold DESC NULLS FIRST) - 1 AS point_no,
       threshold, tp, fp, tp / nullif(n_positive, 0) AS tpr, fp / nullif(n_negative, 0) AS fpr
FROM (
    SELECT cohort, model, probability AS threshold, tp, fp, n_positive, n_negative FROM score_steps WHERE split = 'test'
    UNION
    SELECT cohort, model, NULL, 0, 0, n_positive, n_negative FROM score_steps WHERE split = 'test'
)
