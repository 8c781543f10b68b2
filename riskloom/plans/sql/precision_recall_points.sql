-- One point per distinct test probability, and the closing point.
-- uses: score_steps
SELECT cohort, model, row_number() OVER (PARTITION BY cohort, model ORDER BY threshold NULLS LAST) AS point_no,
       threshold, "precision", recall, prevalence
FROM (
    SELECT cohort, model, probability AS threshold, tp / (tp + fp) AS "precision",
           if(n_positive = 0, 1, tp / nullif(n_positive, 0)) AS recall,
           n_positive / (n_positive + n_negative) AS prevalence
    FROM score_steps WHERE split = 'test'
    UNION
    SELECT cohort, model, NULL, 1, 0, n_positive / (n_positive + n_negative) FROM score_steps WHERE split = 'test'
)
