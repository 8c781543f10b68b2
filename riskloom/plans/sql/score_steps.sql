-- Per model, split and distinct probability: the cases of each class at or above it, and in all.
SELECT cohort, model, split, probability, sum(target) AS positives, sum(1 - target) AS negatives,
       (sum(positives) OVER (cases ORDER BY probability DESC))::BIGINT AS tp,
       (sum(negatives) OVER (cases ORDER BY probability DESC))::BIGINT AS fp,
       (sum(positives) OVER cases)::BIGINT AS n_positive, (sum(negatives) OVER cases)::BIGINT AS n_negative
FROM holdout_scores WHERE probability IS NOT NULL GROUP BY cohort, model, split, probability
WINDOW cases AS (PARTITION BY cohort, model, split)
