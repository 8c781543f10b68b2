-- Agreement between each input's feature strengths under two baselines.
-- uses: served_features
WITH strengths AS (
    SELECT id, cohort, place, round(abs(contribution), 9) AS a,
           round(abs(weight * (value - avg(value) OVER (PARTITION BY cohort, place))), 9) AS b
    FROM served_features WHERE source = 'log'
), ranks AS (
    SELECT id, cohort,
           rank() OVER (PARTITION BY id ORDER BY a) + (count(*) OVER (PARTITION BY id, a) - 1) / 2 AS rank_a,
           rank() OVER (PARTITION BY id ORDER BY b) + (count(*) OVER (PARTITION BY id, b) - 1) / 2 AS rank_b,
           row_number() OVER (PARTITION BY id ORDER BY a DESC, place) <= 3
               AND row_number() OVER (PARTITION BY id ORDER BY b DESC, place) <= 3 AS leads_both
    FROM strengths
)
SELECT id AS prediction_id, cohort, if(isfinite(corr(rank_a, rank_b)), corr(rank_a, rank_b), NULL) AS spearman,
       (count(*) FILTER (leads_both))::INT AS top3_overlap
FROM ranks GROUP BY id, cohort
