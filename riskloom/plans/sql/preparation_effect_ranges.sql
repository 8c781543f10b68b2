-- The variants' effects over all studies.
-- uses: preparation_effect_tests
SELECT if(model = 'transformer', 'main', 'baseline') AS model_group, variant, count(*) AS n_comparisons,
       min(mean_diff) AS min_diff, max(mean_diff) AS max_diff, max(abs(mean_diff)) AS max_abs_diff,
       count(p_value) AS n_tested, count(*) FILTER (p_value < 0.05) AS n_significant, min(p_value) AS min_p
FROM preparation_effect_tests WHERE n_pairs > 0 GROUP BY model_group, variant
