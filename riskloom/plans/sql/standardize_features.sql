-- Standard features as standard scores of the train split.
-- uses: variant_features
SELECT cohort, record_id, split, target, list((value - mean) / deviation ORDER BY place) AS features
FROM variant_features JOIN (
    SELECT variant, cohort, place, avg(value) AS mean, if(min(value) = max(value), 1, stddev_pop(value)) AS deviation
    FROM variant_features WHERE variant = 'standard' AND split = 'train' GROUP BY variant, cohort, place
) USING (variant, cohort, place)
GROUP BY cohort, record_id, split, target
