-- Every record's standard features.
-- uses: variant_features
SELECT cohort, record_id, split, target, list(value ORDER BY place) AS features
FROM variant_features WHERE variant = 'standard' GROUP BY ALL
