-- Every record's features under every variant.
-- uses: variant_features
SELECT cohort, record_id, variant, split, list(value ORDER BY place) AS features FROM variant_features GROUP BY ALL
