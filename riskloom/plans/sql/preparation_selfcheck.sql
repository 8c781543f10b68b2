-- How each variant's features differ from the standard ones.
-- uses: variant_features
WITH compared AS (
    SELECT cohort, record_id, feature, own.variant, abs(own.value - usual.value) AS gap,
           own.value IS NULL OR gap > 1e-8 + 1e-5 * abs(usual.value) AS differs
    FROM variant_features own JOIN (FROM variant_features WHERE variant = 'standard') usual
    USING (cohort, record_id, feature)
)
SELECT cohort, variant, count(DISTINCT record_id) AS n_rows, count(DISTINCT feature)::INT AS n_features,
       count(*) FILTER (differs) AS n_cells_different, count(DISTINCT record_id) FILTER (differs) AS n_rows_different,
       coalesce(max(gap) FILTER (differs), 0) AS max_abs_diff,
       n_cells_different = 0 AND n_features = max(n_features) OVER (PARTITION BY cohort) AS identical
FROM compared GROUP BY cohort, variant
