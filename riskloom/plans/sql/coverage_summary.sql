-- Pooled coverage with its Wilson interval.
-- uses: current_files, saved_folds
WITH pooled AS (
    SELECT file_id, sum(n_test) AS n, sum(covered) AS k, avg(h) AS mean_h, avg(width) AS mean_width
    FROM (SELECT file_id, (entry ->> 'n_test')::DOUBLE AS n_test, (entry ->> 'covered')::DOUBLE AS covered,
                 (entry ->> 'h')::DOUBLE AS h, (entry ->> 'mean_width')::DOUBLE AS width FROM saved_folds)
    WHERE covered BETWEEN 0 AND n_test GROUP BY file_id
), shares AS (
    SELECT *, nullif(n, 0) AS trials, k / trials AS coverage, 1.96 * 1.96 / trials AS pull,
           1.96 * sqrt(coverage * (1 - coverage) / trials + pull / (4 * trials)) AS margin
    FROM pooled
)
SELECT file_id, study_id, cohort, model, coalesce(n, 0)::BIGINT AS n_cases, coalesce(k, 0)::BIGINT AS n_covered,
       coverage,
       (coverage + pull / 2 - margin) / (1 + pull) AS wilson_low,
       (coverage + pull / 2 + margin) / (1 + pull) AS wilson_high,
       mean_h, mean_width
FROM current_files LEFT JOIN shares USING (file_id) WHERE kind = 'coverage'
