-- The encoded features of every logged input.
-- uses: served_features
SELECT id AS prediction_id, cohort, list(value ORDER BY place) AS features
FROM served_features WHERE source = 'log' GROUP BY id, cohort
