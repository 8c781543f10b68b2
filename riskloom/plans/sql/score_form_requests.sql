-- The full prediction of every valid request.
-- uses: served_features
WITH bundles AS (
    SELECT *, coalesce(nullif(decision_threshold, 0), 0.5) AS threshold,
           coalesce(residuals[least(
               len(residuals), ceil((len(residuals) + 1) * (1 - coalesce(conformal_alpha, 0.1))))::BIGINT],
               0) AS half_width,
           list_aggregate(novelty.distances, 'quantile_cont', 0.975) AS cutoff
    FROM model_bundles
), patients AS (
    SELECT id AS request_id, cohort, sum(weight * value) AS log_odds,
           list(value - novelty.center[place] ORDER BY place) AS offsets
    FROM served_features JOIN model_bundles USING (cohort) WHERE source = 'form' GROUP BY id, cohort
), scored AS (
    SELECT *, 1 / (1 + exp(-intercept - log_odds)) AS probability,
           sqrt(greatest(0, list_sum(list_transform(novelty.inverse_covariance, lambda line, i:
               offsets[i] * list_sum(list_transform(line, lambda entry, j: entry * offsets[j])))))) AS distance
    FROM patients JOIN bundles USING (cohort)
)
SELECT request_id, site_id, cohort, submitted_at, probability,
       greatest(0, probability - half_width) AS probability_low, least(1, probability + half_width) AS probability_high,
       if(probability >= threshold, positive_label, negative_label) AS predicted_label,
       CASE WHEN probability < 0.33 THEN 'Low' WHEN probability < 0.66 THEN 'Moderate' ELSE 'High' END AS risk_level,
       greatest(probability, 1 - probability) AS confidence, threshold AS decision_threshold,
       coalesce(distance > cutoff, false) AS out_of_distribution,
       coalesce(len(list_filter(novelty.distances, lambda d: d < distance)) / len(novelty.distances),
           0) AS novelty_score
FROM scored JOIN (SELECT DISTINCT request_id, site_id, submitted_at FROM form_requests) USING (request_id)
