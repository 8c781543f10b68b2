-- A 90% band around every test probability.
WITH widths AS (
    SELECT cohort, model,
           list_sort(list(abs(target - probability)))[least(count(*), ceil(0.9 * (count(*) + 1)))::BIGINT] AS half_width
    FROM holdout_scores WHERE split = 'oof' AND probability IS NOT NULL GROUP BY cohort, model
)
SELECT case_id, model, cohort, target, probability, half_width,
       greatest(0, probability - coalesce(half_width, 0)) AS probability_low,
       least(1, probability + coalesce(half_width, 0)) AS probability_high,
       probability_low = 0 AS has_negative, probability_high = 1 AS has_positive,
       if(target = 1, has_positive, has_negative) AS covered
FROM holdout_scores LEFT JOIN widths USING (cohort, model) WHERE split = 'test' AND probability IS NOT NULL
