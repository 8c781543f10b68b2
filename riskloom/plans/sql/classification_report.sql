-- Scores of both classes and their averages.
WITH classes AS (
    SELECT cohort, model, if(class = 1, 'positive', 'negative') AS entry, count(*) FILTER (target = class) AS support,
           coalesce(avg((target = class)::INT) FILTER (called = class), 0) AS "precision",
           coalesce(avg((called = class)::INT) FILTER (target = class), 0) AS recall,
           coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1,
           avg((called = target)::INT) AS accuracy
    FROM (SELECT *, (probability > 0.5)::INT AS called, unnest([0, 1]) AS class FROM holdout_scores)
    WHERE split = 'test' AND probability IS NOT NULL GROUP BY cohort, model, class
)
FROM classes
UNION ALL
SELECT cohort, model, 'macro', sum(support)::BIGINT, avg("precision"), avg(recall), avg(f1), max(accuracy)
FROM classes GROUP BY cohort, model
UNION ALL
SELECT cohort, model, 'weighted', sum(support)::BIGINT, sum("precision" * support) / sum(support),
       sum(recall * support) / sum(support), sum(f1 * support) / sum(support), max(accuracy)
FROM classes GROUP BY cohort, model
