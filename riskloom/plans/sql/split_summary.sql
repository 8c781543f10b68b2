-- The size and the share of ill patients of each side of the split.
-- uses: stratified_split
SELECT cohort, split, count(*) AS n_rows, count(*) FILTER (target = 1) AS n_positive, avg(target) AS positive_rate
FROM stratified_split GROUP BY cohort, split
