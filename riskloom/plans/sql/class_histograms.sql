-- A hundred bins per numeric field, normalised within each class.
-- uses: clean_cells
WITH ranged AS (
    SELECT cohort, field_name, target, number,
           if(min(number) OVER field = max(number) OVER field, 0.5, 0) AS margin,
           min(number) OVER field - margin AS low, max(number) OVER field + margin AS high,
           count(*) OVER (PARTITION BY cohort, field_name, target) AS n_class
    FROM clean_cells WHERE kind = 'numeric' AND number IS NOT NULL
    WINDOW field AS (PARTITION BY cohort, field_name)
), binned AS (
    SELECT *, (high - low) / 100 AS width, least(99, floor((number - low) / width + 1e-9))::INT AS bin_no FROM ranged
)
SELECT cohort, field_name, target, bin_no, low + bin_no * width AS bin_low, bin_low + width AS bin_high,
       count(*) AS n_rows, count(*) / (width * n_class) AS density
FROM binned GROUP BY cohort, field_name, target, bin_no, low, width, n_class
