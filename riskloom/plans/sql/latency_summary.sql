-- Single-call times and the gain from batching, per cohort and overall.
-- uses: current_files
SELECT if(grouping(t.cohort) = 1, 'all', t.cohort) AS cohort, grouping(t.cohort) = 1 AS is_total, count(*) AS n_files,
       count(speedup) AS n_speedups, avg(single) AS mean_single_ms, median(single) AS median_single_ms,
       max(single) AS max_single_ms, min(speedup) AS min_speedup, median(speedup) AS median_speedup,
       max(speedup) AS max_speedup
FROM (
    SELECT cohort, (document ->> '$.single_call_ms.mean')::DOUBLE AS single,
           single / nullif((document ->> 'batched_call_ms_per_row')::DOUBLE, 0) AS speedup
    FROM current_files WHERE kind = 'latency' AND cohort IS NOT NULL AND single IS NOT NULL
) t
GROUP BY ROLLUP (t.cohort)
