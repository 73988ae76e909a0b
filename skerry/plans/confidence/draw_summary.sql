-- uses: draws
SELECT run_id, n AS draws, mean, std, q[1] AS lo, q[2] AS median, q[3] AS hi,
       ordered[start] AS hdi_lo, ordered[start + reach] AS hdi_hi
FROM (
    SELECT *, 19 * n // 20 AS reach,
           [ordered[i + reach] - ordered[i] FOR i IN range(1, n - reach + 1)] AS widths,
           list_position(widths, list_min(widths)) AS start
    FROM (SELECT run_id, count(*) AS n, avg(value) AS mean, stddev_samp(value) AS std,
                 quantile_cont(value, [0.025, 0.5, 0.975]) AS q, list(value ORDER BY value) AS ordered
          FROM draws GROUP BY run_id)
)
