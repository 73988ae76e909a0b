-- uses: draws
WITH grids AS (
    SELECT run_id, h, point, a - 3 * h + point * (b - a + 6 * h) / 99 AS x
    FROM (SELECT run_id, min(value) AS a, max(value) AS b, stddev_samp(value) * count(*) ** -0.2 AS h,
                 unnest(range(100))::INT AS point
          FROM draws GROUP BY run_id HAVING a < b)
)
SELECT run_id, point, x, CASE WHEN density < 1e-12 THEN 0 ELSE density END AS density
FROM (SELECT run_id, point, x, avg(exp(-(((x - value) / h) ** 2) / 2) / (h * sqrt(2 * pi()))) AS density
      FROM grids JOIN draws USING (run_id) GROUP BY ALL)
