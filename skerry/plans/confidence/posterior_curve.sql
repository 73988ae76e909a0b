-- uses: tallies
SELECT model_name, cell, a + (cell + 0.5) * (b - a) / 100 AS p,
       exp(lgamma(n + 2) - lgamma(correct + 1) - lgamma(n - correct + 1)
           + correct * ln(p) + (n - correct) * ln(1 - p)) AS density
FROM (
    SELECT *, (correct + 1) / (n + 2) AS mean, sqrt(mean * (1 - mean) / (n + 3)) AS std,
           greatest(0, mean - 5 * std) AS a, least(1, mean + 5 * std) AS b, unnest(range(100))::INT AS cell
    FROM tallies
)
