WITH sample AS (
    SELECT feature6 AS value FROM train_multi WHERE isfinite(feature6)
), grid AS (
    SELECT *, lo + grid_idx * (hi - lo) / 199 AS x
    FROM (
        SELECT stddev_samp(value) * pow(count(*), -0.2) AS h, min(value) - 3 * h AS lo, max(value) + 3 * h AS hi,
            unnest(range(200))::INT AS grid_idx
        FROM sample HAVING min(value) < max(value)
    )
)
SELECT grid_idx, x, (SELECT avg(exp(-pow((x - value) / h, 2) / 2)) FROM sample) / (h * sqrt(2 * pi())) AS density
FROM grid
