WITH cells AS (
    SELECT label, column_name, if(isfinite(value), value, NULL) AS value
    FROM (SELECT label, COLUMNS('^feature([3-9]|\d\d)$')::DOUBLE FROM train_payments)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS('^feature\d+$')))
), steps AS (
    SELECT column_name, count(if(label = 0, value, NULL)) OVER up_to AS below0,
        count(if(label = 1, value, NULL)) OVER up_to AS below1,
        count(if(label = 0, value, NULL)) OVER whole AS n0, count(if(label = 1, value, NULL)) OVER whole AS n1
    FROM cells WINDOW whole AS (PARTITION BY column_name), up_to AS (PARTITION BY column_name ORDER BY value)
), tests AS (
    SELECT column_name, n0, n1, max(abs(below0 / nullif(n0, 0) - below1 / nullif(n1, 0))) AS statistic,
        statistic * sqrt(n0 * n1 / nullif(n0 + n1, 0)) AS z
    FROM steps GROUP BY column_name, n0, n1
)
SELECT * EXCLUDE (z),
    if(z = 0, 1, 2 * list_sum([pow(-1, k - 1) * exp(-2 * k * k * z * z) FOR k IN range(1, 5000)])) AS p_value
FROM tests
