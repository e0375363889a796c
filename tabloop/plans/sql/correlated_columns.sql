WITH cells AS (
    SELECT row_id, column_name, if(isfinite(value), value, NULL) AS value
    FROM train_multi UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS('^feature(1|[5-9]|\d\d)$')))
), matrix AS (
    SELECT a.column_name AS column_a, b.column_name AS column_b, count(a.value + b.value) AS n,
        if(isfinite(corr(a.value, b.value)), corr(a.value, b.value), NULL) AS r
    FROM cells a JOIN cells b USING (row_id) GROUP BY ALL
)
SELECT column_a AS column_name, coalesce(list(column_b ORDER BY column_b) FILTER (r > 0.8), []) AS correlated
FROM matrix GROUP BY column_a
