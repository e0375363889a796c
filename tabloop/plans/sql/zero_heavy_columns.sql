WITH cells AS (
    SELECT column_name, if(isfinite(value), value, NULL) AS value
    FROM train_binary UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS('^feature(1|[5-9]|\d\d)$')))
)
SELECT column_name, count(*) FILTER (value = 0) AS n_zeros, n_zeros / count(*) AS zero_share, n_zeros > 40000 AS eliminate
FROM cells GROUP BY column_name
