WITH cells AS (
    SELECT label, column_name, if(isfinite(value), value, NULL) AS value
    FROM train_multi UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS('^feature(1|[5-9]|\d\d)$')))
)
SELECT label, column_name, count(value) AS n, avg(value) AS mean FROM cells WHERE label IS NOT NULL GROUP BY ALL
