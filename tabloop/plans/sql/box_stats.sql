WITH scoped AS (
    FROM (SELECT *, unnest(['all', 'label=' || label]) AS scope FROM train_multi) WHERE scope IS NOT NULL
), cells AS (
    SELECT scope, column_name, if(isfinite(value), value, NULL) AS value
    FROM scoped UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS('^feature(1|[5-9]|\d\d)$')))
), boxes AS (
    SELECT scope, column_name, count(value) AS n, avg(value) AS mean,
        quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3
    FROM cells GROUP BY ALL
), fenced AS (
    SELECT *, value BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9 AS inside
    FROM boxes JOIN cells USING (scope, column_name)
)
SELECT scope, column_name, n, mean, q1, median, q3, least(min(value) FILTER (inside), q1) AS whisker_low,
    greatest(max(value) FILTER (inside), q3) AS whisker_high, count(*) FILTER (NOT inside) AS n_outliers
FROM fenced GROUP BY scope, column_name, n, mean, q1, median, q3
