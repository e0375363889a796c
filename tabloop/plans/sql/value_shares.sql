WITH scoped AS (
    FROM (SELECT *, unnest(['all', 'label=' || label]) AS scope FROM train_multi) WHERE scope IS NOT NULL
), cells AS (
    SELECT scope, total, unnest(['feature2', 'feature3', 'feature4', 'label']) AS column_name,
        unnest([feature2, feature3, feature4, label]) AS category
    FROM (SELECT *, count(*) OVER (PARTITION BY scope) AS total FROM scoped)
)
SELECT scope, column_name, category, count(*) AS n_rows, count(*) / max(total) AS share
FROM cells WHERE category IS NOT NULL GROUP BY ALL
