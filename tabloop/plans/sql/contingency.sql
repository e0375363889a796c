WITH cells AS (
    SELECT label, unnest(['feature2', 'feature3', 'feature4']) AS column_name,
        unnest([feature2, feature3, feature4]) AS category
    FROM train_multi
), counts AS (
    SELECT *, count(*) AS n_rows FROM cells WHERE label IS NOT NULL AND category IS NOT NULL GROUP BY ALL
), categories AS (
    SELECT column_name, category, sum(n_rows) AS total,
        (row_number() OVER (PARTITION BY column_name ORDER BY sum(n_rows) DESC, category))::INT AS category_rank
    FROM counts GROUP BY column_name, category
)
SELECT column_name, category, label, n_rows, n_rows / total AS share, category_rank
FROM categories JOIN (SELECT DISTINCT column_name, label FROM counts) USING (column_name)
LEFT JOIN counts USING (column_name, category, label)
