WITH trained AS (
    SELECT problem, unnest(['feature2', 'feature3', 'feature4']) AS column_name,
        unnest([feature2, feature3, feature4]) AS category
    FROM (
        SELECT 'prob-1' AS problem, feature2, feature3, feature4 FROM train_binary
        UNION ALL
        SELECT 'prob-2', feature2, feature3, feature4 FROM train_multi
    )
), codes AS (
    SELECT *, (row_number() OVER (PARTITION BY problem, column_name ORDER BY category) - 1)::INT AS code
    FROM (SELECT DISTINCT * FROM trained WHERE category IS NOT NULL)
)
SELECT prob_id, batch_id, category AS watched, count(*) AS n_rows, count(*) FILTER (feature4 = category) AS n_watched,
    n_watched / n_rows AS share, (10 * n_watched < if(prob_id = 'prob-1', 4, 3) * n_rows)::INT AS drift
FROM captured_rows
LEFT JOIN (FROM codes WHERE column_name = 'feature4' AND code = 4) ON problem = if(prob_id = 'prob-1', 'prob-1', 'prob-2')
GROUP BY prob_id, batch_id, category
