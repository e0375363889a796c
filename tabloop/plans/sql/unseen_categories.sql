WITH trained AS (
    SELECT problem, unnest(['feature2', 'feature3', 'feature4']) AS column_name,
        unnest([feature2, feature3, feature4]) AS category
    FROM (
        SELECT 'prob-1' AS problem, feature2, feature3, feature4 FROM train_binary
        UNION ALL
        SELECT 'prob-2', feature2, feature3, feature4 FROM train_multi
    )
), traffic AS (
    SELECT prob_id, batch_id, if(prob_id = 'prob-1', 'prob-1', 'prob-2') AS problem,
        unnest(['feature2', 'feature3', 'feature4']) AS column_name,
        unnest([feature2, feature3, feature4]) AS category
    FROM captured_rows WHERE batch_id <> '123'
)
SELECT prob_id, column_name, category, count(*) AS n_rows, count(DISTINCT batch_id) AS n_batches
FROM traffic ANTI JOIN trained USING (problem, column_name, category)
WHERE category IS NOT NULL GROUP BY ALL
