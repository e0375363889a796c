WITH trained AS (
    SELECT problem, unnest(['feature2', 'feature3', 'feature4']) AS column_name,
        unnest([feature2, feature3, feature4]) AS category
    FROM (
        SELECT 'prob-1' AS problem, feature2, feature3, feature4 FROM train_binary
        UNION ALL
        SELECT 'prob-2', feature2, feature3, feature4 FROM train_multi
    )
), common AS (
    SELECT problem, column_name, false AS is_pool, category,
        count(*) / sum(count(*)) OVER (PARTITION BY problem, column_name) AS train_share
    FROM trained GROUP BY problem, column_name, category
    QUALIFY train_share > 0.01 AND category IS NOT NULL
), profile AS (
    FROM common
    UNION ALL
    SELECT problem, column_name, true, 'other', count_if(is_pool IS NULL) / count(*)
    FROM trained LEFT JOIN common USING (problem, column_name, category) GROUP BY problem, column_name
), traffic AS (
    SELECT prob_id, batch_id, if(prob_id = 'prob-1', 'prob-1', 'prob-2') AS problem,
        unnest(['feature2', 'feature3', 'feature4']) AS column_name,
        unnest([feature2, feature3, feature4]) AS category
    FROM captured_rows WHERE batch_id <> '123'
), counts AS (
    SELECT prob_id, batch_id, column_name, common.is_pool IS NULL AS is_pool,
        coalesce(common.category, 'other') AS category, count(*) AS n
    FROM traffic LEFT JOIN common USING (problem, column_name, category) GROUP BY ALL
), shares AS (
    SELECT *, coalesce(n, 0) / n_rows AS share
    FROM (SELECT prob_id, batch_id, problem, column_name, count(*) AS n_rows FROM traffic GROUP BY ALL)
    JOIN profile USING (problem, column_name)
    LEFT JOIN counts USING (prob_id, batch_id, column_name, is_pool, category)
)
SELECT prob_id, batch_id, column_name, n_rows, sum(abs(share - train_share)) AS distance,
    round(distance, 9) >= 0.1 AS drift
FROM shares GROUP BY prob_id, batch_id, column_name, n_rows
