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
)
SELECT problem AS prob_id, column_name, is_pool, category, train_share FROM profile
