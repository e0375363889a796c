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
SELECT prob_id, batch_id, row_pos,
    coalesce((SELECT code FROM codes WHERE codes.problem = flows.problem
        AND column_name = 'feature2' AND category = flows.feature2), -1) AS feature2,
    coalesce((SELECT code FROM codes WHERE codes.problem = flows.problem
        AND column_name = 'feature3' AND category = flows.feature3), -1) AS feature3,
    coalesce((SELECT code FROM codes WHERE codes.problem = flows.problem
        AND column_name = 'feature4' AND category = flows.feature4), -1) AS feature4
FROM (SELECT *, if(prob_id = 'prob-1', 'prob-1', 'prob-2') AS problem FROM captured_rows) flows
