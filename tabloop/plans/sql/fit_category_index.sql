WITH tables AS (
    SELECT 'train_multi' AS train_table, to_json(t) AS line FROM train_multi t
    UNION ALL SELECT 'train_binary', to_json(t) FROM train_binary t
    UNION ALL SELECT 'train_external', to_json(t) FROM train_external t
    UNION ALL SELECT 'train_payments', to_json(t) FROM train_payments t
), roles AS (
    SELECT problem, train_table, unnest(features_config ->> '$.category_columns[*]') AS column_name, false AS is_label
    FROM problem_configs
    UNION ALL
    SELECT problem, train_table, features_config ->> '$.target_column', true
    FROM problem_configs WHERE (features_config ->> '$.ml_type') = 'classification'
), counts AS (
    SELECT problem, column_name, is_label, line ->> column_name AS category, count(*) AS n_rows,
        if(json_type(line, column_name) = 'VARCHAR', NULL, try_cast(line ->> column_name AS DOUBLE)) AS number
    FROM roles JOIN tables USING (train_table) GROUP BY ALL
)
SELECT problem, column_name, category,
    (row_number() OVER (PARTITION BY problem, column_name ORDER BY number, category) - 1)::INT AS code, is_label, n_rows
FROM counts WHERE category IS NOT NULL
