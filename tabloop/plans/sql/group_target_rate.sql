WITH rates AS (
    SELECT feature1, count(*) AS group_rows, sum(label) / count(label) AS target_rate
    FROM train_payments WHERE feature1 IS NOT NULL GROUP BY feature1
)
SELECT row_id, feature1, group_rows, target_rate,
    coalesce(target_rate = (SELECT max(target_rate) FROM rates), false) AS is_top_rate
FROM train_payments LEFT JOIN rates USING (feature1)
