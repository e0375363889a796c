WITH rates AS (
    SELECT feature1, count(*) AS group_rows, sum(label) / count(label) AS target_rate
    FROM train_payments WHERE feature1 IS NOT NULL GROUP BY feature1
)
SELECT * FROM rates WHERE target_rate = (SELECT max(target_rate) FROM rates)
