WITH variables AS (
    SELECT row_id, 'feature2=' || shop AS name, coalesce(feature2 = shop, false)::DOUBLE AS value
    FROM (
        SELECT row_id, feature2, unnest((SELECT list(DISTINCT feature2) FROM train_payments)) AS shop FROM train_payments
    ) WHERE shop IS NOT NULL
    UNION ALL
    SELECT row_id, 'label', label FROM train_payments
)
SELECT a.name AS column_a, b.name AS column_b, count(a.value + b.value) AS n,
    if(isfinite(corr(a.value, b.value)), corr(a.value, b.value), NULL) AS r
FROM variables a JOIN variables b USING (row_id) GROUP BY ALL
