WITH scores AS (
    SELECT DISTINCT row_id, model_name, probs,
        ['Denial of Service', 'Exploits', 'Information Gathering', 'Malware', 'Normal', 'Other'] AS classes
    FROM model_scores
    WHERE len(probs) = 6 AND len(list_filter(probs, lambda p: isfinite(p))) = 6
), judged AS (
    SELECT scores.*, label AS actual, list_max(probs) AS confidence,
        classes[list_position(probs, list_max(probs))] AS predicted
    FROM scores JOIN train_external USING (row_id)
    WHERE label IS NOT NULL
), names AS (
    SELECT model_name, actual AS name FROM judged UNION SELECT model_name, predicted FROM judged
), grid AS (
    SELECT model_name, a.name AS actual, b.name AS predicted FROM names a JOIN names b USING (model_name)
)
SELECT model_name, actual, predicted, count(row_id) AS n_rows,
    count(row_id) / nullif(sum(count(row_id)) OVER (PARTITION BY model_name, actual), 0) AS rate
FROM grid LEFT JOIN judged USING (model_name, actual, predicted) GROUP BY model_name, actual, predicted
