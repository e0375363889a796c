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
)
SELECT model_name, count(*) AS n_rows, avg((actual = predicted)::INT) AS accuracy,
    avg(-ln(greatest(coalesce(probs[list_position(classes, actual)], 0), 1e-15))) AS log_loss,
    list_max(map_values(histogram(actual))) / count(*) AS majority_share
FROM judged GROUP BY model_name
