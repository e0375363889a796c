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
), sliced AS (
    SELECT row_id, model_name, CASE
        WHEN predicted = 'Normal' AND actual <> 'Normal' THEN 'missed_attack'
        WHEN predicted <> actual THEN 'wrong'
        WHEN confidence < 0.5 THEN 'unsure' END AS slice_name, actual, predicted, confidence
    FROM judged
)
SELECT *, count(*) OVER (PARTITION BY model_name, slice_name, actual) AS n_alike FROM sliced WHERE slice_name IS NOT NULL
