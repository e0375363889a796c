WITH scores AS (
    SELECT DISTINCT row_id, model_name, probs,
        ['Denial of Service', 'Exploits', 'Information Gathering', 'Malware', 'Normal', 'Other'] AS classes
    FROM model_scores
    WHERE len(probs) = 6 AND len(list_filter(probs, lambda p: isfinite(p))) = 6
)
SELECT row_id, model_name, classes[list_position(probs, list_max(probs))] AS original, list_max(probs) AS confidence,
    if(original = 'Normal' AND confidence <= 0.6, 'Denial of Service', original) AS predicted,
    predicted <> original AS overridden
FROM scores
