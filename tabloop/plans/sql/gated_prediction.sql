WITH scores AS (
    SELECT DISTINCT row_id, model_name, probs,
        ['Denial of Service', 'Exploits', 'Information Gathering', 'Malware', 'Normal', 'Other'] AS classes
    FROM model_scores
    WHERE len(probs) = 6 AND len(list_filter(probs, lambda p: isfinite(p))) = 6
), binary_scores AS (
    SELECT DISTINCT row_id, model_name, probs[2] AS attack_prob
    FROM model_scores
    WHERE len(probs) = 2 AND isfinite(probs[1]) AND isfinite(probs[2])
)
SELECT row_id, scores.model_name, classes[list_position(probs, list_max(probs))] AS original, attack_prob,
    if(attack_prob <= 0.5, 'Normal', original) AS predicted
FROM scores LEFT JOIN (FROM binary_scores WHERE model_name = 'phase-2_prob-1_boost_cv') USING (row_id)
