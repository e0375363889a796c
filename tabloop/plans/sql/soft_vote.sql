WITH scores AS (
    SELECT DISTINCT row_id, model_name, probs,
        ['Denial of Service', 'Exploits', 'Information Gathering', 'Malware', 'Normal', 'Other'] AS classes
    FROM model_scores
    WHERE len(probs) = 6 AND len(list_filter(probs, lambda p: isfinite(p))) = 6
), votes AS (
    SELECT row_id, classes, count(*)::INT AS n_models,
        [avg(probs[1]), avg(probs[2]), avg(probs[3]), avg(probs[4]), avg(probs[5]), avg(probs[6])] AS means
    FROM scores GROUP BY ALL
)
SELECT row_id, n_models, means AS probs, classes[winner] AS predicted, means[winner] AS confidence
FROM (SELECT *, list_position([p >= list_max(means) - 1e-9 FOR p IN means], true) AS winner FROM votes)
