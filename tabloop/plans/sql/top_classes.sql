WITH scores AS (
    SELECT DISTINCT row_id, model_name, probs,
        ['Denial of Service', 'Exploits', 'Information Gathering', 'Malware', 'Normal', 'Other'] AS classes
    FROM model_scores
    WHERE len(probs) = 6 AND len(list_filter(probs, lambda p: isfinite(p))) = 6
), ranked AS (
    SELECT row_id, model_name, list(name ORDER BY p DESC, name) AS names, list(p ORDER BY p DESC) AS ps
    FROM (SELECT row_id, model_name, unnest(classes) AS name, unnest(probs) AS p FROM scores) GROUP BY ALL
)
SELECT row_id, model_name, names[1] AS predicted, names[2] AS runner_up, ps[1] AS p1, ps[2] AS p2, ps[3] AS p3 FROM ranked
