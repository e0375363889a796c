WITH binary_scores AS (
    SELECT DISTINCT row_id, model_name, probs[2] AS attack_prob
    FROM model_scores
    WHERE len(probs) = 2 AND isfinite(probs[1]) AND isfinite(probs[2])
), ranked AS (
    SELECT model_name, label <> 'Normal' AS is_positive,
        rank() OVER (PARTITION BY model_name ORDER BY attack_prob)
            + (count(*) OVER (PARTITION BY model_name, attack_prob) - 1) / 2 AS mid_rank
    FROM binary_scores JOIN train_external USING (row_id) WHERE label IS NOT NULL
)
SELECT model_name, count(*) FILTER (is_positive) AS n_positive, count(*) FILTER (NOT is_positive) AS n_negative,
    (sum(mid_rank) FILTER (is_positive) - n_positive * (n_positive + 1) / 2) / nullif(n_positive * n_negative, 0) AS auc
FROM ranked GROUP BY model_name
