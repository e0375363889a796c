WITH scores AS (
    SELECT DISTINCT row_id, model_name, probs,
        ['Denial of Service', 'Exploits', 'Information Gathering', 'Malware', 'Normal', 'Other'] AS classes
    FROM model_scores
    WHERE len(probs) = 6 AND len(list_filter(probs, lambda p: isfinite(p))) = 6
), flows AS (
    SELECT batch_id, row_pos, COLUMNS('^feature\d+$') FROM captured_rows WHERE prob_id = 'prob-2'
    UNION ALL BY NAME
    SELECT row_id, COLUMNS('^feature\d+$') FROM train_external
), denoised AS (
    SELECT batch_id, row_pos, row_id, COLUMNS('^feature[234]$'), CASE
        WHEN NOT isfinite(COLUMNS('^feature(1|[5-9]|\d\d)$')) THEN NULL
        WHEN abs(COLUMNS('^feature(1|[5-9]|\d\d)$')) > 1 AND abs(COLUMNS('^feature(1|[5-9]|\d\d)$')) % 1 < 0.000005
            THEN trunc(COLUMNS('^feature(1|[5-9]|\d\d)$'))
        ELSE round_even(COLUMNS('^feature(1|[5-9]|\d\d)$'), 6) END AS "\0"
    FROM flows
), keyed AS (
    SELECT batch_id, row_pos, row_id, row(*COLUMNS('^feature\d+$')) AS vector
    FROM denoised WHERE COLUMNS('^feature\d+$') IS NOT NULL
), answers AS (
    SELECT vector, classes, count(*) AS n_scores,
        [avg(probs[1]), avg(probs[2]), avg(probs[3]), avg(probs[4]), avg(probs[5]), avg(probs[6])] AS means
    FROM keyed JOIN scores USING (row_id) GROUP BY ALL
)
SELECT batch_id, row_pos, classes[list_position([p >= list_max(means) - 1e-9 FOR p IN means], true)] AS predicted,
    coalesce(n_scores, 0) AS n_scores
FROM captured_rows LEFT JOIN keyed USING (batch_id, row_pos) LEFT JOIN answers USING (vector)
WHERE prob_id = 'prob-2'
