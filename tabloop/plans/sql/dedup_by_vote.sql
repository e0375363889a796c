WITH voters AS (
    SELECT *, row(*COLUMNS('^feature\d+$')) AS vector
    FROM train_multi
    WHERE label IS NOT NULL AND COLUMNS('^feature[234]$') IS NOT NULL AND isfinite(COLUMNS('^feature(1|[5-9]|\d\d)$'))
), tallies AS (
    SELECT vector, min(row_id) AS row_id, count(*) AS votes FROM voters GROUP BY vector, label
), winners AS (
    SELECT arg_max(row_id, votes) AS row_id, max(votes) AS top, sum(votes)::BIGINT AS n_rows, list(votes) AS counts
    FROM tallies GROUP BY vector
)
SELECT row_id, COLUMNS('^feature\d+$'), label, top AS votes, n_rows
FROM winners JOIN voters USING (row_id)
WHERE len(list_filter(counts, lambda n: n = top)) = 1
