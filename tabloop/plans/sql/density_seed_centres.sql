WITH RECURSIVE supported AS (
    SELECT row_id, [feature2, feature3, feature4] AS texts, count(*) OVER () AS n,
        count(*) OVER (PARTITION BY feature2) + count(*) OVER (PARTITION BY feature3) + count(*) OVER (PARTITION BY feature4) AS support
    FROM train_multi
    WHERE isfinite(COLUMNS('^feature(1|[5-9]|[1-4][0-9])$'))
), combinations AS MATERIALIZED (
    SELECT texts, support, n, min(row_id) AS row_id, count(*) AS n_rows FROM supported GROUP BY ALL
), chosen(centre, row_id, mismatches, picked) AS (
    (SELECT 0, row_id, NULL::BIGINT, [texts] FROM combinations ORDER BY support DESC, row_id LIMIT 1)
    UNION ALL
    SELECT centre + 1, row_id, fewest, list_append(picked, texts)
    FROM (
        SELECT centre, picked, combinations.*,
            list_min([len([slot FOR slot IN [1, 2, 3] IF texts[slot] IS DISTINCT FROM other[slot]]) FOR other IN picked]) AS fewest
        FROM chosen, combinations WHERE centre < 99
    )
    WHERE fewest > 0
    QUALIFY row_number() OVER (ORDER BY support * fewest DESC, row_id) = 1
), centres AS (
    FROM chosen JOIN combinations USING (row_id)
), nearest AS (
    SELECT own.row_id, own.n_rows,
        first(centre ORDER BY len([slot FOR slot IN [1, 2, 3] IF own.texts[slot] IS DISTINCT FROM centres.texts[slot]]), centre) AS centre
    FROM combinations own, centres GROUP BY ALL
)
SELECT centre, row_id, texts[1] AS feature2, texts[2] AS feature3, texts[3] AS feature4, support / (3 * n) AS density,
    mismatches, (SELECT sum(n_rows) FROM nearest WHERE nearest.centre = centres.centre)::BIGINT AS n_nearest
FROM centres
