WITH RECURSIVE cells AS (
    SELECT row_id, column_name, substr(column_name, 8)::INT AS place, if(isfinite(value), value, NULL) AS value
    FROM train_multi UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS('^feature(1|[5-9]|\d\d)$')))
), strong AS (
    SELECT later.column_name, earlier.place AS partner
    FROM cells later JOIN cells earlier ON later.row_id = earlier.row_id AND earlier.place < later.place
    GROUP BY ALL
    HAVING corr(later.value, earlier.value) > 0.8 AND isfinite(corr(later.value, earlier.value))
), zeros AS (
    SELECT column_name, place, count(*) FILTER (value = 0) / count(*) AS zero_share FROM cells GROUP BY ALL
), candidates AS MATERIALIZED (
    SELECT column_name, place, zero_share, list(partner) AS partners, row_number() OVER (ORDER BY place) AS turn
    FROM zeros LEFT JOIN strong USING (column_name)
    GROUP BY column_name, place, zero_share
), kept_before(turn, places) AS (
    SELECT 1::BIGINT, []::INT[]
    UNION ALL
    SELECT turn + 1, if(zero_share > 0.9 OR list_has_any(places, partners), places, list_append(places, place))
    FROM kept_before JOIN candidates USING (turn)
)
SELECT column_name, zero_share, 'feature' || list_min(list_intersect(places, partners)) AS repeats,
    zero_share > 0.9 OR list_has_any(places, partners) AS is_dropped
FROM candidates JOIN kept_before USING (turn)
