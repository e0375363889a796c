WITH cells AS (
    SELECT label, column_name, if(isfinite(value), value, NULL) AS value
    FROM (SELECT label, COLUMNS('^feature([3-9]|\d\d)$')::DOUBLE FROM train_payments)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS('^feature\d+$')))
), bins AS (
    SELECT column_name, lo - pad AS lo, hi + pad AS hi, unnest(range(10))::INT AS bin
    FROM (
        SELECT column_name, min(value) AS lo, max(value) AS hi, if(lo = hi, 0.5, 0) AS pad
        FROM cells WHERE value IS NOT NULL GROUP BY column_name
    )
)
SELECT column_name, bin, lo + bin * (hi - lo) / 10 AS lower_edge, lo + (bin + 1) * (hi - lo) / 10 AS upper_edge,
    count(value) FILTER (least(9, floor(10 * (value - lo) / (hi - lo) + 1e-9)) = bin) AS n_rows
FROM bins JOIN cells USING (column_name) GROUP BY ALL
