WITH tested AS (
    SELECT prob_id,
        feature3 = 'unknown' AND feature2 IS DISTINCT FROM 'null' AND feature4 IS DISTINCT FROM 'null' AS unknown_service,
        coalesce(feature2, feature3, feature4) IS NULL AS no_categories,
        feature2 IS NULL AND feature3 IS NOT NULL AND feature4 IS NOT NULL AS only_protocol_null,
        feature4 IN ('OPN', 'CHT') AND isfinite(feature1) AND feature1 < 0.5 AS short_open,
        feature3 LIKE 'filer%' AS file_services
    FROM captured_rows WHERE batch_id <> '123'
)
SELECT prob_id, slice_name, count(*) FILTER (hit) AS n_rows, count(*) FILTER (hit) / count(*) AS share
FROM tested UNPIVOT INCLUDE NULLS (hit FOR slice_name IN (COLUMNS(* EXCLUDE (prob_id)))) GROUP BY ALL
