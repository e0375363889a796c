WITH objects AS (
    SELECT *, parts[3] AS phase_id, parts[4] AS prob_id, len(parts) = 5 AND ends_with(object_name, '.parquet') AS is_batch
    FROM (SELECT *, string_split(object_name, '/') AS parts FROM store_objects)
    WHERE parts[1:2] = ['data', 'captured_data'] AND len(parts) >= 5 AND parts[3] <> '' AND parts[4] <> ''
), latest AS (
    FROM objects WHERE captured_version IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY phase_id, prob_id ORDER BY last_modified DESC, object_name) = 1
)
SELECT phase_id, prob_id, latest.captured_version, latest.object_name, latest.last_modified,
    count(*) FILTER (objects.is_batch) AS n_batches,
    count(*) FILTER (objects.is_batch AND objects.captured_version = latest.captured_version) AS n_latest
FROM objects LEFT JOIN latest USING (phase_id, prob_id) GROUP BY ALL
