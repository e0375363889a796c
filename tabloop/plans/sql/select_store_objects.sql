WITH tested AS (
    SELECT object_name, captured_version, size_bytes,
        NOT contains(object_name, 'captured_data') AS all_but_captured,
        contains(object_name, 'phase-3') AND NOT contains(object_name, 'captured_data') AS ci,
        contains(object_name, 'phase-3') AS retrain,
        starts_with(object_name, 'data/captured_data/phase-3') AND captured_version = '11-13' AS captured
    FROM store_objects
)
SELECT selection, object_name, captured_version, size_bytes
FROM tested UNPIVOT (taken FOR selection IN (all_but_captured, ci, retrain, captured)) WHERE taken
