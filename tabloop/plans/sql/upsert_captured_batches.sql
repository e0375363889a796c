WITH bodies AS (
    SELECT * EXCLUDE (body), if(json_valid(body), body, NULL) AS body FROM (SELECT DISTINCT * FROM requests)
), envelopes AS (
    SELECT *, body ->> '$.id' AS request_id, body ->> '$.columns[*]' AS names, body -> '$.rows[*]' AS lines
    FROM bodies
), checked AS (
    SELECT *, CASE
        WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
        WHEN [json_type(body, '$.id'), json_type(body, '$.rows'), json_type(body, '$.columns')]
            IS DISTINCT FROM ['VARCHAR', 'ARRAY', 'ARRAY'] THEN 'bad_fields'
        WHEN NOT list_bool_and([len([name FOR name IN names IF name = 'feature' || n]) = 1 FOR n IN range(1, 42)])
            THEN 'bad_columns'
        WHEN len(lines) = 0 THEN 'no_rows'
        WHEN len([line FOR line IN lines IF json_array_length(line) = len(names)]) < len(lines) THEN 'ragged'
        ELSE 'ok' END AS status
    FROM envelopes
), candidates AS (
    SELECT prob_id, batch_id, max(captured_version) AS captured_version, max(captured_at) AS captured_at,
        count(*) AS n_rows, NULL::BIGINT AS request_no
    FROM captured_rows GROUP BY prob_id, batch_id
    UNION ALL
    SELECT prob_id, request_id, captured_version, received_at, len(lines), request_no
    FROM checked WHERE status = 'ok' AND trim(request_id, ' ') <> ''
)
SELECT *, CASE
    WHEN request_no IS NULL THEN 'kept'
    WHEN bool_or(request_no IS NULL) OVER (PARTITION BY prob_id, batch_id) THEN 'replaced'
    ELSE 'inserted' END AS outcome
FROM candidates
QUALIFY row_number() OVER (PARTITION BY prob_id, batch_id ORDER BY captured_at DESC, request_no DESC NULLS LAST) = 1
