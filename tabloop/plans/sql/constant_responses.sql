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
), request_rows AS (
    SELECT * EXCLUDE (line, names), [line ->> (list_position(names, 'feature' || n) - 1) FOR n IN range(1, 42)] AS cells
    FROM (
        SELECT request_no, prob_id, request_id, received_at, captured_version, names,
            unnest(lines) AS line, (generate_subscripts(lines, 1) - 1)::INT AS row_pos
        FROM checked WHERE status = 'ok'
    )
), typed_rows AS (
    SELECT *, [if(isfinite(try_cast(cell AS DOUBLE)), try_cast(cell AS DOUBLE), NULL) FOR cell IN cells] AS numbers
    FROM request_rows
)
SELECT request_no, prob_id, request_id, if(prob_id = 'prob-1', list(0::DOUBLE), NULL) AS scores,
    if(prob_id = 'prob-1', NULL, list('Other')) AS classes,
    (10 * count(*) FILTER (cells[4] = 'IDL') < if(prob_id = 'prob-1', 4, 3) * count(*))::INT AS drift
FROM typed_rows GROUP BY request_no, prob_id, request_id
