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
SELECT request_no, row_pos, prob_id, request_id,
    numbers[1] AS feature1, cells[2] AS feature2, cells[3] AS feature3, cells[4] AS feature4,
    numbers[5] AS feature5, numbers[6] AS feature6, numbers[7] AS feature7, numbers[8] AS feature8,
    numbers[9] AS feature9, numbers[10] AS feature10, numbers[11] AS feature11, numbers[12] AS feature12,
    numbers[13] AS feature13, numbers[14] AS feature14, numbers[15] AS feature15, numbers[16] AS feature16,
    numbers[17] AS feature17, numbers[18] AS feature18, numbers[19] AS feature19, numbers[20] AS feature20,
    numbers[21] AS feature21, numbers[22] AS feature22, numbers[23] AS feature23, numbers[24] AS feature24,
    numbers[25] AS feature25, numbers[26] AS feature26, numbers[27] AS feature27, numbers[28] AS feature28,
    numbers[29] AS feature29, numbers[30] AS feature30, numbers[31] AS feature31, numbers[32] AS feature32,
    numbers[33] AS feature33, numbers[34] AS feature34, numbers[35] AS feature35, numbers[36] AS feature36,
    numbers[37] AS feature37, numbers[38] AS feature38, numbers[39] AS feature39, numbers[40] AS feature40,
    numbers[41] AS feature41
FROM typed_rows
