SELECT prob_id, batch_id, row_pos, CASE
    WHEN NOT isfinite(COLUMNS('^feature(1|[5-9]|\d\d)$')) THEN NULL
    WHEN abs(COLUMNS('^feature(1|[5-9]|\d\d)$')) > 1 AND abs(COLUMNS('^feature(1|[5-9]|\d\d)$')) % 1 < 0.000005
        THEN trunc(COLUMNS('^feature(1|[5-9]|\d\d)$'))
    ELSE round_even(COLUMNS('^feature(1|[5-9]|\d\d)$'), 6) END AS "\0"
FROM captured_rows
