SELECT row_id, feature9, feature10, feature31, feature41,
    if(feature9 IN (0, 31, 62, 254), feature9::VARCHAR, NULL) AS feature9_kept,
    if(feature10 IN (0, 29, 252), feature10::VARCHAR, NULL) AS feature10_kept,
    if(feature19 IN (0, 255), feature19::VARCHAR, NULL) AS feature19_kept,
    if(feature22 IN (0, 255), feature22::VARCHAR, NULL) AS feature22_kept
FROM (SELECT row_id, try_cast(trunc(COLUMNS('^feature(9|10|19|22|31|41)$')) AS BIGINT) AS "\0" FROM train_multi)
