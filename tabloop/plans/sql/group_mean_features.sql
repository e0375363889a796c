WITH train AS (
    SELECT feature2, feature3,
        if(isfinite(COLUMNS('^feature(1|[5-9]|\d\d)$')), COLUMNS('^feature(1|[5-9]|\d\d)$'), NULL) AS "\0"
    FROM train_multi
), by_feature3 AS (
    SELECT feature3, avg(COLUMNS('^feature(1|5|6|7|8|35|40)$')) AS "\0_mean_feature3" FROM train GROUP BY feature3
), by_feature2 AS (
    SELECT feature2, avg(COLUMNS('^feature(1|5|6|7|8|35|40)$')) AS "\0_mean_feature2" FROM train GROUP BY feature2
)
SELECT * FROM (SELECT row_id, feature2, feature3 FROM train_external)
JOIN by_feature3 USING (feature3) JOIN by_feature2 USING (feature2)
