SELECT batch_id, row_pos,
    (SELECT avg(label) FROM train_binary t WHERE t.feature2 = c.feature2) AS feature2_rate,
    (SELECT avg(label) FROM train_binary t WHERE t.feature3 = c.feature3) AS feature3_rate,
    (SELECT avg(label) FROM train_binary t WHERE t.feature4 = c.feature4) AS feature4_rate
FROM captured_rows c WHERE prob_id = 'prob-1'
