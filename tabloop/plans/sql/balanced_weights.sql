SELECT row_id, label,
    count(*) OVER () / (count(DISTINCT label) OVER () * count(*) OVER (PARTITION BY label)) AS weight
FROM train_multi
WHERE label IS NOT NULL
