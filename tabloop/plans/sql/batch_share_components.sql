WITH RECURSIVE batches AS (
    SELECT prob_id, batch_id, count(*) AS n_rows,
        row_number() OVER (PARTITION BY prob_id ORDER BY max(captured_at), batch_id) AS place
    FROM captured_rows WHERE batch_id <> '123' GROUP BY prob_id, batch_id
), gaps AS (
    SELECT a.prob_id, a.batch_id, b.batch_id AS other,
        abs(count_if(flows.batch_id = a.batch_id) / a.n_rows - count_if(flows.batch_id = b.batch_id) / b.n_rows) AS gap
    FROM batches a
    JOIN batches b ON a.prob_id = b.prob_id AND abs(a.place - b.place) BETWEEN 1 AND 5
    JOIN captured_rows flows ON flows.prob_id = a.prob_id AND flows.batch_id IN (a.batch_id, b.batch_id)
    GROUP BY a.prob_id, a.batch_id, b.batch_id, a.n_rows, b.n_rows, feature4
), links AS (
    SELECT prob_id, batch_id, other FROM gaps GROUP BY ALL HAVING round(sum(gap), 9) < 0.3
), reach AS (
    SELECT prob_id, batch_id, batch_id AS reached FROM batches
    UNION
    SELECT reach.prob_id, reach.batch_id, other
    FROM reach JOIN links ON links.prob_id = reach.prob_id AND links.batch_id = reached
), members AS (
    SELECT prob_id, batch_id, min(reached) AS component, count(*) AS component_size FROM reach GROUP BY ALL
)
SELECT prob_id, batch_id, coalesce(n_links, 0)::INT AS n_links, component, component_size,
    component = first(component) OVER (PARTITION BY prob_id ORDER BY component_size DESC, component) AS is_main
FROM members LEFT JOIN (SELECT prob_id, batch_id, count(*) AS n_links FROM links GROUP BY ALL) USING (prob_id, batch_id)
