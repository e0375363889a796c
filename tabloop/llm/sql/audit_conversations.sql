WITH turns AS (
    SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations
), stepped AS (
    SELECT *, row_number() OVER chat AS position, lag(role, 1, 'start') OVER chat AS state, lead(role) OVER chat IS NULL AS is_last
    FROM turns
    WINDOW chat AS (PARTITION BY conv_id ORDER BY turn NULLS LAST, role, text)
), roles(role, marker_chars, follows) AS (
    VALUES
        ('system', 11, ['start']),
        ('user', 13, ['start', 'system', 'assistant']),
        ('assistant', 11, ['user', 'tool']),
        ('tool', 13, ['assistant', 'tool'])
)
-- formatted_chars holds for texts without control strings, each of which adds an escape character.
SELECT conv_id,
    count(*) AS n_turns,
    sha256(string_agg(role || chr(10) || text || chr(10), '' ORDER BY position)) AS turns_sha256,
    sum(if(role = 'assistant', length(text), 0))::BIGINT AS loss_chars,
    sha256(string_agg(if(role = 'assistant', text, ''), '' ORDER BY position)) AS loss_sha256,
    (3 + sum(length(text) + coalesce(marker_chars, 19 + length(role))))::BIGINT AS formatted_chars,
    count(*) FILTER (
        follows IS NULL
        OR state IN ('start', 'system', 'user', 'assistant', 'tool') AND NOT list_contains(follows, state)
        OR is_last AND role <> 'assistant'
    ) AS n_violations
FROM stepped LEFT JOIN roles USING (role)
GROUP BY conv_id
