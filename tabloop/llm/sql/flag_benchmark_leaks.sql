WITH scripts AS (
    SELECT '[\x{0E00}-\x{109F}\x{1780}-\x{17FF}\x{3040}-\x{30FF}\x{3400}-\x{9FFF}\x{F900}-\x{FAFF}\x{FF66}-\x{FF9F}\x{20000}-\x{323AF}]' AS unspaced
), item_words AS (
    SELECT DISTINCT item_id, regexp_extract_all(regexp_replace(lower(text), unspaced, ' \0 ', 'g'), '[\p{L}\p{M}\p{N}]+') AS words, least(len(words), 5) AS width
    FROM benchmark, scripts
), item_shingles AS (
    SELECT DISTINCT item_id, width, unnest([array_to_string(words[n + 1:n + width], ' ') FOR n IN range(len(words) - width + 1)]) AS shingle
    FROM item_words WHERE width >= 3
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY item_id) AS n_shingles FROM item_shingles
), doc_words AS (
    SELECT doc_id, regexp_extract_all(regexp_replace(lower(text), unspaced, ' \0 ', 'g'), '[\p{L}\p{M}\p{N}]+') AS words, unnest([3, 4, 5]) AS width
    FROM documents, scripts
), doc_shingles AS (
    SELECT DISTINCT doc_id, unnest([array_to_string(words[n + 1:n + width], ' ') FOR n IN range(len(words) - width + 1)]) AS shingle
    FROM doc_words SEMI JOIN item_shingles USING (width)
), matches AS (
    SELECT doc_id, item_id, count(*) / n_shingles AS share
    FROM doc_shingles JOIN sized USING (shingle)
    GROUP BY doc_id, item_id, n_shingles
    HAVING 4 * count(*) >= 3 * n_shingles
)
SELECT doc_id, count(share) > 0 AS contaminated, count(share) AS n_items,
    first(item_id ORDER BY share DESC, item_id) AS item_id, coalesce(max(share), 0) AS containment
FROM documents LEFT JOIN matches USING (doc_id)
GROUP BY doc_id
