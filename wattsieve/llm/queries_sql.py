"""DuckDB reference queries for the job outputs that can be expressed in SQL."""

_LOWERCASE_TEXT_SQL = """translate(coalesce(text, ''),
    'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"""
_NON_WHITESPACE_PATTERN = r"'[^\x20\x09-\x0D]+'"
_WORD_PATTERN = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"

UNIGRAM_SCORES = f"""
WITH tokens AS (
    SELECT doc_id, unnest(list_append(regexp_extract_all({_LOWERCASE_TEXT_SQL}, {_NON_WHITESPACE_PATTERN}), ' ')) AS token
    FROM documents
), counts AS (
    SELECT token, count(*) AS seen FROM tokens WHERE doc_id IN (FROM training_ids) GROUP BY token
), totals AS (SELECT coalesce(sum(seen), 0)::BIGINT AS total, count(*) AS kinds FROM counts)
SELECT doc_id, count(*) AS n_tokens, count(seen) AS n_known,
    (SELECT total FROM totals) AS train_tokens,
    sum(log10((coalesce(seen, 0) + 1) / (SELECT total + kinds + 1 FROM totals))) AS base_score
FROM tokens LEFT JOIN counts USING (token) GROUP BY doc_id
"""

CONTAMINATION = f"""
WITH texts AS (
    SELECT id, is_item, regexp_extract_all({_LOWERCASE_TEXT_SQL}, {_WORD_PATTERN}) AS words
    FROM (SELECT doc_id AS id, false AS is_item, text FROM documents
          UNION ALL SELECT item_id, true, text FROM benchmark)
), words AS (
    SELECT text_no, id, is_item, len(words) AS total, unnest(words) AS word,
        unnest(range(len(words))) AS start
    FROM (SELECT row_number() OVER () AS text_no, * FROM texts)
), ahead AS MATERIALIZED (
    SELECT *, list(word) OVER (PARTITION BY text_no ORDER BY start
        ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS coming
    FROM words
), wanted AS (
    SELECT id::VARCHAR AS item, len(coming) AS width, coming AS passage
    FROM ahead WHERE is_item AND len(coming) = least(total, 13)
), offered AS (
    SELECT id, start, coming, unnest((SELECT list(DISTINCT width) FROM wanted)) AS tried
    FROM ahead WHERE NOT is_item
), hits AS (
    SELECT id, item, unnest(range(start, start + width)) AS place
    FROM offered JOIN wanted ON coming[:tried] = passage
)
SELECT id AS doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT id, len(words) AS n_words FROM texts WHERE NOT is_item) LEFT JOIN hits USING (id)
GROUP BY id, n_words
"""
