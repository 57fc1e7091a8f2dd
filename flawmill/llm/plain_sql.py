"""Reference DuckDB queries for the exactly computed parts of the corpus jobs. They are not designed to scale.

Each query reads a ``documents`` view. The tests compare job output against their results.
"""

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

PASSAGE_CUTS_SQL = f"""
WITH split AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT *, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS run
    FROM placed
),
judged AS (SELECT *, len(run) = 13 AND doc_id > min(doc_id) OVER (PARTITION BY run) AS repeats FROM windows),
covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS removed FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM split LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""

# Also reads ``training``, which holds the ``doc_id`` of each document in the training set.
UNIGRAM_SCORES_SQL = f"""
WITH lowered AS (
    SELECT doc_id, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text FROM documents
),
tokens AS (SELECT doc_id, unnest(list_append({_WORDS_SQL}, '')) AS token FROM lowered),
counts AS (SELECT token, count(*) AS n FROM tokens SEMI JOIN training USING (doc_id) GROUP BY token)
SELECT doc_id, count(*) AS n_tokens, count(n) AS n_known, (SELECT sum(n) FROM counts)::BIGINT AS train_tokens,
       sum(log10((coalesce(n, 0) + 1) / (SELECT sum(n) + count(*) + 1 FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id
"""
