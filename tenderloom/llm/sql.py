"""DuckDB statements of the reports' exactly defined columns, which the tests compare the jobs with."""

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^ \t-\r]+')"
_LINES_SQL = """
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS number
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents)
"""


def _word_windows_sql(length: int) -> str:
    return f"""
        SELECT *, CASE WHEN count(*) OVER ahead = {length} THEN string_agg(word, ' ') OVER ahead END AS content
        FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
              FROM (SELECT doc_id, {_WORDS_SQL} AS words FROM documents))
        WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND {length - 1} FOLLOWING)
    """


def _covered_words_sql(length: int, scope: str) -> str:
    return f"""
        SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS {length - 1} PRECEDING) AS covered
        FROM (SELECT doc_id, word, place, count(content) OVER (PARTITION BY {scope}) > 1 AS repeated
              FROM ({_word_windows_sql(length)}))
    """


UNIGRAM_SCORES = f"""
    WITH lowered AS (
        SELECT doc_id, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text, held_out
        FROM documents
    ),
    tokens AS (SELECT doc_id, held_out, unnest(list_append({_WORDS_SQL}, ' ')) AS token FROM lowered),
    counts AS (SELECT token, count(*) AS uses FROM tokens WHERE NOT held_out GROUP BY token),
    totals AS (SELECT coalesce(sum(uses), 0)::BIGINT AS train_tokens, count(*) AS types FROM counts)
    SELECT doc_id, held_out, count(*) AS n_tokens, count(uses) AS n_known, train_tokens,
           sum(log10((coalesce(uses, 0) + 1) / (train_tokens + types + 1))) AS base_score
    FROM tokens LEFT JOIN counts USING (token), totals
    GROUP BY ALL
"""
"""Needs ``held_out`` as a column of ``documents``, since DuckDB has no CRC-32."""

QUALITY_MEASURES = rf"""
    WITH lines AS (
        SELECT doc_id, count(*) - count(DISTINCT line) AS duplicates
        FROM ({_LINES_SQL}) WHERE regexp_matches(line, '[^ \t-\r]') GROUP BY doc_id
    ),
    repeats AS (
        SELECT doc_id, count(*) FILTER (covered) AS repeats
        FROM ({_covered_words_sql(5, "doc_id, content")}) GROUP BY doc_id
    )
    SELECT doc_id, len({_WORDS_SQL}) AS n_words,
           length(regexp_replace(coalesce(text, ''), '[ \t-\r]', '', 'g')) AS word_chars,
           len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
           coalesce(duplicates, 0) AS n_dup_lines, coalesce(repeats, 0) AS n_repeat_words,
           n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
    FROM documents LEFT JOIN lines USING (doc_id) LEFT JOIN repeats USING (doc_id)
"""

REPEATED_PASSAGES = f"""
    SELECT doc_id, count(word) AS n_words, count(*) FILTER (covered) AS n_removed,
           sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT covered), '')) AS kept_sha256
    FROM documents LEFT JOIN ({_covered_words_sql(35, "content")}) USING (doc_id)
    GROUP BY doc_id
"""

SHARED_LINES = rf"""
    WITH keyed AS (
        SELECT *, translate(regexp_replace(line, '^[ \t-\r]+|[ \t-\r]+$', '', 'g'),
                            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
        FROM ({_LINES_SQL})
    ),
    judged AS (SELECT *, length(key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY key) AS dropped FROM keyed)
    SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
           sha256(coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT dropped), '')) AS kept_sha256
    FROM judged
    GROUP BY doc_id
"""
