"""DuckDB reference queries for the corpus reports, operating on words rather than word hashes.

For reports that include a fitted model's output, the query covers only the remaining columns.
"""

from string import ascii_lowercase, ascii_uppercase

_NON_SPACE = r"[^\x20\x09-\x0D]+"
_ALPHANUMERIC = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_TEXT = "coalesce(text, '')"
_LOWERCASE_TEXT = f"translate({_TEXT}, '{ascii_uppercase}', '{ascii_lowercase}')"


def _words(
    table: str, id_expr: str, pattern: str, text_expr: str = _LOWERCASE_TEXT
) -> str:
    """Build a query with one row per word: its text's ``id`` and ``n_words``, and 1-based ``place``."""
    return f"""
        SELECT id, len(list) AS n_words, generate_subscripts(list, 1) AS place, unnest(list) AS word
        FROM (SELECT {id_expr} AS id, regexp_extract_all({text_expr}, '{pattern}') AS list FROM {table})
    """


def _ngrams(words_table: str, width: int) -> str:
    """Build a query that adds ``phrase``, the n-gram of up to ``width`` words starting at each word."""
    window_spec = f"PARTITION BY id ORDER BY place ROWS BETWEEN CURRENT ROW AND {width - 1} FOLLOWING"
    return f"SELECT *, list(word) OVER ({window_spec}) AS phrase FROM {words_table}"


BENCHMARK_OVERLAP = f"""
    WITH words AS ({_words("documents", "doc_id", _ALPHANUMERIC)}),
    items AS (SELECT DISTINCT item_id::VARCHAR AS item_id, text FROM benchmark),
    item_words AS ({_words("items", "items", _ALPHANUMERIC)}),
    windows AS (
        SELECT DISTINCT id.item_id, phrase FROM ({_ngrams("item_words", 10)})
        WHERE len(phrase) = least(n_words, 10)
    ),
    stretches AS (
        SELECT id, place, phrase, unnest((SELECT list(DISTINCT len(phrase)) FROM windows)) AS width
        FROM ({_ngrams("words", 10)})
    ),
    hits AS (
        SELECT id, item_id, unnest(range(place, place + width)) AS hit
        FROM stretches s JOIN windows w ON s.phrase[:width] = w.phrase AND width = len(w.phrase)
    ),
    found AS (
        SELECT id, count(DISTINCT hit) AS n_hit, count(DISTINCT item_id) AS n_items,
            string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
        FROM hits GROUP BY id
    )
    SELECT doc_id, len(regexp_extract_all({_LOWERCASE_TEXT}, '{_ALPHANUMERIC}')) AS n_words,
        coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
        sha256(coalesce(item_ids, '')) AS items_sha256, id IS NOT NULL AS contaminated
    FROM documents LEFT JOIN found ON id = doc_id
"""

QUALITY_MEASURES = f"""
    WITH words AS ({_words("documents", "doc_id", _NON_SPACE, _TEXT)}),
    covered AS (
        SELECT id, unnest(range(place, place + 3)) AS covered_place FROM (
            FROM ({_ngrams("words", 3)})
            WHERE len(phrase) = 3 QUALIFY count(*) OVER (PARTITION BY id, phrase) > 1
        )
    ),
    repeats AS (SELECT id, count(DISTINCT covered_place) AS n FROM covered GROUP BY id),
    parts AS (
        SELECT doc_id, regexp_extract_all({_TEXT}, '{_NON_SPACE}') AS own_words,
            regexp_extract_all({_TEXT}, '[#*$%&|<>]') AS symbols,
            [l FOR l IN string_split({_TEXT}, chr(10)) IF regexp_matches(l, '{_NON_SPACE}')] lines
        FROM documents
    )
    SELECT doc_id, len(own_words) AS n_words,
        coalesce(length(array_to_string(own_words, '')), 0) AS word_chars,
        len(symbols) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n, 0) AS n_repeat_words,
        n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
    FROM parts LEFT JOIN repeats ON id = doc_id
"""

# DuckDB has no built-in CRC-32, so the caller must register a crc32(text) UDF.
UNIGRAM_SCORES = f"""
    WITH folds AS (SELECT doc_id, crc32(doc_id::VARCHAR) % 10 = 0 AS held_out FROM documents),
    tokens AS (
        SELECT id AS doc_id, word FROM ({_words("documents", "doc_id", _NON_SPACE)})
        UNION ALL SELECT doc_id, ' end' FROM documents
    ),
    counts AS (
        SELECT word, count(*) AS c FROM tokens JOIN folds USING (doc_id)
        WHERE NOT held_out GROUP BY word
    ),
    totals AS (SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts)
    SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known,
        (SELECT n FROM totals) AS train_tokens,
        sum(log10((coalesce(c, 0) + 0.1) / (SELECT n + 0.1 * (v + 1) FROM totals))) AS base_score
    FROM tokens JOIN folds USING (doc_id) LEFT JOIN counts USING (word)
    GROUP BY doc_id, held_out
"""
