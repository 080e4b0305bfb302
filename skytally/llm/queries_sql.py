"""Reference DuckDB implementations of the text queries expressible in SQL, without sketches, filters or suffix arrays.

The statements assume ``doc_id`` is unique. Some compare all pairs, so they are only suitable for small corpora.
"""

from string import ascii_lowercase, ascii_uppercase

_SPACE = r"\x20\x09-\x0D"
_WORD = f"'[^{_SPACE}]+'"
_PLAIN_WORD = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"
_TEXTS = "(SELECT * REPLACE (coalesce(text, '') AS text) FROM documents)"


def _ascii_lower_sql(text: str) -> str:
    return f"translate({text}, '{ascii_uppercase}', '{ascii_lowercase}')"


def _word_ngrams_sql(table: str, size: int) -> str:
    """Build a subquery that explodes each row's ``words`` into n-grams: ``start``, ``size``, ``phrase``.

    A non-empty row with fewer than `size` words yields a single n-gram containing all of them.
    """
    return f"""(
        SELECT * EXCLUDE (word, n_words), string_agg(word, ' ') OVER onward AS phrase
        FROM (
            SELECT * EXCLUDE (words), len(words) AS n_words, least(len(words), {size}) AS size,
                unnest(words) AS word, generate_subscripts(words, 1) AS start
            FROM (SELECT *, row_number() OVER () AS text_no FROM {table})
        )
        WINDOW onward AS (PARTITION BY text_no ORDER BY start ROWS BETWEEN CURRENT ROW AND {size - 1} FOLLOWING)
        QUALIFY start + size - 1 <= n_words
    )"""


QUALITY_RULES = f"""
WITH worded AS (SELECT doc_id, regexp_extract_all(text, {_WORD}) AS words FROM {_TEXTS}),
repeated AS (
    SELECT doc_id, start, size FROM {_word_ngrams_sql("worded", 5)} QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
),
covered AS (
    SELECT doc_id, count(DISTINCT place) AS n_covered
    FROM (SELECT doc_id, unnest(range(start, start + size)) AS place FROM repeated) GROUP BY doc_id
),
counted AS (
    SELECT doc_id, source AS host, len(words) AS n_words,
        length(regexp_replace(text, '[{_SPACE}]', '', 'g')) AS word_chars,
        len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
        [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, {_WORD})] AS lines,
        coalesce(n_covered, 0) AS n_repeat_words
    FROM {_TEXTS} JOIN worded USING (doc_id) LEFT JOIN covered USING (doc_id)
),
judged AS (
    SELECT *, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
        base_failed OR 100 * n_symbols > 10 * n_words OR 100 * n_dup_lines > 30 * len(lines) AS any_failed
    FROM counted
),
hosts AS (SELECT host, count(*) AS n, count_if(any_failed) AS failures FROM judged WHERE host NOTNULL GROUP BY host),
moments AS (
    SELECT *, avg(failures / n) OVER () AS mean, var_pop(failures / n) OVER () AS observed, avg(1 / n) OVER () AS noise
    FROM hosts
),
rates AS (
    SELECT host, mean * (1 - mean) AS spread, observed - spread * noise AS excess,
        least(greatest(if(excess > 1e-12, spread * (1 - noise) / excess - 1, 1000), 2), 1000) AS strength,
        (failures + mean * strength) / (n + strength) AS host_rate
    FROM moments
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    NOT base_failed AND coalesce(host_rate <= 0.5, true) AS kept, host, host_rate
FROM judged LEFT JOIN rates USING (host)
"""

SUBSTRING_DEDUP = f"""
WITH texts AS (SELECT doc_id, encode(text) AS bytes, strlen(text) AS n_bytes FROM {_TEXTS}),
-- A slice costs as much as the whole value, so long texts are first cut into overlapping pieces.
pieces AS MATERIALIZED (
    SELECT doc_id, base, bytes[base + 1 : base + 999] AS piece
    FROM (SELECT doc_id, bytes, unnest(range(0, n_bytes, 600)) AS base FROM texts)
),
strings AS (
    SELECT doc_id, base + shift AS start, md5_number(piece[shift + 1 : shift + 400]) AS digest
    FROM (SELECT *, unnest(range(octet_length(piece) - 399)) AS shift FROM pieces)
),
repeated AS (SELECT doc_id, start FROM strings QUALIFY count(*) OVER (PARTITION BY digest) > 1),
gaps AS (
    SELECT doc_id, is_cut, lag(start + 400) OVER (PARTITION BY doc_id ORDER BY start) AS since, start AS stop
    FROM (SELECT *, true AS is_cut FROM repeated UNION ALL SELECT doc_id, n_bytes, false FROM texts)
    QUALIFY coalesce(since < stop, true)
),
rest AS (
    SELECT doc_id, n_bytes, count(*) FILTER (is_cut) AS n_spans,
        unhex(string_agg(hex(bytes[coalesce(since, 0) + 1 : stop]), '' ORDER BY stop)) AS kept
    FROM texts JOIN gaps USING (doc_id) GROUP BY doc_id, n_bytes
),
worded AS (SELECT doc_id, regexp_extract_all(text, {_WORD}) AS words FROM {_TEXTS}),
passages AS (
    SELECT doc_id, start FROM {_word_ngrams_sql("worded", 51)} WHERE size = 51
    QUALIFY count(*) OVER (PARTITION BY md5_number(phrase)) > 1
),
steps AS (SELECT doc_id, start - lag(start, 1, -51) OVER (PARTITION BY doc_id ORDER BY start) AS step FROM passages),
covered AS (SELECT doc_id, sum(least(step, 51))::BIGINT AS n_words FROM steps GROUP BY doc_id)
SELECT doc_id, n_bytes, n_bytes - octet_length(kept) AS n_removed, n_spans, sha256(kept) AS kept_sha256,
    coalesce(n_words, 0) AS n_passage_words
FROM rest LEFT JOIN covered USING (doc_id)
"""

NEAR_DEDUP = f"""
WITH RECURSIVE worded AS (SELECT doc_id, regexp_extract_all({_ascii_lower_sql("text")}, {_WORD}) AS words FROM {_TEXTS}),
shingles AS MATERIALIZED (SELECT DISTINCT doc_id, phrase FROM {_word_ngrams_sql("worded", 2)}),
sizes AS (SELECT doc_id, count(phrase) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
common AS (
    SELECT a.doc_id AS src, b.doc_id AS dst, count(*) AS shared FROM shingles a JOIN shingles b USING (phrase)
    GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT src, dst FROM common JOIN sizes a ON a.doc_id = src JOIN sizes b ON b.doc_id = dst
    WHERE 100 * shared >= 80 * (a.n_shingles + b.n_shingles - shared)
),
reach (doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, dst FROM reach JOIN links ON src = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM sizes JOIN reach USING (doc_id) GROUP BY doc_id, n_shingles
"""

LINE_DEDUP = f"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM {_TEXTS})
),
keyed AS (SELECT *, regexp_replace({_ascii_lower_sql("line")}, '^[{_SPACE}]+|[{_SPACE}]+$', '', 'g') AS line_key FROM lines),
shared AS (
    SELECT line_key, max(doc_id) AS keeper FROM keyed WHERE length(line_key) >= 40
    GROUP BY line_key HAVING count(DISTINCT doc_id) >= 5
),
judged AS (SELECT *, coalesce(doc_id != keeper, false) AS dropped FROM keyed LEFT JOIN shared USING (line_key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""

DECONTAMINATION = f"""
WITH worded AS (SELECT doc_id, regexp_extract_all({_ascii_lower_sql("text")}, {_PLAIN_WORD}) AS words FROM {_TEXTS}),
items AS (SELECT item_id, regexp_extract_all({_ascii_lower_sql("text")}, {_PLAIN_WORD}) AS words FROM benchmark),
probes AS MATERIALIZED (SELECT * RENAME (start AS item_start) FROM {_word_ngrams_sql("items", 10)}),
suffixes AS (
    SELECT doc_id, start, list(word) OVER onward AS ahead
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM worded)
    WINDOW onward AS (PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING)
),
phrases AS (
    SELECT doc_id, start, size, array_to_string(ahead[1:size], ' ') AS phrase
    FROM (SELECT *, unnest((SELECT list(DISTINCT size) FROM probes)) AS size FROM suffixes)
),
hits AS MATERIALIZED (
    SELECT doc_id, item_id::varchar AS item_id, text_no, start, size, start - item_start AS shift,
        start - row_number() OVER (PARTITION BY doc_id, text_no, start - item_start ORDER BY start) AS run
    FROM phrases JOIN probes USING (size, phrase)
),
runs AS (SELECT doc_id, count(*) + size - 1 AS run_words FROM hits GROUP BY doc_id, text_no, size, shift, run),
longest AS (SELECT doc_id, max(run_words) AS run_words FROM runs GROUP BY doc_id),
found AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM (SELECT *, unnest(range(start, start + size)) AS place FROM hits) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(item_ids, '')) AS items_sha256, run_words NOTNULL AS contaminated,
    coalesce(run_words, 0) AS longest_match
FROM worded LEFT JOIN found USING (doc_id) LEFT JOIN longest USING (doc_id)
"""
