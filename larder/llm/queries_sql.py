"""Independent DuckDB reference implementations of the corpus queries expressible in SQL."""

_WORDS_EXPR = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

_WINDOWS_TEMPLATE = """
SELECT doc_id, start, array_to_string(words[start : start + {length} - 1], ' ') AS passage
FROM (SELECT doc_id, words, unnest(range(1, len(words) - {length} + 2)) AS start FROM split)
"""

DEDUPLICATED_LINES = r"""
WITH lines AS (
    SELECT doc_id, unnest(pieces) AS line, generate_subscripts(pieces, 1) AS number
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS pieces FROM documents)
), keyed AS (
    SELECT *, translate(
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS key
    FROM lines
), judged AS (
    SELECT *, length(key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY key) AS dropped
    FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT dropped), ''))
        AS kept_sha256
FROM judged
GROUP BY doc_id
"""

DEDUPLICATED_PASSAGES = f"""
WITH split AS (SELECT doc_id, {_WORDS_EXPR} AS words FROM documents),
windows AS ({_WINDOWS_TEMPLATE.format(length=20)}),
later AS (
    SELECT doc_id, start FROM windows
    QUALIFY row_number() OVER (PARTITION BY passage ORDER BY doc_id, start) > 1
), removed AS (
    SELECT DISTINCT doc_id, unnest(range(start, start + 20)) AS place FROM later
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM placed ANTI JOIN removed USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)
"""

QUALITY_COUNTS = rf"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS whole, {_WORDS_EXPR} AS words, list_filter(
        string_split(coalesce(text, ''), chr(10)), lambda l: regexp_matches(l, '[^\x20\x09-\x0D]')
    ) AS lines
    FROM documents
), windows AS ({_WINDOWS_TEMPLATE.format(length=8)}),
twice AS (
    SELECT doc_id, start FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, passage) > 1
), repeats AS (
    SELECT doc_id, count(DISTINCT place) AS n
    FROM (SELECT doc_id, unnest(range(start, start + 8)) AS place FROM twice)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words,
    len(words) < 20 OR 100 * coalesce(n, 0) > 30 * len(words) AS base_failed
FROM split LEFT JOIN repeats USING (doc_id)
"""

_LOWERCASE_EXPR = """translate(
    coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
)"""

EXACT_DUPLICATES = f"""
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    doc_id = keep_id AS kept, sha256(lowered) AS text_sha256
FROM (SELECT doc_id, {_LOWERCASE_EXPR} AS lowered FROM documents)
WINDOW copies AS (PARTITION BY lowered)
"""

EXTRACTED_WORDS = f"""
SELECT doc_id, unnest(regexp_extract_all({_LOWERCASE_EXPR}, '[a-zÀ-ÿ]+')) AS word FROM documents
"""

# ``words`` is a subquery that returns one ``word`` row per occurrence.
SPELLING_VARIANTS = """
WITH RECURSIVE counted AS (
    SELECT word, count(*) AS n FROM ({words}) WHERE length(word) >= 7 GROUP BY word HAVING n >= 2
), gapped AS (
    SELECT word, place, word[:place] || word[place + 2:] AS rest
    FROM (SELECT word, unnest(range(length(word))) AS place FROM counted)
), near AS (
    SELECT a.word, b.word AS other FROM gapped a JOIN gapped b USING (place, rest)
    WHERE a.word <> b.word
    UNION SELECT word, rest FROM gapped
    UNION SELECT rest, word FROM gapped
), best AS (
    SELECT near.word, count(*) AS n_near, max(n) AS best_n,
        first(other ORDER BY n DESC, other) AS best
    FROM near JOIN counted ON counted.word = other
    GROUP BY near.word
), forms AS (
    SELECT word, if(best_n >= 10 * n, best, NULL) AS form, n, coalesce(n_near, 0) AS n_near,
        if(best_n >= 10 * n, best_n, NULL) AS form_n
    FROM counted LEFT JOIN best USING (word)
), steps AS (
    SELECT word, word AS root, form AS next FROM forms
    UNION ALL
    SELECT steps.word, next, form FROM steps JOIN forms ON forms.word = next
)
SELECT word, form, root, n, n_near, form_n FROM forms JOIN steps USING (word) WHERE next IS NULL
"""
