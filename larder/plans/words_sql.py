"""DuckDB reference queries for independently verifying the word statistics."""

from larder.plans.inputs_sql import pieces, words

LOWERCASE_LINES = "SELECT line_id, lower(value) AS value FROM text_lines"

LINE_PIECES = f"SELECT line_id, {pieces('value')} AS pieces FROM text_lines"

LINE_PIECE_ROWS = (
    f"SELECT line_id, unnest({pieces('lower(value)')}) AS word FROM text_lines"
)

LINE_WORDS = f"SELECT line_id, unnest({words('value')}) AS word FROM text_lines"

POSITIONED_WORDS = f"""
    SELECT line_id, generate_subscripts(words, 1)::INT AS position, unnest(words) AS word
    FROM (SELECT line_id, {words("value")} AS words FROM text_lines)
"""

WORD_COUNTS = f"""
    SELECT word, count(*) AS count FROM ({LINE_WORDS}) GROUP BY word ORDER BY count DESC, word
"""

TOP_WORDS = f"{WORD_COUNTS} LIMIT 20"

RANKED_VOCABULARY = f"""
    SELECT word, count, row_number() OVER ranking AS position,
        sum(count) OVER ranking / sum(count) OVER () AS cumulative_share
    FROM ({WORD_COUNTS})
    WINDOW ranking AS (ORDER BY count DESC, word)
    ORDER BY position
"""

TOP_WORDS_PER_SOURCE = f"""
    SELECT source,
        (row_number() OVER (PARTITION BY source ORDER BY count(*) DESC, word))::INT AS position,
        word, count(*) AS count, count(*) / sum(count(*)) OVER (PARTITION BY source) AS share
    FROM (SELECT source, unnest({words("value")}) AS word FROM text_lines)
    GROUP BY source, word
    QUALIFY position <= 20
"""

DOCUMENT_WORD_COUNTS = f"""
    SELECT lang, word, count(*) AS count, count(DISTINCT doc_id) AS document_count
    FROM (SELECT doc_id, lang, unnest({words("text")}) AS word FROM documents)
    GROUP BY lang, word
"""

WORD_PAIR_COUNTS = f"""
    SELECT first_word, second_word, count(*) AS count,
        count(*) / sum(count(*)) OVER (PARTITION BY first_word) AS follow_share
    FROM (
        SELECT word AS first_word,
            lead(word) OVER (PARTITION BY line_id ORDER BY position) AS second_word
        FROM ({POSITIONED_WORDS})
    )
    WHERE second_word IS NOT NULL
    GROUP BY first_word, second_word
"""

RISING_WORDS = f"""
    WITH weekly AS (
        SELECT week, word, count(*) AS count
        FROM (
            SELECT date_trunc('week', written_at)::DATE AS week, unnest({words("value")}) AS word
            FROM text_lines WHERE written_at IS NOT NULL
        )
        GROUP BY week, word
    ), gains AS (
        SELECT latest.*, coalesce(earlier.count, 0) AS previous_count,
            latest.count - previous_count AS gain
        FROM weekly latest
        LEFT JOIN weekly earlier ON earlier.word = latest.word AND earlier.week = latest.week - 7
        WHERE latest.week - 7 IN (SELECT week FROM weekly)
    )
    SELECT week, (row_number() OVER (PARTITION BY week ORDER BY gain DESC, word))::INT AS position,
        word, count, previous_count, gain
    FROM gains WHERE gain > 0
    QUALIFY position <= 20
"""
