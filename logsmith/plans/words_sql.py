"""The word counts restated as DuckDB SQL over ``text_lines``, for tests."""

from logsmith.plans.sql_text import TOKENS_CTE

WORD_COUNT_SQL = "WITH " + TOKENS_CTE + "\nSELECT word, count(*) AS n FROM tokens GROUP BY word"

TOP_WORDS_SQL = "WITH " + TOKENS_CTE + """
, counts AS (SELECT word, count(*) AS n FROM tokens GROUP BY word),
ranked AS (SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n
           FROM counts)
SELECT * FROM ranked WHERE rank <= 100"""

WORD_INDEX_SQL = "WITH " + TOKENS_CTE.replace("AS word FROM", "AS word, file FROM") + """,
counts AS (SELECT word, file, count(*) AS n FROM tokens GROUP BY word, file),
spread AS (SELECT word, count(*) AS files FROM counts GROUP BY word)
SELECT word, file, n, files, n * ln((SELECT count(DISTINCT file) FROM counts) / files) AS weight
FROM counts JOIN spread USING (word)"""
