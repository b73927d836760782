"""Word counts over a text corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsmith.functions.text import tokens
from logsmith.operators import aggregate as agg
from logsmith.operators.sketches import heavy_hitters
from logsmith.operators.topk import top_k
from logsmith.sources.lines import LINE_KEY, distinct_lines


def words(lines: DataFrame, unique_lines: bool = False) -> DataFrame:
    """One row per token occurrence of each distinct line.

    Copies of a line are dropped on the line key before tokenising. A table
    that holds every line once (``unique_lines``) skips that shuffle of whole
    lines; tokens are then exploded and counted with no exchange before the
    partial aggregate.
    """
    once = lines if unique_lines else distinct_lines(lines.select(*LINE_KEY, "value"))
    return once.select(F.explode(tokens(F.col("value"))).alias("word"))


def word_count(lines: DataFrame, unique_lines: bool = False) -> DataFrame:
    return agg.group_count(words(lines, unique_lines), ["word"], "n")


def top_words(lines: DataFrame, k: int = 100, unique_lines: bool = False) -> DataFrame:
    """The k most frequent tokens, ties by token bytes, ranks 1..k."""
    top = top_k(word_count(lines, unique_lines), [F.desc("n"), F.asc("word")], k)
    return top.select(F.col("rank").cast("int"), "word", "n")


def approx_top_words(lines: DataFrame, min_share: float = 0.002,
                     unique_lines: bool = False) -> DataFrame:
    """Tokens holding at least ``min_share`` of all tokens, found with a bounded summary."""
    return heavy_hitters(words(lines, unique_lines), "word", min_share, name="n",
                         candidate_share=min_share / 2)


def word_index(lines: DataFrame, unique_lines: bool = False) -> DataFrame:
    """Which files hold each word, how often, and how strongly it marks the file.

    ``weight`` is the count times the natural logarithm of the number of files with
    words over the number of files with this word.
    """
    once = lines if unique_lines else distinct_lines(lines.select(*LINE_KEY, "value"))
    counts = agg.group_count(once.select("file", F.explode(tokens(F.col("value"))).alias("word")),
                             ["word", "file"], "n")
    spread = agg.group_count(counts, ["word"], "files")
    all_files = counts.select(F.count_distinct("file")).scalar()
    return counts.join(spread, "word").select(
        "word", "file", "n", "files", (F.col("n") * F.log(all_files / F.col("files"))).alias("weight"))
