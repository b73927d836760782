"""Block web pages by their address: site rules first, then a weighted vocabulary."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from pathlib import Path

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_HITS = 2


def load_terms(path: str | Path = Path(__file__).with_name("url_terms.txt")) -> dict[str, str]:
    """Terms and their weights: ``strict``, ``soft`` or ``weak``.

    Each line of the file is a weight and its terms; lines that begin with # are comments.
    """
    rows = [line.split() for line in Path(path).read_text(encoding="utf-8").splitlines()]
    return {term: row[0] for row in rows if row and not row[0].startswith("#") for term in row[1:]}


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    host = F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, upper, upper.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]
                  ) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; both null if none does.

    A rule such as ``example.org/es/`` holds for the host and all its subdomains, for
    paths that start with its own path.
    """
    ordered = sorted(rules, key=lambda rule: (-len(rule[1]), rule[1]))
    name = verdict = F.lit(None).cast("string")
    for answer, rule in reversed(ordered):
        site, slash, start = rule.partition("/")
        fits = F.concat(F.lit("."), host).endswith(f".{site}") & path.startswith(slash + start)
        name = F.when(fits, F.lit(rule)).otherwise(name)
        verdict = F.when(fits, F.lit(answer)).otherwise(verdict)
    return name, verdict


def without_parameter_names(url: Column) -> Column:
    """The address with the names in its query left out, which say nothing about the page."""
    return F.regexp_replace(url, r"(?<=[?&;])[^=&;#]*=", "=")


def term_counter(terms: Mapping[str, str]):
    """A pandas UDF: numbers of different strict, soft and weak terms that stand free in a url.

    One Aho-Corasick automaton finds all terms in a single pass. A term counts only
    between characters other than letters and digits.
    """
    def count(urls: pd.Series) -> pd.DataFrame:
        automaton = ahocorasick.Automaton()
        for term, weight in terms.items():
            automaton.add_word(term, (term, weight))
        automaton.make_automaton()

        def found(url: str | None) -> list[int]:
            text = f" {(url or '').lower()} "
            hits = {hit for end, hit in automaton.iter(text)
                    if not text[end + 1].isalnum() and not text[end - len(hit[0])].isalnum()}
            return [sum(w == weight for _, w in hits) for weight in ("strict", "soft", "weak")]

        return pd.DataFrame([found(url) for url in urls], columns=["strict", "soft", "weak"])

    return F.pandas_udf(count, "strict int, soft int, weak int")


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = (),
               terms: Mapping[str, str] | None = None, min_hits: int = MIN_HITS) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and the numbers of terms found.

    ``rules`` are pairs such as ``("block", "example.org/es/")``. A url without a rule is
    blocked for one strict term, or for ``min_hits`` different other ones, at least one of
    them soft. ``terms`` are those of :func:`load_terms` if not given. A null url, or one
    without ``://``, has an empty host and path; its terms are still looked for. Repeated
    rows get equal verdicts, and very long addresses are searched whole.
    """
    parts = pages.select("page_id", "url", url_host(F.col("url")).alias("host"),
                         url_path(F.col("url")).alias("path"))
    rule, answer = matching_rule(F.col("host"), F.col("path"), rules)
    strict, soft, weak = (F.col(f"terms.{w}") for w in ("strict", "soft", "weak"))
    bad = (strict > 0) | ((soft > 0) & (soft + weak >= min_hits))
    counter = term_counter(load_terms() if terms is None else terms)
    return (parts.withColumn("terms", counter(without_parameter_names(F.col("url"))))
            .select("page_id", "host", "path", rule.alias("rule"),
                    F.coalesce(answer, F.when(bad, "block").otherwise("allow")).alias("verdict"),
                    strict.alias("n_strict"), soft.alias("n_soft"), weak.alias("n_weak")))
