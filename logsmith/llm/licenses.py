"""Find license notices: exact phrases, and notices that are close to known wordings.

Close wordings come from an exact set-similarity join between text blocks and license
templates. A block is a stretch of 64 words at most, and the next one begins halfway, so
that long texts don't gather a template's words from everywhere. Tokens are ordered by how rare they are in the whole corpus; a block can
only hold enough of a template if it has one of the template's first few tokens in
that order, enough tokens altogether, and enough of them after the first match.
Everything is DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsmith.session import checkpoint_root

PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Opening statements of common licenses and the sentences that point to them.
TEMPLATES = {
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
           "software and associated documentation files",
    "apache": "Licensed under the Apache License, Version 2.0; you may not use this file except "
              "in compliance with the License",
    "gpl": "This program is free software: you can redistribute it and/or modify it under the "
           "terms of the GNU General Public License as published by the Free Software Foundation",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are "
           "permitted provided that the following conditions are met",
    "mpl": "This Source Code Form is subject to the terms of the Mozilla Public License",
    "cc-by": "This work is licensed under a Creative Commons Attribution International License",
}
MIN_CONTAINMENT = 0.8

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BLANK_LINE = r"\n[ \t\r]*\n"
BLOCK_WORDS = 64


def spaced_words(text: Column) -> Column:
    """The text's words in lower case, with one space before, between and after them."""
    return F.regexp_replace(F.translate(F.concat(F.lit("."), text, F.lit(".")), UPPER,
                                        UPPER.lower()), NOT_WORD, " ")


def _spaces(text: Column) -> Column:
    return (F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))).cast("long")


def phrase_places(words: Column, phrase: str) -> Column:
    """How often the phrase's words stand together, and the first and last word number."""
    parts = F.split(words, f"(?<= ){phrase}(?= )")
    end = _spaces(words) - 1 - _spaces(F.element_at(parts, -1)) + 1
    found = F.struct((F.size(parts) - 1).cast("long").alias("n"),
                     (_spaces(parts[0]) - 1).alias("first"),
                     (end - len(phrase.split())).alias("last"))
    return F.when(F.contains(words, F.lit(f" {phrase} ")), found)


def scan_licenses(documents: DataFrame, phrases: Mapping[str, str] = PHRASES,
                  templates: Mapping[str, str] = TEMPLATES,
                  min_containment: float = MIN_CONTAINMENT) -> DataFrame:
    """Per document: words, places of the phrases, their labels, and all labels with a score.

    ``labels`` adds the templates of which some block (up to 64 words between blank lines)
    holds at least ``min_containment`` of the distinct words. ``score`` is 1 where a phrase stands,
    else the best containment found, or 0. Null and empty texts have no words and labels. Every row
    is judged by itself, also if ids are null or repeated.
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    texts = spark.createDataFrame([(k, v) for k, v in templates.items()], "label string, text string")
    template_words = F.array_distinct(F.split(F.trim(spaced_words(F.col("text"))), " "))
    known = sorted({w for row in texts.select(template_words.alias("w")).collect() for w in row.w})
    vocabulary = F.array(*[F.lit(w) for w in known])

    text = F.coalesce("text", F.lit(""))
    half = BLOCK_WORDS // 2
    words = F.transform(F.split(text, BLANK_LINE), lambda b: F.split(spaced_words(b), " "))
    blocks = F.flatten(F.transform(words, lambda w: F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(w) - half, F.lit(1)), F.lit(half)),
        lambda at: F.array_intersect(F.slice(w, at, BLOCK_WORDS), vocabulary))))
    places = [phrase_places(F.col("_words"), phrase).alias(f"_p{i}")
              for i, phrase in enumerate(phrases)]
    hits = [F.col(f"_p{i}") for i in range(len(phrases))]
    nothing = F.lit(None).cast("long")
    # What the join needs of a text is its blocks' few template words; the table is stored so
    # that the corpus is read once.
    scanned = (documents.select("doc_id", spaced_words(text).alias("_words"),
                                blocks.alias("_blocks"))
               .select("doc_id", (_spaces(F.col("_words")) - 1).alias("n_words"), "_blocks", *places)
               .select("doc_id", "n_words",
                       sum((F.coalesce(h["n"], F.lit(0)) for h in hits), F.lit(0)).cast("long")
                       .alias("n_base"),
                       F.least(nothing, nothing, *[h["first"] for h in hits]).alias("first_word"),
                       F.greatest(nothing, nothing, *[h["last"] for h in hits]).alias("last_word"),
                       F.array_compact(F.array(*[F.when(h.isNotNull(), F.lit(label)) for h, label
                                                 in zip(hits, phrases.values())])).alias("_base"),
                       F.filter("_blocks", lambda b: F.size(b) > 0).alias("_blocks"))
               .withColumn("_row", F.monotonically_increasing_id()).checkpoint())

    block_words = scanned.select("_row", F.posexplode("_blocks").alias("block", "words"))
    frequency = (block_words.select(F.explode("words").alias("word")).groupBy("word")
                 .agg(F.count(F.lit(1)).alias("n")).collect())  # at most one row per template word
    times = {row.word: row.n for row in frequency}
    rank = F.create_map(*[F.lit(x) for i, w in enumerate(
        sorted(known, key=lambda w: (times.get(w, 0), w))) for x in (w, i)])

    def ranked(words: Column) -> Column:
        return F.array_sort(F.transform(words, lambda w: F.element_at(rank, w)))

    wanted = texts.select("label", ranked(template_words).alias("template")).withColumn(
        "least", F.ceil(F.size("template") * F.lit(min_containment) - F.lit(1e-9)).cast("int"))
    # A block that lacks all of the first (size - least + 1) tokens has fewer than `least`.
    prefixes = wanted.select("*", F.posexplode(F.slice(
        F.col("template"), F.lit(1), F.size("template") - F.col("least") + 1)).alias("at", "token"))
    tokens = (block_words.select("_row", "block", ranked(F.col("words")).alias("tokens"))
              .select("*", F.posexplode("tokens").alias("place", "token")))
    rest = F.least(F.size("template") - F.col("at"), F.size("tokens") - F.col("place"))
    candidates = (tokens.join(F.broadcast(prefixes), "token")  # templates are a fixed short list
                  .where((F.size("tokens") >= F.col("least")) &
                         (F.least("at", "place") + rest >= F.col("least"))))
    shared = F.size(F.array_intersect("tokens", "template"))
    close = (candidates.where(shared >= F.col("least"))
             .select("_row", "label", (shared / F.size("template")).alias("containment"))
             .groupBy("_row").agg(F.collect_set("label").alias("_close"),
                                    F.max("containment").alias("_containment")))

    def joined(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    close_labels = F.coalesce("_close", F.array().cast("array<string>"))
    return (scanned.drop("_blocks").join(close, "_row", "left")
            .select("doc_id", "n_words", "n_base", "first_word", "last_word",
                    joined(F.col("_base")).alias("base_labels"),
                    joined(F.concat("_base", close_labels)).alias("labels"),
                    F.when(F.col("n_base") > 0, F.lit(1.0))
                    .otherwise(F.coalesce("_containment", F.lit(0.0))).alias("score")))
