"""The jobs of this package as functions of (spark, folder).

``folder`` holds the tables ``documents``, ``labels``, ``pages`` and ``embeddings`` as
Parquet files named after them. The tokenizer is taken from the folder in the
environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsmith.llm import (context_mixing, conversation_trie, inner_products, licenses, line_quality,
                          mixing, ngram_join, packing, pii, simhash, token_files, url_filter, word_runs)
from logsmith.session import fresh_work_dir

URL_RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"),
             ("allow", "com/fr/"), ("block", "com/de/"))
HELD_OUT = 1  # of the five parts into which a checksum of the id deals documents


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How well a language model trained on four fifths of the documents predicts each one."""
    documents = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == HELD_OUT
    return context_mixing.score_documents(documents, held_out)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word and repetition counts of every document, and whether it is worth keeping."""
    documents = _table(spark, folder, "documents")
    model = line_quality.train_line_model(documents, _table(spark, folder, "labels"))
    return line_quality.judge_documents(documents, model, ["doc_id"]).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "content_share")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page may be used, judged by its url."""
    return url_filter.judge_urls(_table(spark, folder, "pages"), URL_RULES)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"), tokenizer_path())


def best_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """For every fiftieth vector the five others with the largest inner products."""
    vectors = _table(spark, folder, "embeddings").select(
        "vec_id", inner_products.whole_numbers(F.col("embedding")).alias("numbers"))
    return inner_products.largest_inner_products(vectors, F.col("vec_id") % 50 == 0)


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to token files and list what the files hold."""
    path = fresh_work_dir(spark, "tokens")
    token_files.write_token_files(_table(spark, folder, "documents"), path, tokenizer_path())
    return token_files.ids_checksum(token_files.read_token_files(spark, path))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document and the group of near-duplicates it is in."""
    groups = simhash.group_near_duplicates(_table(spark, folder, "documents"), [])
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
                         .alias("fingerprint"), "component_id")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of the sources in given proportions takes."""
    sizes = _table(spark, folder, "documents").select(
        "doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    return mixing.plan_mix(sizes).select(
        "doc_id", "size", "source_size", "target",
        (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Numbers and places of personal data in every document."""
    found = pii.find_personal_data(_table(spark, folder, "documents"), ["doc_id"])

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def of(kind: str):
        return F.filter("spans", lambda s: s["kind"] == kind)

    base = F.filter("spans", lambda s: s["kind"].isin(*pii.ALWAYS))
    return found.select("doc_id", *[F.size(of(kind)).cast("long").alias(f"n_{kind}")
                                    for kind in pii.ALWAYS],
                        F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses that each document names or quotes."""
    return licenses.scan_licenses(_table(spark, folder, "documents"))


def collapsed_repeats(documents: DataFrame) -> DataFrame:
    """Number of runs of repeated words in every document, the strongest one, and checksums."""
    found = word_runs.collapse_runs(documents, ["doc_id"])

    def stronger(a, b):
        # Exact comparison of length / period; of equals the earlier run stays.
        return F.when(b["length"] * a["period"] > a["length"] * b["period"], b).otherwise(a)

    lines = F.transform("runs", lambda r: F.concat_ws(",", *[r[c].cast("string") for c in (
        "start", "length", "period")]))
    listed = F.concat(F.array_join(lines, "\n"), F.when(F.size(lines) > 0, "\n").otherwise(""))
    return (found.withColumn("best", F.aggregate("runs", F.get("runs", F.lit(0)), stronger))
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), "best.*",
                    F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
                    F.sha2(listed, 256).alias("runs_sha256"),
                    F.sha2("collapsed", 256).alias("collapsed_sha256")))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least four fifths of their five-word sequences."""
    return ngram_join.group_similar(_table(spark, folder, "documents"))


def conversation_nodes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The tree of conversations that begin alike, with a checksum of those ending at each node."""
    nodes = conversation_trie.merge_conversations(turns, conversations)
    ended = F.array_join(F.col("ended").cast("array<string>"), ",")
    return nodes.withColumn("ends_sha256", F.sha2(ended, 256)).drop("ended")
