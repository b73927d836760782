"""Keep or reject documents by labelling their lines as content or boilerplate.

A linear-chain conditional random field scores every line by what it looks like
(case, symbols, digits, separators, word lengths, repeats) and every step from one
line to the next. Viterbi decoding finds the best labelling of a whole document,
and the share of its text that lies in content lines decides whether it stays.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logsmith.llm.textbuf import SPACE, codes_of, row_sums, spans, strings, text_slices

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW = 8
SYMBOLS = b"#*$%&|<>"

# Upper bin edges of each line feature; a value above the last edge has its own bin.
FEATURES = {
    "words": (1, 3, 8, 20, 60),
    "upper_share": (0.02, 0.15, 0.4, 0.8),
    "symbols_per_word": (0.01, 0.1, 0.4, 0.9),
    "marks_per_word": (0.02, 0.1, 0.3, 0.9),
    "digit_share": (0.01, 0.05, 0.2),
    "word_length": (2.5, 4, 6, 8, 11),
    "repeats_per_word": (0.01, 0.1, 0.4),
    "seen_before": (0.5,),
}
WIDTH = max(len(edges) for edges in FEATURES.values()) + 1


def _table(characters: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters)] = True
    return table


IS_SYMBOL = _table(SYMBOLS)
IS_MARK = _table(b"!?=@^~_{}[]\\/+\"")
IS_DIGIT = _table(b"0123456789")
IS_UPPER = _table(bytes(range(65, 91)))
IS_LETTER = _table(bytes(range(65, 91)) + bytes(range(97, 123)))


@dataclass
class LineModel:
    """Log weights in favour of "content": per feature bin, and of staying or switching."""

    weights: np.ndarray      # (features, bins)
    bias: float
    steps: np.ndarray        # (2, 2) from label to label; 1 is content

    def line_scores(self, bins: np.ndarray) -> np.ndarray:
        return self.bias + self.weights[np.arange(bins.shape[1]), bins].sum(axis=1)


def repeated_words(codes: np.ndarray, bounds: np.ndarray, size: int = WINDOW) -> np.ndarray:
    """Per document, the words inside ``size``-word windows that it holds twice or more.

    ``size`` is a power of two. Windows are told apart by doubling: two halves that
    occur in several places get numbers, and a pair of numbers names the whole.
    Places whose half occurs once are left out early.
    """
    n = len(codes)
    doc = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    name = codes.astype(np.int64)
    start = np.arange(n)
    left = bounds[1:][doc] - start if n else start  # words from here to the end of the document
    half = 1
    while half < size and len(start):
        start = start[left[start] >= 2 * half]
        start = start[(name[start] >= 0) & (name[start + half] >= 0)]
        base = int(name.max(initial=0)) + 1
        key = name[start] * base + name[start + half]
        if half == 1:
            key += doc[start] * base * base
        _, number, times = np.unique(key, return_inverse=True, return_counts=True)
        name = np.full(n, -1, np.int64)
        again = times[number] > 1
        start = start[again]
        name[start] = number[again]
        half *= 2
    cover = np.zeros(n + 1, np.int64)
    cover[start] += 1
    np.subtract.at(cover, start + size, 1)
    return row_sums((np.cumsum(cover[:-1]) > 0).astype(np.int64), bounds)


def measure(data: np.ndarray, offsets: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray,
                                                            np.ndarray, np.ndarray]:
    """Counts per document; and of lines that hold a word: document, feature bins, characters."""
    inside = ~SPACE[data]
    starts, ends = spans(inside, offsets)
    codes, _ = codes_of(strings(data, inside, ends - starts))
    bounds = np.searchsorted(starts, offsets)
    character = (data & 0xC0) != 0x80

    line_inside = data != 10
    line_start, line_end = spans(line_inside, offsets)
    words_at = np.searchsorted(starts, line_start), np.searchsorted(starts, line_end)
    line_code, _ = codes_of(strings(data, line_inside, line_end - line_start))
    full = words_at[1] > words_at[0]
    line_start, line_end, line_code = line_start[full], line_end[full], line_code[full]
    first, last = words_at[0][full], words_at[1][full]
    line_doc = np.searchsorted(offsets, line_start, side="right") - 1
    _, earliest = np.unique(line_doc * (int(line_code.max(initial=0)) + 1) + line_code,
                            return_index=True)
    seen = np.ones(len(line_start), np.int64)
    seen[earliest] = 0

    def per_line(mask: np.ndarray) -> np.ndarray:
        total = np.zeros(len(mask) + 1, np.int64)
        np.cumsum(mask, out=total[1:])
        return total[line_end] - total[line_start]

    follows = np.zeros(len(codes) + 1, np.int64)
    np.cumsum(codes[1:] == codes[:-1], out=follows[2:])
    words = last - first
    letters = np.maximum(per_line(IS_LETTER[data]), 1)
    characters = per_line(character & inside)
    values = {
        "words": words,
        "upper_share": per_line(IS_UPPER[data]) / letters,
        "symbols_per_word": per_line(IS_SYMBOL[data]) / np.maximum(words, 1),
        "marks_per_word": per_line(IS_MARK[data]) / np.maximum(words, 1),
        "digit_share": per_line(IS_DIGIT[data]) / np.maximum(characters, 1),
        "word_length": characters / np.maximum(words, 1),
        "repeats_per_word": (follows[last] - follows[np.minimum(first + 1, last)])
        / np.maximum(words, 1),
        "seen_before": seen,
    }
    bins = np.stack([np.searchsorted(FEATURES[k], v, side="left") for k, v in values.items()],
                    axis=1).reshape(-1, len(FEATURES))
    lines_at = np.searchsorted(line_start, offsets)
    counts = {
        "n_words": np.diff(bounds),
        "word_chars": row_sums((character & inside).astype(np.int64), offsets),
        "n_symbols": row_sums(IS_SYMBOL[data].astype(np.int64), offsets),
        "n_dup_lines": row_sums(seen, lines_at),
        "n_repeat_words": repeated_words(codes, bounds),
    }
    return counts, lines_at, bins, characters


def viterbi(scores: np.ndarray, lines_at: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """The best labels (1 content, 0 boilerplate) of every document's lines.

    All documents advance one line at a time, longest first, so that those still
    running stay together. Ties go to content.
    """
    count = np.diff(lines_at)
    order = np.argsort(-count, kind="stable")
    begin, count = lines_at[:-1][order], count[order]
    back = np.zeros((len(scores), 2), np.int8)
    best = np.zeros((len(order), 2))
    running = np.searchsorted(-count, -np.arange(int(count.max(initial=0))), side="left")
    for t, n in enumerate(running):
        at = begin[:n] + t
        if t:
            paths = best[:n, :, None] + steps[None]
            back[at] = from_content = paths[:, 1] >= paths[:, 0]
            best[:n] = np.where(from_content, paths[:, 1], paths[:, 0])
        best[:n, 1] += scores[at]
    labels = np.zeros(len(scores), np.int8)
    now = (best[:, 1] >= best[:, 0]).astype(np.int8)
    for t in range(len(running) - 1, -1, -1):
        n = running[t]
        at = begin[:n] + t
        labels[at] = now[:n]
        now[:n] = back[at, now[:n]]
    return labels


def fit(bins: np.ndarray, lines_at: np.ndarray, good: np.ndarray, rounds: int = 150,
        rate: float = 0.1, penalty: float = 1e-3) -> LineModel:
    """Maximum-likelihood weights from documents whose lines all carry the document's label."""
    count = np.diff(lines_at)
    keep = count > 0
    begin, count, label = lines_at[:-1][keep], count[keep], good[keep].astype(np.int64)
    order = np.argsort(-count, kind="stable")
    begin, count, label = begin[order], count[order], label[order]
    running = np.searchsorted(-count, -np.arange(int(count.max(initial=0))), side="left")
    truth = np.zeros(len(bins))
    for t, n in enumerate(running):
        truth[begin[:n] + t] = label[:n]
    balance = np.ones(len(count))
    for value in (0, 1):  # both kinds of documents weigh the same, and so do long and short ones
        balance[label == value] = 0.5 / max(int((label == value).sum()), 1)
    balance /= count
    features = np.arange(bins.shape[1])
    parameters = np.zeros(bins.shape[1] * WIDTH + 5)
    first, second = np.zeros_like(parameters), np.zeros_like(parameters)
    for turn in range(1, rounds + 1):
        weights = parameters[:-5].reshape(-1, WIDTH)
        steps = parameters[-4:].reshape(2, 2)
        scores = parameters[-5] + weights[features, bins].sum(axis=1)
        forward = np.zeros((len(bins), 2))
        for t, n in enumerate(running):
            at = begin[:n] + t
            if t:
                forward[at] = np.logaddexp(forward[at - 1, :1] + steps[0],
                                           forward[at - 1, 1:] + steps[1])
            forward[at, 1] += scores[at]
        backward = np.zeros((len(bins), 2))
        slope, step_slope = np.zeros(len(bins)), np.zeros((2, 2))
        total = np.logaddexp(*forward[begin + count - 1].T)
        for t in range(len(running) - 1, -1, -1):
            n = running[t]
            at = begin[:n] + t
            more = int(running[t + 1]) if t + 1 < len(running) else 0
            if more:
                now, after = at[:more], at[:more] + 1
                ahead = backward[after] + np.stack([np.zeros(more), scores[after]], axis=1)
                backward[now] = np.logaddexp(steps[None, :, 0] + ahead[:, :1],
                                             steps[None, :, 1] + ahead[:, 1:])
                pair = np.exp(forward[now][:, :, None] + steps[None] + ahead[:, None, :]
                              - total[:more, None, None])
                pair[np.arange(more), label[:more], label[:more]] -= 1
                step_slope -= (pair * balance[:more, None, None]).sum(axis=0)
            content = np.exp(forward[at, 1] + backward[at, 1] - total[:n])
            slope[at] = (truth[at] - content) * balance[:n]
        gradient = np.concatenate([
            np.bincount((features * WIDTH + bins).ravel(), np.repeat(slope, bins.shape[1]),
                        minlength=len(parameters) - 5),
            [slope.sum()], step_slope.ravel()]) - penalty * parameters
        first = 0.9 * first + 0.1 * gradient
        second = 0.99 * second + 0.01 * gradient ** 2
        parameters = parameters + rate * (first / (1 - 0.9 ** turn)) / (
            np.sqrt(second / (1 - 0.99 ** turn)) + 1e-8)
    return LineModel(parameters[:-5].reshape(-1, WIDTH), float(parameters[-5]),
                     parameters[-4:].reshape(2, 2))


def train_line_model(documents: DataFrame, labels: DataFrame,
                     max_documents: int = 2000) -> LineModel | None:
    """Fit the line model to documents with a ``quality`` label of 1 (good) or 0 (bad).

    At most ``max_documents`` of either label are used, chosen by a hash of the id. Of
    several texts under one id, that with the smallest hash is used.
    Without documents of both labels there is no model.
    """
    usable = labels.select("doc_id", "quality").where("doc_id is not null and quality in (0, 1)")
    chosen = [usable.where(F.col("quality") == value).orderBy(F.xxhash64("doc_id"), "doc_id")
              .limit(max_documents) for value in (0, 1)]
    sample = documents.select("doc_id", "text").join(
        F.broadcast(chosen[0].unionAll(chosen[1]).distinct()), "doc_id").groupBy("doc_id", "quality").agg(
        F.min_by("text", F.xxhash64("text")).alias("text"))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch.column("text")):
                _, lines_at, bins, _ = measure(data, offsets)
                bins = bins.astype(np.uint8)
                yield pa.RecordBatch.from_arrays([
                    batch.column("quality")[rows].cast(pa.int64()),
                    pa.array([bins[a:b].tobytes() for a, b in zip(lines_at, lines_at[1:])],
                             pa.binary())], names=["quality", "bins"])

    rows = sample.mapInArrow(features, "quality long, bins binary").collect()
    rows.sort(key=lambda r: (r.quality, r.bins))
    good = np.array([r.quality for r in rows], np.int64)
    if len(set(good.tolist())) < 2:
        return None
    bins = np.frombuffer(b"".join(r.bins for r in rows), np.uint8).reshape(-1, len(FEATURES))
    lines_at = np.cumsum([0] + [len(r.bins) // len(FEATURES) for r in rows])
    return fit(bins.astype(np.int64), lines_at, good)


VERDICTS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, "
            "n_repeat_words long, base_failed boolean, content_share double, kept boolean")


def judge_documents(documents: DataFrame, model: LineModel | None, columns: list[str],
                    min_content: float = 0.5) -> DataFrame:
    """Add the counts and the verdict of every document to ``columns`` of it.

    A document fails at once with fewer than 20 words, or with over 30 % of its words
    in 8-word runs that it repeats. The others stay if at least ``min_content`` of
    their text lies in lines labelled as content. Null and empty texts fail; without a
    model only the first two rules apply.
    """
    columns = list(dict.fromkeys(columns))
    schema = StructType([documents.schema[c] for c in columns] + StructType.fromDDL(VERDICTS).fields)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch.column("_text")):
                counts, lines_at, bins, characters = measure(data, offsets)
                words = counts["n_words"]
                failed = (words < MIN_WORDS) | (
                    100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * words)
                labels = np.ones(len(bins), np.int8) if model is None else viterbi(
                    model.line_scores(bins), lines_at, model.steps)
                share = row_sums(characters * labels, lines_at) / np.maximum(
                    row_sums(characters, lines_at), 1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(c)[rows] for c in columns]
                    + [pa.array(v) for v in counts.values()]
                    + [pa.array(failed), pa.array(share), pa.array(~failed & (share >= min_content))],
                    names=columns + [*counts, "base_failed", "content_share", "kept"])

    return documents.select(*columns, F.col("text").alias("_text")).mapInArrow(judge, schema)


def keep_good_documents(documents: DataFrame, model: LineModel | None) -> DataFrame:
    """The documents that pass, with their own columns."""
    row = F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("_row")
    judged = judge_documents(documents.select(row, "text"), model, ["_row"])
    return judged.where("kept").select("_row.*")
