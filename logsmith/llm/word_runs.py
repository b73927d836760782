"""Find stretches in which a text keeps repeating the same words, and collapse them.

Words are read in blocks of 8, 16, 32 words and so on. Once a block is complete, a
catcher waits for it to come again less than two block lengths later. For every further
word it compares the latest words with its block, by hashes that each size builds from
those of the size below. A repeated block marks a square, a passage followed by its
copy. Words on both sides extend the square to a run, and squares of one run merge.

A run of period q has at least 3 * q words, so it holds a whole block of every size up
to q. Blocks of up to q words therefore miss none. All catchers of a size move on
together over the words of many texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logsmith.llm.textbuf import SPACE, codes_of, spans, strings, text_slices

LEAST_WORDS = 24
LEAST_PERIODS = 3
BLOCK = 8  # a run of 24 words or more holds a whole block of 8 that comes again within it

RUNS = "runs array<struct<start: long, length: long, period: long>>, n_words long, collapsed string"
MIX = np.uint64(0x9E3779B97F4A7C15)  # odd, about 2**64 divided by the golden ratio


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of word sequences made of a left and a right half."""
    mixed = (left ^ (left >> np.uint64(31))) * MIX + right
    return (mixed ^ (mixed >> np.uint64(29))) * MIX


def _equal_ahead(left: np.ndarray, right: np.ndarray) -> int:
    """How many elements two sequences share from their beginning."""
    most, at, size = min(len(left), len(right)), 0, 32
    while at < most:
        differ = left[at:min(at + size, most)] != right[at:min(at + size, most)]
        if differ.any():
            return at + int(differ.argmax())
        at, size = at + size, size * 2
    return most


def _has_shorter_period(square: np.ndarray, period: int) -> bool:
    """Whether a sequence of two periods repeats after a part of the period already."""
    rest, factor = period, 2
    while rest > 1:
        if factor * factor > rest:
            factor = rest
        if rest % factor:
            factor += 1
            continue
        part = period // factor
        if (square[part:] == square[:-part]).all():
            return True
        while rest % factor == 0:
            rest //= factor
    return False


def _caught(hashes: np.ndarray, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Blocks that come again, with the distance: first the near ones, then one size away."""
    rows = np.zeros((-(-len(hashes) // size), size), np.uint64)
    rows.ravel()[:len(hashes)] = hashes
    whole = np.arange(rows.size).reshape(rows.shape) < len(hashes)
    if size == BLOCK:
        for period in range(1, BLOCK):
            found = np.flatnonzero((rows[:, period] == rows[:, 0]) & whole[:, period])
            yield found * size, np.full(len(found), period)
    block, ahead = np.nonzero((rows[1:] == rows[:-1, :1]) & whole[1:])
    order = np.argsort(ahead, kind="stable")
    yield block[order] * size, ahead[order] + size


def find_runs(words: np.ndarray, longest: int) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of all runs of at least 24 words and 3 periods.

    Words are numbers. Texts are separated by numbers that occur once; the longest text
    has ``longest`` words.
    """
    runs: set[tuple[int, int, int]] = set()
    covered = np.zeros(len(words), np.int64)  # how far the run over a word goes
    period_of = np.ones(len(words), np.int64)
    hashes = _joined(words.astype(np.uint64), np.uint64(1))
    width = 1
    while max(LEAST_PERIODS * width, LEAST_WORDS) <= longest:
        if width >= BLOCK:
            for blocks, periods in _caught(hashes, width):
                new = (covered[blocks] < blocks + periods + width) | (periods % period_of[blocks] != 0)
                for at, period in zip(blocks[new].tolist(), periods[new].tolist()):
                    if covered[at] >= at + period + width and period % period_of[at] == 0:
                        continue
                    ahead = _equal_ahead(words[at:], words[at + period:])
                    back = _equal_ahead(words[:at][::-1], words[:at + period][::-1])
                    start, length = at - back, back + ahead + period
                    if length < max(LEAST_WORDS, LEAST_PERIODS * period) or _has_shorter_period(
                            words[start:start + 2 * period], period):
                        continue
                    runs.add((start, length, period))
                    inside = slice(start, start + length)
                    further = covered[inside] < start + length
                    covered[inside][further] = start + length
                    period_of[inside][further] = period
        hashes = _joined(hashes[:-width], hashes[width:])
        width *= 2
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapse_texts(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, np.ndarray, pa.Array]:
    """Each text's runs, its number of words, and its words without the repeats."""
    inside = ~SPACE[data]
    starts, ends = spans(inside, offsets)
    lengths, bounds = ends - starts, np.searchsorted(starts, offsets)
    n_words = np.diff(bounds)
    codes, _ = codes_of(strings(data, inside, lengths))
    # Texts follow one another, each closed by a number of its own.
    place = np.arange(len(starts)) + np.repeat(np.arange(len(n_words)), n_words)
    words = np.empty(len(starts) + len(n_words), np.int64)
    words[place] = codes
    words[bounds[1:] + np.arange(len(n_words))] = -1 - np.arange(len(n_words))
    runs = np.array(find_runs(words, int(n_words.max(initial=0))), np.int64).reshape(-1, 3)

    kept = np.ones(len(words), bool)
    for start, length, period in runs.tolist():
        kept[start + period:start + length] = False
    kept = kept[place]
    begins = bounds[:-1] + np.arange(len(n_words))  # where each text begins in ``words``
    text = np.searchsorted(begins, runs[:, 0], side="right") - 1
    listed = pa.StructArray.from_arrays(
        [pa.array(runs[:, 0] - begins[text]), pa.array(runs[:, 1]), pa.array(runs[:, 2])],
        names=["start", "length", "period"])
    per_text = pa.ListArray.from_arrays(
        pa.array(np.searchsorted(text, np.arange(len(n_words) + 1)), pa.int32()), listed)

    # Kept words one after another, each but a text's first behind a space.
    of_text = np.repeat(np.arange(len(n_words)), n_words)[kept]
    spaced = np.ones(len(of_text), np.int64)
    spaced[:1] = 0
    spaced[1:] = of_text[1:] == of_text[:-1]
    size = lengths[kept]
    to = np.cumsum(size + spaced)
    out = np.full(int(to[-1]) if len(to) else 0, 32, np.uint8)
    source, target = np.repeat(starts[kept] - (np.cumsum(size) - size), size), np.repeat(
        to - np.cumsum(size), size)
    step = np.arange(int(size.sum()))
    out[target + step] = data[source + step]
    cuts = np.concatenate([[0], to])[np.searchsorted(of_text, np.arange(len(n_words) + 1))]
    collapsed = pa.Array.from_buffers(pa.large_string(), len(n_words),
                                      [None, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(out)])
    return per_text, n_words, collapsed


def collapse_runs(documents: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of every document, its ``runs``, ``n_words`` and ``collapsed`` text.

    A run is a stretch of at least 24 words and three periods in which words one period
    apart are equal; it ends where the next word breaks that, and its period is the
    smallest. Words count from 0. ``runs`` are in order of start, then period. The
    collapsed text keeps the first period of each run and joins words by one space. A null
    text counts as empty: no runs and an empty collapsed text. Equal rows give equal rows,
    and other columns of the table play no part. A very long text is handled on its own.
    """
    columns = list(dict.fromkeys(columns))
    schema = StructType([documents.schema[c] for c in columns] + StructType.fromDDL(RUNS).fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch.column(len(columns))):
                runs, n_words, collapsed = collapse_texts(data, offsets)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(i)[rows] for i in range(len(columns))]
                    + [runs, pa.array(n_words), collapsed.cast(pa.string())], names=schema.names)

    return documents.select(*columns, F.col("text").alias("_text")).mapInArrow(run, schema)
