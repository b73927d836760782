"""Score texts by how well a model of the corpus predicts them.

The model predicts a text bit by bit. Five predictors each know how often a bit was 1
after the same context: the last one to four bytes, or the current word so far. Their
counts cover all training documents and none is dropped. Counts after one or two bytes
are summed over the corpus and sent to every task, as the alphabet bounds their number.
For longer contexts each run of text asks for those it holds, and these requests meet the
counts in a shuffle by context. A gate (the bit's place in its byte and which contexts are
known) picks weights that mix the predictions on the logistic scale. A table then corrects
the mix where it was too sure or not sure enough.

Weights and table start as the mean of what runs of tuning documents, one training document
in eight, teach. From there each run of text refines them as it goes: a block of documents
is scored, then learned from, before the next block is scored. Every byte of the block
counts. So a document's score depends a little on the documents before it in its run, and
never on itself or those after it.

A text is its words in lower case, each followed by a space, and an end mark. Its
score is the base-10 logarithm of its probability. Many positions share their
contexts, so each distinct one is worked out once per block of documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsmith.llm.textbuf import LOWER, SPACE, spans, text_slices
from logsmith.session import checkpoint_root

MODEL_BYTES = 6 << 20                     # text whose contexts are worked out at a time
END = 10                                  # ends a text; words are closed by a space
BUCKET_BITS = 6                           # contexts are dealt into at least so many buckets (as a power of 2)
BUCKET_BYTES = 16 << 20                   # text per bucket, from which there are more of them
PREDICTORS = 5                            # contexts of 1 to 4 bytes and of the word so far
SHORT = 2                                 # the first of them, whose counts every task gets
UNKNOWN = -128                            # stands for the prediction after a context never seen
GATES = 64
STEP = 0.2                                # predictions are stored as whole multiples of it
REFINE_BINS = 49
TUNING_PART = 8                           # one training document in 8 tunes the mixing weights
TUNING_ROUNDS = 2
STEP_POSITIONS = 1 << 14                  # distinct positions worked out at a time
BLOCK_BYTES = 1 << 20                     # text scored before the weights learn from it

U = np.uint64
_random = np.random.default_rng(1)
BYTE_VALUES = _random.integers(1, 2**63, 256, dtype=np.int64).astype(U) * U(2) + U(1)
BASE, MIX_A, MIX_B, MIX_C = (U(int(x) * 2 + 1) for x in _random.integers(2**61, 2**62, 4))


def _mix(x: np.ndarray) -> np.ndarray:
    x = x * MIX_A
    x ^= x >> U(32)
    x *= MIX_B
    x ^= x >> U(29)
    return x


def _prefix_hashes(text: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """For each byte a hash of its word's bytes before it; words tile the text."""
    powers = np.full(int(lengths.max(initial=1)), BASE)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    place = np.arange(len(text), dtype=np.int32 if len(text) < 2**31 else np.int64)
    place -= np.repeat(starts.astype(place.dtype), lengths)
    values = powers[place]
    del place
    values *= BYTE_VALUES[text]
    sums = np.cumsum(values, dtype=U)
    sums -= values
    sums -= np.repeat(sums[starts], lengths)
    return sums


def normal_text(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Words in lower case, each closed by a space, and an end mark after each document."""
    inside = ~SPACE[data]
    starts, ends = spans(inside, offsets)
    words = np.searchsorted(starts, offsets)
    lengths = np.insert(ends - starts, words[1:], 0) + 1  # each document's end is an empty word
    begin = np.cumsum(lengths) - lengths
    text = np.full(int(lengths.sum()), 32, np.uint8)
    closing = words[1:] + np.arange(len(words) - 1)
    text[begin[closing]] = END
    is_word = np.ones(len(lengths), bool)
    is_word[closing] = False
    size = ends - starts
    place = np.repeat(begin[is_word] - (np.cumsum(size) - size), size)
    place += np.arange(len(place))
    text[place] = LOWER[data[inside]]
    return text


def _bounds(text: np.ndarray) -> np.ndarray:
    """Where each document begins, and the end of the last."""
    return np.concatenate([[0], np.flatnonzero(text == END) + 1])


def _history(text: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The four bytes before each one, the nearest lowest; 0 before a document."""
    history = np.zeros(len(text), np.uint32)
    history[1:] = text[:-1]
    history[1:] |= history[:-1] << np.uint32(8)
    history[2:] |= history[:-2] << np.uint32(16)
    for i in range(4):
        first = bounds[:-1] + i
        history[first[first < bounds[1:]]] &= np.uint32((1 << 8 * i) - 1)
    return history


@dataclass
class Positions:
    """All bytes to predict in a run of documents, with what comes before them."""

    text: np.ndarray      # the bytes
    history: np.ndarray   # the four bytes before
    prefix: np.ndarray    # hash of the current word so far
    bounds: np.ndarray    # where each document begins


def lay_out(text: np.ndarray) -> Positions:
    ends = np.flatnonzero(_closes_word(text)) + 1
    lengths = np.diff(ends, prepend=0)
    bounds = _bounds(text)
    return Positions(text, _history(text, bounds), _prefix_hashes(text, ends - lengths, lengths), bounds)


def _groups(name: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places sorted by name so that equal keys are neighbours; where groups begin.

    The place takes the lower bits of the name. Whole keys decide about equality; should
    two meet in the upper part of the name, a group comes in pieces.
    """
    low = U((1 << max(len(key), 1).bit_length()) - 1)
    order = name & ~low
    order += np.arange(len(key), dtype=np.uint32 if len(key) < 2**32 else U)
    order.sort()
    order &= low
    order = order.view(np.int64)
    key = key[order]
    return order, np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))


def distinct(positions: Positions) -> tuple[np.ndarray, np.ndarray]:
    """Positions sorted so that equal contexts and bytes are neighbours; where groups begin."""
    key = positions.history * MIX_C
    key += positions.prefix
    key += BYTE_VALUES[positions.text]
    key = _mix(key)
    return _groups(key, key)


def long_contexts(history: np.ndarray, prefix: np.ndarray) -> list[np.ndarray]:
    """A 64-bit hash of the context of each predictor after the short ones."""
    recent = [_mix((history & np.uint32((1 << 8 * n) - 1)).astype(U) + U(n << 40))
              for n in range(SHORT + 1, PREDICTORS)]
    return recent + [_mix(prefix + U(PREDICTORS << 40))]


# Predictions after each context ------------------------------------------------------------

RUN = ("tuning boolean, counted binary, doc_ids array<long>, data binary, n_bytes long, "
       "short array<struct<key: int, times: long>>")


def _short_counts(text: np.ndarray, counted: np.ndarray) -> pa.Array:
    """How often training documents have each byte (lowest in the key) after each two bytes."""
    bounds = _bounds(text)
    key = (_history(text, bounds) << np.uint32(8) | text) & np.uint32(0xFFFFFF)
    key, times = np.unique(key[np.repeat(counted, np.diff(bounds))], return_counts=True)
    pairs = pa.StructArray.from_arrays([pa.array(key.astype(np.int32)), pa.array(times)], ["key", "times"])
    return pa.ListArray.from_arrays(pa.array([0, len(pairs)], pa.int32()), pairs)


def text_runs(documents: DataFrame) -> DataFrame:
    """Documents in runs of up to 6 MB; tuning documents have runs of their own.

    ``counted`` tells for each document whether it is a training document, and ``short``
    has the counts for short contexts.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        press = zstandard.ZstdCompressor(level=3)
        for batch in batches:
            held, tuning = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("held_out", "tuning"))
            for tunes in (True, False):
                chosen = (~held & tuning) == tunes
                part, counted = batch.filter(pa.array(chosen)), ~held[chosen]
                for rows, data, offsets in text_slices(part.column("text"), MODEL_BYTES):
                    ids, text = part.column("doc_id")[rows], normal_text(data, offsets)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([tunes]), pa.array([counted[rows].tobytes()]),
                         pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
                         pa.array([press.compress(text)]), pa.array([len(data)]),
                         _short_counts(text, counted[rows])],
                        names=["tuning", "counted", "doc_ids", "data", "n_bytes", "short"])

    return (documents.select("doc_id", "text", "held_out", "tuning").mapInArrow(run, RUN)
            .withColumn("run", F.monotonically_increasing_id()).checkpoint())


@dataclass
class ShortContexts:
    """Predictions after each context of one length, for each bit and the bits before it."""

    rows: np.ndarray      # each context's row in ``guesses``; the last one is for unknown contexts
    guesses: np.ndarray   # (rows, 256): at 1, then 2 and 3, then 4 to 7 and so on

    @classmethod
    def of(cls, key: np.ndarray, count: np.ndarray, length: int) -> ShortContexts:
        """From counts of keys, which are a context of ``length`` bytes followed by a byte."""
        known, row = np.unique(key >> 8, return_inverse=True)
        counts = np.bincount(row * 256 + (key & 255), count, len(known) * 256)
        guesses = np.full((len(known) + 1, 256), UNKNOWN, np.int8)
        for bit in range(8):
            zeros, ones = np.moveaxis(counts.reshape(len(known), 1 << bit, 2, 128 >> bit).sum(axis=3), 2, 0)
            guesses[:-1, 1 << bit:2 << bit] = _guess(ones, zeros)
        rows = np.full(1 << 8 * length, len(known), np.int32)
        rows[known] = np.arange(len(known))
        return cls(rows, guesses)

    def paths(self, context: np.ndarray, text: np.ndarray) -> np.ndarray:
        """Predictions of the 8 bits of each byte after its context."""
        row, byte = self.rows[context].astype(np.int64) * 256, text.astype(np.int64) + 256
        return np.stack([self.guesses.ravel()[row + (byte >> (8 - bit))] for bit in range(8)], axis=1)


def short_contexts(runs: DataFrame) -> tuple[list[ShortContexts], list[ShortContexts]]:
    """Contexts of one and two bytes, counted in all training documents and without tuning ones.

    There are at most 2**24 counts, however large the corpus is.
    """
    rows = (runs.select("tuning", F.inline("short")).groupBy("key")
            .agg(F.sum("times").alias("full"),
                 F.sum(F.when(F.col("tuning"), 0).otherwise(F.col("times"))).alias("unseen")).toPandas())
    key = rows["key"].to_numpy(np.int64)
    return tuple([ShortContexts.of(key & ((1 << 8 * n + 8) - 1), rows[c].to_numpy(np.int64), n)
                  for n in range(1, SHORT + 1)] for c in ("full", "unseen"))


@dataclass
class Request:
    """What a run of text needs to know: each distinct byte after each long context."""

    bounds: np.ndarray    # where each document begins
    text: np.ndarray      # the byte of each distinct position
    history: np.ndarray   # and the bytes before it
    order: np.ndarray     # positions, equal ones side by side
    first: np.ndarray     # where each distinct position begins in ``order``
    keys: np.ndarray      # contexts with predictor and byte in the low bits, ascending
    where: np.ndarray     # (long contexts, distinct positions): the place in ``keys``

    @property
    def times(self) -> np.ndarray:
        return np.diff(self.first, append=len(self.order))

    def counts(self, counted: bytes) -> np.ndarray:
        """How often the run's training documents have each key."""
        trained = np.repeat(np.frombuffer(counted, bool), np.diff(self.bounds))[self.order]
        times = np.add.reduceat(trained, self.first, dtype=np.int64)
        return np.bincount(self.where.ravel(), np.tile(times, len(self.where)), len(self.keys))


def _pack(numbers: np.ndarray) -> bytes:
    """Compressed numbers, all first bytes before all second ones."""
    planes = numbers.view(np.uint8).reshape(len(numbers), numbers.itemsize).T
    return zstandard.compress(planes.tobytes(), 1)


def _unpack(data: pa.BinaryScalar, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data.as_buffer()), np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def request(data: bytes) -> Request:
    at = lay_out(np.frombuffer(zstandard.decompress(data), np.uint8))
    order, first = distinct(at)
    one = order[first]
    text, history, prefix, bounds = at.text[one], at.history[one], at.prefix[one], at.bounds
    del at
    order = order.astype(np.int32 if len(order) < 2**31 else np.int64)
    key = np.concatenate([(context & ~U(0x7FF)) | U(i << 8) | text
                          for i, context in enumerate(long_contexts(history, prefix), SHORT)])
    # In order of context, then byte: neighbours are alike, so keys and answers compress well.
    low = U(len(key).bit_length())
    name = key >> (low + U(8)) << U(8)
    name |= key & U(255)
    name <<= low
    place, begin = _groups(name, key)
    where = np.empty(len(key), np.int32)
    where[place] = np.repeat(np.arange(len(begin), dtype=np.int32), np.diff(begin, append=len(key)))
    return Request(bounds, text, history, order, first, key[place[begin]], where.reshape(PREDICTORS - SHORT, -1))


def _closes_word(text: np.ndarray) -> np.ndarray:
    return (text == 32) | (text == END)


def _word_ends(keys: np.ndarray) -> np.ndarray:
    """Which keys are a whole word with its closing byte, so that their count is the word's."""
    return ((keys >> U(8)) & U(7) == PREDICTORS - 1) & _closes_word(keys & U(255))


def _guess(ones: np.ndarray, zeros: np.ndarray) -> np.ndarray:
    guess = np.clip(np.rint(np.log((ones + 0.4) / (zeros + 0.4)) / STEP), -127, 127)
    return np.where(ones + zeros > 0, guess, UNKNOWN).astype(np.int8)


def predict(key: np.ndarray, count: np.ndarray) -> np.ndarray:
    """For each of a byte's 8 bits the prediction after its context and the bits before.

    Keys are sorted and distinct; counts tell how often each was seen in training.
    """
    out = np.empty((8, len(key)), np.int8)
    for bit in range(8):
        node = key >> U(8 - bit)
        first = np.flatnonzero(np.concatenate([[True], node[1:] != node[:-1]]))
        total = np.add.reduceat(count, first)
        ones = np.add.reduceat(count * ((key >> U(7 - bit)) & U(1)).astype(np.int64), first)
        out[bit] = np.repeat(_guess(ones, total - ones), np.diff(first, append=len(key)))
    return out


def _signs(keys: np.ndarray) -> np.ndarray:
    """For each bit of the keys' bytes 1 or -1."""
    bits = np.unpackbits((keys & U(255)).astype(np.uint8)[None], axis=0)
    return bits.astype(np.int8) * np.int8(2) - np.int8(1)


def _pack_guesses(guesses: np.ndarray, keys: np.ndarray) -> bytes:
    """Compressed predictions of the bytes' own bits, as changes from bit to bit.

    A context that one byte follows predicts all its bits alike, so most changes are 0.
    """
    own = guesses * _signs(keys)  # -128 stays as it is
    own[1:] -= own[:-1].copy()
    return zstandard.compress(own.tobytes(), 3)


def _unpack_guesses(packed: list[bytes], keys: np.ndarray) -> np.ndarray:
    changes = [np.frombuffer(zstandard.decompress(p), np.int8).reshape(8, -1) for p in packed]
    return np.cumsum(np.concatenate(changes, axis=1), axis=0, dtype=np.int8) * _signs(keys)


def predictions(runs: DataFrame, bucket_bits: int) -> DataFrame:
    """Answers to each run's request: ``run``, ``bucket``, ``full``, ``unseen``, ``words``.

    ``full`` counts all training documents. Tuning runs also get ``unseen``, which leaves
    the tuning documents out. ``words`` has the counts of the run's words. The first answer
    of a bucket adds its ``total`` of words and how many are ``different``.
    """
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                run, tuning, data, counted = (c[row].as_py() for c in batch.columns)
                asked = request(data)
                # The context alone chooses the bucket, so all that followed it comes together there.
                cuts = np.searchsorted(asked.keys >> U(64 - bucket_bits),
                                       np.arange((1 << bucket_bits) + 1, dtype=U))
                filled = np.flatnonzero(np.diff(cuts))
                counts = asked.counts(counted).astype(np.uint32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(filled), pa.array(np.full(len(filled), run)),
                     pa.array(np.full(len(filled), tuning)),
                     pa.array([_pack(np.diff(asked.keys[cuts[b]:cuts[b + 1]], prepend=U(0))) for b in filled],
                              pa.binary()),
                     pa.array([_pack(counts[cuts[b]:cuts[b + 1]]) for b in filled], pa.binary())], names=["bucket", "run", "tuning", "keys", "counts"])

    def answer(table: pa.Table) -> pa.Table:
        keys = [np.cumsum(_unpack(k, U), dtype=U) for k in table.column("keys")]
        cuts = np.cumsum([0] + [len(k) for k in keys])
        tuning = table.column("tuning").to_pylist()
        key = np.concatenate(keys)
        count = np.concatenate([_unpack(c, np.uint32) for c in table.column("counts")]).astype(np.int64)
        order = np.argsort(key)
        key, count = key[order], count[order]
        first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
        place = np.empty(len(key), np.int64)
        place[order] = np.repeat(np.arange(len(first)), np.diff(first, append=len(key)))
        key = key[first]
        seen = np.add.reduceat(count, first)
        full, ends = predict(key, seen), _word_ends(key)
        count *= ~np.repeat(tuning, np.diff(cuts))[order]
        unseen = predict(key, np.add.reduceat(count, first)) if any(tuning) else full
        parts = [place[a:b] for a, b in zip(cuts, cuts[1:])]
        once = np.arange(len(parts)) == 0
        return pa.table({
            "run": table.column("run"), "bucket": table.column("bucket"),
            "full": pa.array([_pack_guesses(full[:, p], key[p]) for p in parts], pa.binary()),
            "unseen": pa.array([_pack_guesses(unseen[:, p], key[p]) if t else None
                                for p, t in zip(parts, tuning)], pa.binary()),
            "words": pa.array([_pack(seen[p[ends[p]]]) for p in parts], pa.binary()),
            "total": once * seen[ends].sum(), "different": once * np.count_nonzero(seen[ends])})

    return (runs.select("run", "tuning", "data", "counted")
            .mapInArrow(ask, "bucket long, run long, tuning boolean, keys binary, counts binary")
            .groupBy("bucket").applyInArrow(answer, "run long, bucket long, full binary, unseen binary, words binary, "
                                             "total long, different long")
            .checkpoint())


def answered(runs: pa.Table, answers: pa.Table, short: list[ShortContexts]) -> tuple[Request, np.ndarray]:
    """A run's request, and the predictions (predictor, distinct position, bit)."""
    asked = request(runs.column("data")[0].as_py())
    found = _unpack_guesses(answers.sort_by("bucket").column("answer").to_pylist(), asked.keys)
    paths = np.empty((PREDICTORS, len(asked.text), 8), np.int8)
    paths[SHORT:] = np.ascontiguousarray(found.T).view(np.int64).ravel()[asked.where].view(np.int8).reshape(
        PREDICTORS - SHORT, -1, 8)
    for i, table in enumerate(short):
        paths[i] = table.paths(asked.history & np.uint32((1 << 8 * i + 8) - 1), asked.text)
    return asked, paths


# Mixing -----------------------------------------------------------------------------------

def _chance(logit: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-logit))


CENTRE = _chance(np.linspace(-12, 12, REFINE_BINS))


@dataclass
class Mixer:
    """Weights per gate, and per gate and predicted chance how many bits were 1."""

    weights: np.ndarray    # (GATES, PREDICTORS + 1), the last for a constant
    firmness: np.ndarray   # (GATES, PREDICTORS + 1, PREDICTORS + 1): grows with what was learned
    ones: np.ndarray       # (GATES, REFINE_BINS)
    seen: np.ndarray       # the same for all bits

    @classmethod
    def start(cls) -> Mixer:
        weights = np.full((GATES, PREDICTORS + 1), 0.3)
        weights[:, -1] = 0
        return cls(weights, np.tile(10 * np.eye(PREDICTORS + 1), (GATES, 1, 1)), *np.zeros((2, GATES, REFINE_BINS)))

    def read(self, paths: np.ndarray, text: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, Mixer]:
        """Base-10 logarithm of the chance of each byte after its contexts, and what all of them teach.

        The lesson has slopes in place of weights.
        """
        out, lesson = np.ones(len(text)), Mixer(*(np.zeros(part.shape) for part in vars(self).values()))
        weights = self.weights.astype(np.float32)
        refined = ((self.ones + 20 * CENTRE) / (self.seen + 20)).astype(np.float32)
        for begin in range(0, len(text), STEP_POSITIONS):
            part = slice(begin, begin + STEP_POSITIONS)
            guesses = np.ascontiguousarray(paths[:, part].transpose(2, 0, 1))
            known = guesses != UNKNOWN
            guesses *= known
            flags = known[:, -3] + 2 * known[:, -2].view(np.uint8) + 4 * known[:, -1].view(np.uint8)
            bits, weight = np.unpackbits(text[part][None], axis=0), times[part].astype(np.float32)
            for bit in range(8):
                for gate in range(bit * 8, bit * 8 + 8):
                    at = np.flatnonzero(flags[bit] == gate % 8)
                    if len(at) == 0:
                        continue
                    if len(at) == len(weight):
                        at = slice(None)
                    one, often = bits[bit, at], weight[at]
                    inputs = np.ones((PREDICTORS + 1, len(one)), np.float32)
                    np.multiply(guesses[bit][:, at], np.float32(STEP), out=inputs[:-1])
                    logit = np.clip(weights[gate] @ inputs, -12, 12)
                    chance = _chance(logit)
                    place = ((logit + 12) * ((REFINE_BINS - 1) / 24) + 0.5).astype(np.int64)
                    out[part][at] *= np.abs((chance + refined[gate][place]) / 2 - (1 - one))
                    miss = (one - chance) * often
                    lesson.weights[gate] += inputs @ miss
                    lesson.firmness[gate] += (inputs * np.abs(miss)) @ inputs.T
                    counts = np.bincount(place * 2 + one, often, 2 * REFINE_BINS).reshape(-1, 2)
                    lesson.ones[gate] += counts[:, 1]
                    lesson.seen[gate] += counts.sum(axis=1)
        return np.log10(out), lesson

    def learn(self, lesson: Mixer) -> None:
        self.firmness += lesson.firmness
        self.weights += np.linalg.solve(self.firmness, lesson.weights[..., None])[..., 0]
        self.ones += lesson.ones
        self.seen += lesson.seen


def tune(runs: DataFrame, answers: DataFrame, short: list[ShortContexts]) -> Mixer:
    """Learn a mixer on the tuning documents, from counts that leave them out.

    Each run of documents is learned online from the same start; the mixer is the
    mean of all runs by number of bits.
    """
    def learn(text: pa.Table, found: pa.Table) -> pa.Table:
        asked, paths = answered(text, found, short)
        mixer, times = Mixer.start(), asked.times
        for _ in range(TUNING_ROUNDS):
            mixer = replace(Mixer.start(), weights=mixer.weights)
            for begin in range(0, len(times), STEP_POSITIONS):
                part = slice(begin, begin + STEP_POSITIONS)
                mixer.learn(mixer.read(paths[:, part], asked.text[part], times[part])[1])
        learned = np.concatenate([np.ravel(part) for part in vars(mixer).values()] + [[1]])
        return pa.table({"at": np.arange(len(learned)), "value": learned * len(asked.order)})

    rows = (runs.where("tuning").select("run", "data").groupBy("run")
            .cogroup(answers.where("unseen is not null")
                     .select("run", "bucket", F.col("unseen").alias("answer")).groupBy("run"))
            .applyInArrow(learn, "at long, value double")
            .groupBy("at").agg(F.sum("value").alias("value")).orderBy("at").toPandas())
    mixer = Mixer.start()
    if len(rows):
        values = rows["value"].to_numpy()
        parts = np.split(values[:-1] / values[-1], np.cumsum([part.size for part in vars(mixer).values()])[:-1])
        mixer = Mixer(*(part.reshape(like.shape) for part, like in zip(parts, vars(mixer).values())))
    return mixer


def refined_scores(mixer: Mixer, asked: Request, paths: np.ndarray, each: np.ndarray) -> np.ndarray:
    """Each document's score; the mixer learns from all of a block of documents once it is scored.

    ``each`` has the distinct position of every byte.
    """
    bounds, scores, chances = asked.bounds, [], np.zeros(len(asked.text))
    mixer = Mixer(*(part.copy() for part in vars(mixer).values()))
    first = 0
    while first < len(bounds) - 1:
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + BLOCK_BYTES, side="right")) - 1)
        block = each[bounds[first]:bounds[last]]
        times = np.bincount(block, minlength=len(chances))
        here = np.flatnonzero(times)
        # Positions whose contexts are all known share their gates, so they are kept together.
        here = here[np.argsort((paths[SHORT:, here, 7] == UNKNOWN).any(axis=0), kind="stable")]
        chances[here], lesson = mixer.read(paths[:, here], asked.text[here], times[here])
        scores.append(np.add.reduceat(chances[block], bounds[first:last] - bounds[first]))
        mixer.learn(lesson)
        first = last
    return np.concatenate(scores)


def model_scores(runs: DataFrame, answers: DataFrame, short: list[ShortContexts], mixer: Mixer) -> DataFrame:
    """Each document's tokens, those known from training, and its scores by both models."""
    total, different = answers.agg(F.coalesce(F.sum("total"), F.lit(0)),
                                   F.coalesce(F.sum("different"), F.lit(0))).first()
    log_total = float(np.log10(total + 0.5 * (different + 1)))

    def score(text: pa.Table, found: pa.Table) -> pa.Table:
        asked, paths = answered(text, found, short)
        each = np.empty(len(asked.order), np.int32 if len(asked.order) < 2**31 else np.int64)
        each[asked.order] = np.repeat(np.arange(len(asked.text), dtype=each.dtype), asked.times)
        seen = np.zeros(len(asked.keys), np.int64)
        seen[_word_ends(asked.keys)] = np.concatenate(
            [_unpack(w, np.int64) for w in found.sort_by("bucket").column("words")])
        seen, closes = seen[asked.where[-1]], _closes_word(asked.text)

        def per_document(values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(values[each], asked.bounds[:-1])

        n_bytes = np.diff(asked.bounds)
        scores = refined_scores(mixer, asked, paths, each)
        return pa.table({
            "doc_id": text.column("doc_ids").combine_chunks().flatten(),
            "held_out": ~np.frombuffer(text.column("counted")[0].as_py(), bool),
            "n_tokens": per_document(closes.astype(np.int64)),
            "n_known": per_document((closes & (seen > 0)).astype(np.int64)),
            "train_tokens": np.full(len(n_bytes), total),
            "base_score": per_document(np.where(closes, np.log10(seen + 0.5) - log_total, 0)),
            "score": scores, "bits_per_byte": -scores * np.log2(10) / n_bytes})

    return (runs.select("run", "doc_ids", "data", "counted").groupBy("run")
            .cogroup(answers.select("run", "bucket", F.col("full").alias("answer"), "words").groupBy("run"))
            .applyInArrow(score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
                                 "base_score double, score double, bits_per_byte double"))


def score_documents(documents: DataFrame, held_out: Column) -> DataFrame:
    """Train on the documents that are not ``held_out`` and score all.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``, the
    ``base_score`` of a model of single words, the mixing model's ``score`` and its
    ``bits_per_byte``. A null or empty text is just an end mark. A null ``held_out``
    counts as false. Without training documents all bits are equally likely.
    """
    checkpoint_root(documents.sparkSession)
    documents = documents.select(
        "doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"),
        (F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(TUNING_PART)) == 0).alias("tuning"))
    runs = text_runs(documents)
    n_bytes = runs.agg(F.coalesce(F.sum("n_bytes"), F.lit(0))).first()[0]
    answers = predictions(runs, max(BUCKET_BITS, (n_bytes // BUCKET_BYTES).bit_length()))
    full, unseen = short_contexts(runs)
    return model_scores(runs, answers, full, tune(runs, answers, unseen))
