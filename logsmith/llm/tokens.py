"""Token ids of whole texts, encoding every distinct piece of text once per run of rows."""

from __future__ import annotations

import os

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs a task per core

from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from logsmith.llm.textbuf import SPACE, codes_of

END = 0
SLICE_BYTES = 16 << 20

IS_ALNUM = np.zeros(256, bool)
IS_ALNUM[list(b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")] = True
IS_POINT = np.zeros(256, bool)
IS_POINT[list(b"!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~")] = True  # ASCII punctuation without '


def _visible_bytes() -> dict[int, str]:
    """The characters that byte-level vocabularies write for the 256 byte values."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {**{b: chr(b) for b in shown}, **{b: chr(256 + i) for i, b in enumerate(hidden)}}


class ByteTokenizer:
    """A byte-level BPE tokenizer whose pre-tokenizer never joins text across a word's start.

    Texts are cut before each single space that follows a visible character, and before
    punctuation after an ASCII letter or digit. No token crosses these cuts, so pieces encode
    on their own to the same ids as in the whole text. The names of special tokens, which
    the library recognises inside texts, stay in one piece.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [token.content.encode() for token in
                        self.tokenizer.get_added_tokens_decoder().values()]
        self.letters = _visible_bytes()

    def _ids(self, pieces: list[str]) -> list[list[int]]:
        """Ids of each piece; a piece that is one word skips the splitting into words."""
        tokenize, ids, others = self.tokenizer.model.tokenize, [], []
        for at, piece in enumerate(pieces):
            if not (piece[1:] if piece[:1] == " " else piece).isalpha():
                others.append(at)
                ids.append([])
            elif piece.isascii():
                ids.append([token.id for token in tokenize(piece.replace(" ", "\u0120"))])
            else:
                shown = piece.encode().decode("latin-1").translate(self.letters)
                ids.append([token.id for token in tokenize(shown)])
        encoded = self.tokenizer.encode_batch_fast([pieces[at] for at in others],
                                                   add_special_tokens=False)
        for at, encoding in zip(others, encoded):
            ids[at] = encoding.ids
        return ids

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, each closed by id 0, and where texts begin."""
        pieces, bounds = cut(data, offsets, self.special)
        codes, distinct = codes_of(pieces)
        ids = self._ids(distinct.cast("large_string").to_pylist())
        ids.append([END])
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        flat = np.fromiter(chain.from_iterable(ids), np.uint32, int(sizes.sum()))
        del ids
        codes = np.insert(codes, bounds[1:], len(sizes) - 1)
        length = sizes[codes]
        ends = np.cumsum(length)
        place = np.repeat((np.cumsum(sizes) - sizes)[codes] - (ends - length), length)
        place += np.arange(len(place))
        out = flat[place]
        last = bounds[1:] + np.arange(len(bounds) - 1)  # each text's closing piece
        return out, np.concatenate([[0], ends[last]])


def after_blank(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether the character before each place may be white space, of any script.

    Some others that share their first bytes with it count too, which only saves a cut.
    """
    one, two, three = (np.where(at >= n, data[at - n], 0) for n in (1, 2, 3))
    wide = np.isin(three.astype(np.int64) << 8 | two, (0xE280, 0xE281, 0xE380, 0xE19A, 0xE1A0, 0xEFBB))
    return SPACE[one] | (one < 32) | (two == 0xC2) | wide


def cut(data: np.ndarray, offsets: np.ndarray, whole: list[bytes] = ()) -> tuple[pa.Array, np.ndarray]:
    """The pieces of all texts as an Arrow array, and the number of the first of each text.

    No cut is made inside the byte sequences ``whole``.
    """
    first = np.zeros(len(data), bool)
    if len(data):
        space = SPACE[data]
        first[1:] = IS_POINT[data[1:]] & IS_ALNUM[data[:-1]]
        single = 1 + np.flatnonzero((data[1:-1] == 32) & ~space[:-2] & ~space[2:])
        first[single[~after_blank(data, single)]] = True
        text = data.tobytes()
        for name in whole:
            at = text.find(name)
            while at >= 0:
                first[at + 1:at + len(name)] = False
                at = text.find(name, at + 1)
        first[offsets[:-1][offsets[:-1] < len(data)]] = True
    starts = np.flatnonzero(first)
    ends = np.append(starts, len(data)).astype(np.int64)
    pieces = pa.Array.from_buffers(pa.large_binary(), len(starts),
                                   [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(data))])
    return pieces, np.searchsorted(starts, offsets)


@lru_cache(maxsize=2)
def load_tokenizer(path: str) -> ByteTokenizer:
    return ByteTokenizer(path)
