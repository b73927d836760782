"""Find and mask personal data.

Regular expressions propose spans, checks confirm them (Luhn for payment cards,
mod-97 for bank accounts, value ranges for addresses and numbers), and words nearby
raise a span's score.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# In the order in which spans are listed. The first four are kept whenever their
# check passes; the others also need the score that a caller asks for.
KINDS = ("email", "ip", "card", "phone", "iban", "ssn")
ALWAYS = KINDS[:4]

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?"
                  r"(?![A-Za-z0-9])")
SSN = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")
DIGIT = re.compile("[0-9]")

# Words that make a span of the kind more likely when they stand close before or after it.
CONTEXT = {
    "email": ("mail", "contact", "write"),
    "ip": ("ip", "address", "server", "host"),
    "card": ("card", "credit", "visa", "payment"),
    "phone": ("phone", "call", "tel", "mobile"),
    "iban": ("iban", "account", "bank", "transfer"),
    "ssn": ("ssn", "social security"),
}
NEAR = 40
PLAIN_SCORE = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.9, "ssn": 0.5}
CONTEXT_BONUS = 0.3


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float


def luhn(digits: str) -> bool:
    """Every second digit from the right is doubled; the digit sum must end in 0."""
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def mod97(account: str) -> bool:
    """The country code and check digits moved to the end, read as a number, leave 1."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right, found from their @ so that other text costs nothing."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            yield start, free
        at = text.find("@", max(at + 1, free))


def _digits(text: str) -> str:
    return "".join(filter(str.isdigit, text))


def proposed(text: str) -> Iterator[tuple[str, int, int]]:
    """Confirmed spans, by kind and then from left to right."""
    for start, end in emails(text):
        yield "email", start, end
    if not DIGIT.search(text):
        return
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or "0") <= 255
               for part in m[0].split(".")):
            yield "ip", *m.span()
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 13 and 13 <= len(d := _digits(m[0])) <= 19 and luhn(d):
            yield "card", *m.span()
    for m in PHONE.finditer(text):
        if 9 <= len(_digits(m[0])) <= 15:
            yield "phone", *m.span()
    for m in IBAN.finditer(text):
        if 15 <= len(account := m[0].replace(" ", "")) <= 34 and mod97(account):
            yield "iban", *m.span()
    for m in SSN.finditer(text):
        if m[0][:3] not in ("000", "666") and m[0][0] != "9" and m[0][4:6] != "00" \
                and m[0][7:] != "0000":
            yield "ssn", *m.span()


def find_spans(text: str | None, min_score: float = 0.7) -> list[Span]:
    """Personal data in a whole text; offsets count code points and ends are exclusive."""
    found = []
    for kind, start, end in proposed(text or ""):
        near = f"{text[max(0, start - NEAR):start]} {text[end:end + NEAR]}".lower()
        score = min(1.0, PLAIN_SCORE[kind] + CONTEXT_BONUS * any(w in near for w in CONTEXT[kind]))
        if kind in ALWAYS or score >= min_score:
            found.append(Span(kind, start, end, score))
    return found


def mask(text: str, spans: list[Span]) -> str:
    """The text with each span, or run of overlapping spans, replaced by its kind: [EMAIL]."""
    out, done = [], 0
    for span in sorted(spans, key=lambda s: (s.start, -s.end)):
        if span.start >= done:
            out += [text[done:span.start], f"[{span.kind.upper()}]"]
        done = max(done, span.end)
    return "".join(out) + text[done:]


SPANS = "array<struct<kind: string, start: int, end: int, score: double>>"


def find_personal_data(documents: DataFrame, columns: list[str],
                       min_score: float = 0.7) -> DataFrame:
    """``columns`` of every document with ``spans`` and ``masked_text``.

    A null or empty text has no spans; its masked text is null or empty too.
    """
    columns = list(dict.fromkeys(columns))
    added = StructType.fromDDL(f"spans {SPANS}, masked_text string")
    schema = StructType([documents.schema[c] for c in columns] + added.fields)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                               ("score", pa.float64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                texts = part.column("_text").to_pylist()
                spans = [find_spans(text, min_score) for text in texts]
                masked = [mask(text, found) if found else text
                          for text, found in zip(texts, spans)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(c) for c in columns]
                    + [pa.array([[s._asdict() for s in found] for found in spans], kind),
                       pa.array(masked, pa.string())], names=columns + ["spans", "masked_text"])

    return documents.select(*columns, F.col("text").alias("_text")).mapInArrow(scan, schema)


def mask_personal_data(documents: DataFrame, min_score: float = 0.7) -> DataFrame:
    """The documents with personal data replaced by its kind and ``n_chars`` counted anew."""
    row = F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("_row")
    found = find_personal_data(documents.select(row, "text"), ["_row"], min_score)
    new = {"text": F.col("masked_text"), "n_chars": F.length("masked_text").cast("long")}
    return found.select(*[new.get(c, F.col(f"_row.`{c}`")).alias(c) for c in documents.columns])
