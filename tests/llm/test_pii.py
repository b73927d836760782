"""Personal data (made up for the tests) against the plain patterns."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from logsmith.llm import pii

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    def fine(kind, found):
        digits = re.sub("[^0-9]", "", found)
        return {"email": lambda: True, "ip": lambda: all(int(x) <= 255 for x in found.split(".")),
                "card": lambda: 13 <= len(digits) <= 19 and sum(
                    int(d) if i % 2 == 0 else sum(map(int, str(2 * int(d))))
                    for i, d in enumerate(reversed(digits))) % 10 == 0,
                "phone": lambda: 9 <= len(digits) <= 15}[kind]()
    return [(k, m.start(), m.end()) for k, p in PLAIN.items() for m in re.finditer(p, text)
            if fine(k, m[0])]


@settings(max_examples=600, deadline=None)
@given(st.text(alphabet="a.@-+% 0123456789(é\n", max_size=60))
def test_same_spans_as_the_plain_patterns(text):
    found = [(s.kind, s.start, s.end) for s in pii.find_spans(text) if s.kind in pii.ALWAYS]
    assert found == plain_spans(text)


def test_checked_kinds():
    text = ("Card 4111 1111 1111 1111, not 4111 1111 1111 1112. IBAN GB82 WEST 1234 5698 7654 32, "
            "not GB83 WEST 1234 5698 7654 32. My social security number is 123-45-6789.")
    assert [text[s.start:s.end] for s in pii.find_spans(text)] == [
        "4111 1111 1111 1111", "GB82 WEST 1234 5698 7654 32", "123-45-6789"]
    assert pii.find_spans("part 123-45-6789") == []  # no word nearby speaks for it


def test_long_runs_take_no_time():
    for text in ("1" * 200_000, "a" * 200_000, "+1" + "(" * 200_000, "a@" * 100_000, "1." * 100_000):
        pii.find_spans(text)


def test_masking(spark, documents, no_documents):
    extra = spark.createDataFrame(
        [(90, "write to ann@mail.example now", "en", "a", 29)], documents.schema)
    odd = documents.unionAll(extra).selectExpr("*", "'x' as spans", "2 as masked_text")
    masked = pii.mask_personal_data(odd)
    assert masked.schema.names == odd.schema.names and masked.count() == odd.count()
    row = masked.where("doc_id = 90").first()
    assert (row.text, row.n_chars, row.spans) == ("write to [EMAIL] now", 20, "x")
    assert masked.where("doc_id = 0").first().text is None
    assert pii.mask_personal_data(no_documents).collect() == []
