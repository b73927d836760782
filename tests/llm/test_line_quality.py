"""Counts against a plain count, and the line model on held-out documents."""

import re
from itertools import product

import numpy as np

from logsmith.llm import line_quality as lq
from tests.llm.conftest import prose


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    inside = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text),
            len(lines) - len(set(lines)), len(inside))


def test_counts(documents):
    rows = lq.judge_documents(documents, None, ["doc_id", "text", "source"]).collect()
    assert len(rows) == documents.count()
    for r in rows:
        expected = plain_counts(r.text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)
        assert r.kept == (not r.base_failed)


def test_no_documents(no_documents):
    assert lq.judge_documents(no_documents, None, ["doc_id"]).collect() == []
    assert lq.keep_good_documents(no_documents, None).columns == no_documents.columns


def test_viterbi_finds_the_best_of_all_labellings():
    rng = np.random.default_rng(3)
    lines_at = np.array([0, 4, 4, 5, 11])
    scores, steps = rng.normal(size=11), rng.normal(size=(2, 2))
    labels = lq.viterbi(scores, lines_at, steps)

    def total(part, marks):
        return sum(s * m for s, m in zip(part, marks)) + sum(
            steps[a, b] for a, b in zip(marks, marks[1:]))

    for a, b in zip(lines_at, lines_at[1:]):
        best = max(product((0, 1), repeat=int(b - a)), key=lambda m: total(scores[a:b], m))
        assert tuple(labels[a:b]) == best


def _labelled(spark, first):
    """Half prose and half menus and shouting."""
    junk = ["HOME | ABOUT | LOGIN | {0}\n", "BUY!! NOW!! {0}!! CHEAP!!\n", "*** {0} ### $$$ {0}%%%\n"]
    rows = []
    for i in range(first, first + 60):
        rows.append((2 * i, "\n".join(prose(i + j, 12).capitalize() + "." for j in range(6)), 1))
        rows.append((2 * i + 1, "".join(junk[i % 3].format(prose(i + j, 3)) for j in range(12)), 0))
    return spark.createDataFrame(rows, "doc_id long, text string, quality int")


def test_learns_to_tell_content_from_boilerplate(spark):
    known, new = _labelled(spark, 0), _labelled(spark, 500)
    model = lq.train_line_model(known.drop("quality"), known)
    for r in lq.judge_documents(new, model, ["quality"]).where("not base_failed").collect():
        assert r.kept == (r.quality == 1)


def test_learns_from_one_text_per_labelled_id(spark, monkeypatch):
    known = _labelled(spark, 0)
    repeated = known.drop("quality").crossJoin(spark.range(5).select("id")).drop("id")
    sizes = []
    monkeypatch.setattr(lq, "fit", lambda bins, lines_at, good: sizes.append(len(good)))
    lq.train_line_model(repeated, known)
    assert sizes == [known.select("doc_id").distinct().count()]


def test_keeps_own_columns(spark, documents):
    odd = documents.selectExpr("*", "true as kept", "1 as n_words", "'x' as `a b`")
    kept = lq.keep_good_documents(odd, None)
    assert kept.schema == odd.schema and kept.count() > 0
    assert lq.train_line_model(documents, spark.createDataFrame([], "doc_id long, quality int")) is None
