"""License labels against a plain version of the join; texts are made up for the tests."""

import re

from logsmith.llm.licenses import BLOCK_WORDS, MIN_CONTAINMENT, TEMPLATES, scan_licenses

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
PLAIN = ("We made a copy of this form and the terms are subject to change. The public code of the house "
         "is to be free of any charge for a person with other files. ") * 12


def words(text):
    return WORD.findall("".join(c.lower() if c < "\x80" else c for c in text))


def close_labels(text):
    found = {}
    for block in re.split(r"\n[ \t\r]*\n", text or ""):
        own = ["", *words(block), ""]
        for at in range(0, max(len(own) - BLOCK_WORDS // 2, 1), BLOCK_WORDS // 2):
            some = set(own[at:at + BLOCK_WORDS])
            for label, template in TEMPLATES.items():
                wanted = set(words(template))
                share = len(some & wanted) / len(wanted)
                if share >= MIN_CONTAINMENT:
                    found[label] = max(share, found.get(label, 0))
    return found


def test_labels_equal_a_plain_join(spark, documents):
    texts = [None, "", PLAIN, " ".join(TEMPLATES.values()), PLAIN + TEMPLATES["bsd"] + PLAIN]
    texts += [PLAIN[:i * 40] + t.upper() for i, t in enumerate(TEMPLATES.values())]
    texts += [" ".join(t.split()[i:]) for t in TEMPLATES.values() for i in range(1, 8)]
    texts += [row.text for row in documents.collect()]
    # Ids are null or repeated.
    rows = [(None if i % 3 else i % 5, t, i) for i, t in enumerate(texts)]
    everything = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string, n int").repartition(3))
    labels = sorted(set(row.labels.split(",")) - set(row.base_labels.split(",")) - {""}
                    for row in everything.collect())
    expected = []
    for _, text, _ in rows:
        base = {"gpl": "gnu general public license", "apache": "apache license", "cc-by": "cc by", "mit": "mit license"}
        spaced = f" {' '.join(words(text or ''))} "
        expected.append({label for label in close_labels(text)
                         if label not in base or f" {base[label]} " not in spaced})
    assert sorted(map(sorted, labels)) == sorted(map(sorted, expected))


def test_ordinary_text_has_no_license(spark):
    row = scan_licenses(spark.createDataFrame([(1, PLAIN)], "doc_id long, text string")).first()
    assert (row.labels, row.score) == ("", 0.0)
