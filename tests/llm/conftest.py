import os

import pytest

# All texts here are made up for the tests, personal data included.
WORDS = "the cat of a house and under it sat one very old grey dog that slept all day long".split()


def prose(start, n):
    return " ".join(WORDS[(start * 7 + i * (start % 5 + 1)) % len(WORDS)] for i in range(n))


@pytest.fixture(scope="session")
def odd_texts():
    return [
        None, "", " \n\t ", "one", "Two words", "three short words", prose(1, 40), prose(1, 40),
        prose(1, 40) + " end", prose(2, 300), "\n".join(prose(i, 9) for i in range(30)),
        "same line here\n" * 12, "ÀÉ naïve\x0bcafé\x0c日本語 words\r\n" * 5, "x" * 5000,
        "### $$$ %%% &&& " * 20, prose(3, 6000), "MENU | HOME | ABOUT | LOG IN\n" * 8,
        "\u00a0no-break\u2003em space", prose(4, 60).upper(), prose(5, 25) + "\n\n" + prose(6, 25),
    ]


@pytest.fixture(scope="session")
def documents(spark, odd_texts):
    """Odd texts with a repeated row, a repeated id, a null id and null sources."""
    rows = [(i, text, "en", ["b", "a", None, "c"][i % 4], len(text or ""))
            for i, text in enumerate(odd_texts)]
    rows += [rows[6], (6, "another text under a known id", "en", "a", 29), (None, prose(9, 30), None, None, None)]
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(3)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame(
        [], "doc_id long, text string, lang string, source string, n_chars long")


@pytest.fixture(scope="session")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
