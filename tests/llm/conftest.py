import os

import pytest

# Texts made up for the tests: odd ones first, then copies and near copies of a passage.
PASSAGE = " ".join(f"w{k * k % 97}x{k}" for k in range(120))
CHANGED = PASSAGE.replace("w4x2 ", "changed ")
TEXTS = [
    None, "", "   \n\t ", "one", "one two three", "One two\tthree", "é 日本語 naïve Ünï x İΣ",
    "a " * 300, "<|endoftext|> and <|startoftext|>x", "x" * 5000,
    PASSAGE, PASSAGE, PASSAGE.upper(), CHANGED, f"before it {PASSAGE} after it", PASSAGE[:260],
    "aaaaaaaaaaa!!!!!!! 12345 don't I'M 's 't", " ".join(f"other{k}" for k in range(30000)),
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Odd texts with ids out of order, one row repeated under a new id, and extra columns whose
    names the operators use themselves."""
    rows = [((k * 7) % 19 + 1, t, k, None if k % 3 else f"s{k}") for k, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, part int, row string").repartition(3)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")


@pytest.fixture(scope="session")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
