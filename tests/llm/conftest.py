import os

import pytest


@pytest.fixture(scope="session")
def documents(spark, data_dir):
    """The smallest set of documents, and the copy of it with nulls and repeated rows."""
    return {name: spark.read.parquet(f"{data_dir}/{name}/documents.parquet") for name in ("sf0.001", "odd")}


@pytest.fixture(scope="session")
def word_tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="session")
def odd_rows(spark):
    """Made-up rows: null, empty and blank texts, repeats, ties, a long text, and columns whose names clash with results."""
    long = " ".join(f"word{k % 700} and" for k in range(30_000))
    texts = [None, "", " \n\t ", "One line.", "One line.", "a b c d e f g h i j k l m n o p q r s t u v w x", long, long, "İstanbul <|endoftext|> ΣΑΣ é ́ \x1c q\x85z"]
    rows = [(k, text, "x", k, None) for k, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, score string, length int, lang string")


@pytest.fixture(scope="session")
def no_rows(odd_rows):
    return odd_rows.where("false")
