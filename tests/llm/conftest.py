"""Rows that every corpus operator has to bear, and the vocabulary files."""

import random

import pytest

from eventlake.llm.tokens import tokenizer_file

WORDS = "the of river Stone lamp blue quick seven winter don't Öl été 42 a, end. green".split()


def sentence(seed: int, length: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=length))


def odd_texts() -> list[tuple]:
    """Ids and made-up texts: null, empty, blank, very long, repeated and near-equal ones."""
    base = sentence(1, 120)
    texts = [(n, sentence(n, 5 + 9 * n)) for n in range(40)]
    texts += [(100, None), (101, ""), (102, " \n\t"), (103, base), (104, base.upper()), (105, base),
              (106, base + " tail"), (107, "two words"), (108, "Two words"), (109, sentence(9, 9000)),
              (110, "a" * 3000), (111, "<|endoftext|> it's 'tis ½ 　x")]
    return texts + [(105, base), (None, base), (None, None)]


@pytest.fixture(scope="session")
def docs(spark):
    """The odd texts, beside columns whose names the operators also use."""
    rows = [(i, t, "en", 0, "x", 1.5) for i, t in odd_texts()]
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, kept int, shard string, score double").repartition(3)


@pytest.fixture(scope="session")
def word_vocabulary():
    return tokenizer_file("word_bpe_49k.json")


@pytest.fixture(scope="session")
def byte_vocabulary():
    return tokenizer_file("byte_bpe_50k.json")
