import os

import pytest

WORDS = "amber birch cedar delta ember fjord grove heath inlet jetty knoll ledge marsh north ocean pines quarry ridge shore trail".split()


def prose(seed: int, count: int) -> list[str]:
    """Words of an invented text, different for each seed."""
    return [WORDS[(seed * 7919 + i * i * 31 + i * seed) % 20] + str((seed * 31 + i * 17) % 97) for i in range(count)]


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Null and empty texts, a very long one, ties, exact repeats, and columns whose names operators might use."""
    long = " ".join(prose(3, 60_000))
    rows = [(1, None, "en", "a"), (2, "", "en", None), (3, "   \n ", None, "a"), (4, long, "en", "b"), (5, "one", "en", "b"),
            (6, "one", "en", "b"), (7, "Ünï çødé 😀 \xa0 x", "de", "a"), (7, "Ünï çødé 😀 \xa0 x", "de", "a"), (8, "12 34", None, None)]
    return spark.createDataFrame([(*r, "x", 0, -1) for r in rows],
                                 "doc_id long, text string, lang string, source string, id string, part int, size int")


@pytest.fixture(scope="session")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
