import random

import pytest

SCHEMA = "doc_id long, text string, source string, size string, rank string, start string"


def make_texts(seed: int = 3) -> dict[int, str | None]:
    """Invented texts, odd ones included: null, empty, blank, very long, repeated, nearly repeated."""
    pick = random.Random(seed)
    words = [f"w{i}" for i in range(400)] + ["Été", "été", "ß", "the", "The"] * 20
    text = lambda n: " ".join(pick.choice(words) for _ in range(n))
    texts: dict[int, str | None] = {i: text(pick.choice([3, 12, 60, 150])) for i in range(60)}
    texts |= {60: None, 61: "", 62: " \n\t ", 63: "one", 64: "same " * 300, 65: text(6000), 66: "a\nb c\nb c\n\n d\xa0e ### $$"}
    texts |= {70 + i: texts[5] for i in range(4)}
    long = text(200).split()
    for i in range(12):  # copies that differ in a word each
        texts[80 + i] = " ".join(long[: 10 * i] + [f"edit{i}"] + long[10 * i + 1 :])
    return texts


@pytest.fixture(scope="session")
def texts():
    return make_texts()


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts with columns whose names the operators also use."""
    rows = [(i, text, [None, "a", "b", "c"][i % 4], "x", "y", None) for i, text in texts.items()]
    return spark.createDataFrame(rows, SCHEMA)
