"""A small corpus made up for the tests: invented words, exact and near
copies, shared passages and odd rows."""

from __future__ import annotations

import random

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, count int, size string"


def made_up_texts(seed: int = 5, n: int = 60) -> list[str | None]:
    """Invented texts, then variations of them, then odd ones."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(1, 5))) for _ in range(300)]
    texts = [" ".join(rng.choices(words, k=rng.choice([3, 9, 40, 120]))) for _ in range(n)]
    passage = " ".join(rng.choices(words, k=30))
    for text in texts[:25]:
        own = text.split(" ")
        for _ in range(rng.randint(1, 4)):
            own[rng.randrange(len(own))] = rng.choice(words)
        texts.append(rng.choice([" ", "  ", "\n"]).join(own))
    texts += [f"{t} {passage}" for t in texts[30:45]]
    texts += [texts[1].replace(" ", "\t"), texts[1].upper(), texts[2], texts[2]]
    texts += [None, None, "", " \n ", "ä", "Ä b c", "a b c d", "a  b c D", "one", "x " * 3000]
    return texts


def as_rows(texts: list[str | None], seed: int = 6) -> list[tuple]:
    """Rows in no order of doc_id, with extra columns whose names operators
    use for columns of their own."""
    rng = random.Random(seed)
    sources = ["s0", "s0", "s0", "s1", "é", None]
    rows = [(7 * i % 1009, t, "en", rng.choice(sources), None if t is None else len(t), 3, "x") for i, t in enumerate(texts)]
    rng.shuffle(rows)
    return rows


def made_up_documents(spark, texts: list[str | None] | None = None):
    rows = as_rows(made_up_texts() if texts is None else texts)
    return spark.createDataFrame(rows, SCHEMA).repartition(3)
