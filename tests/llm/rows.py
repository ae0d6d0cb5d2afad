"""Documents made up for the tests, with the odd rows that every operator must take."""

import random

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def prose(seed: int, n: int, words: str = "the river runs past an old mill where two children learn how bread was made long before machines came") -> str:
    rng, pool = random.Random(seed), words.split()
    return " ".join(rng.choice(pool) + rng.choice(["", "", "", ",", "."]) for _ in range(n))


def odd_documents() -> list[tuple]:
    """Null and empty texts, white space only, a null id, repeated rows, one id
    with two texts, a very long text, and characters of several lengths."""
    long = "\n".join(prose(k, 60) for k in range(400))
    rows = [
        (1, None), (2, ""), (3, " \n\t \n"), (None, prose(1, 30)), (None, None),
        (4, prose(2, 40)), (4, prose(2, 40)), (5, prose(3, 40)), (5, prose(4, 40)),
        (6, long), (7, "Ünïcödé 😀 text ﬁn\u2003wide\u00a0space\x1cx"), (8, "one"), (9, "1234 5678 !!"),
    ]
    return [(i, t, None if t is None else "en", None, None if t is None else len(t)) for i, t in rows]


def documents(spark, texts: list[tuple]):
    return spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in texts], SCHEMA)


def odd_frame(spark):
    return spark.createDataFrame(odd_documents(), SCHEMA)


def empty_frame(spark):
    return spark.createDataFrame([], SCHEMA)
