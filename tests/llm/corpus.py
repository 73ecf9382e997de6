"""Small made-up texts for the tests: plain prose, odd rows and planted cases."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, found_id string, score string"


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(("ta", "ri", "mo", "es", "un", "é")) for _ in range(rng.randint(1, 4))) for _ in range(words))


def documents(spark, texts: list[tuple]):
    """Rows (doc_id, text) as a table that has more columns, some with names that operators use inside."""
    return spark.createDataFrame([(d, t, None, "x", None) for d, t in texts], SCHEMA)


#: Null and empty texts, a missing id, repeated rows, white space alone, characters beyond ASCII.
ODD = [(1, None), (2, ""), (None, "no id here"), (3, "Twice THE same"), (3, "Twice THE same"), (4, " \n\t "), (5, "ÀÉ 😀 ß"), (6, "x" * 300_000)]
