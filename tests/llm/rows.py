"""Small made-up documents for the tests, with odd rows among them."""

from __future__ import annotations

import random

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, words: int = 60) -> str:
    """Made-up words in random order; the same for the same seed."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(["ka", "lo", "mi", "ter", "sun", "é"]) for _ in range(rng.randint(1, 3))) for _ in range(words))


def documents(spark, rows):
    """Rows of (doc_id, text) or (doc_id, text, source) as a documents table."""
    full = [(r[0], r[1], "xx", r[2] if len(r) > 2 else "s", len(r[1] or "")) for r in rows]
    return spark.createDataFrame(full, DOCS)


ODD = [
    (1, None), (2, ""), (3, " \n\t "), (4, "one"), (5, prose(5)), (5, prose(5)), (None, prose(6)), (7, prose(7), None),
    (8, prose(8, 40_000)), (9, "Ünïcode “quotes” \x00 and NUL"), (10, "!!! ... ###"),
]
