"""Small made-up document tables for the corpus tests."""

from __future__ import annotations

import random
from functools import cache

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, score string, spans string"


def documents(spark, texts, lang=None, source=None):
    """Documents with ids from 0, and extra columns whose names clash with results."""
    rows = [
        (i, t, lang[i] if lang else "en", source[i] if source else "web", None if t is None else len(t), "x", None)
        for i, t in enumerate(texts)
    ]
    return spark.createDataFrame(rows, DOCUMENTS)


@cache
def _words(n: int) -> list[str]:
    return ["".join(random.Random(k).choices("aeioulnrst", k=3 + k % 6)) for k in range(n)]


def prose(seed: int, n: int, vocabulary: int = 500) -> str:
    draw, words = random.Random(seed), _words(vocabulary)
    return " ".join(draw.choice(words) for _ in range(n))


ODD_TEXTS = [None, "", " \n\t ", "a", "é", "—", "x" * 70_000, "same words here", "same words here", "tab\x0bfeed\x0cend\x1f.", "日本 語 " * 9]
