"""Documents invented for the tests, with the odd rows every operator must bear."""

from __future__ import annotations

import random

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
WORDS = ("river stone lamp winter paper garden silver cloud market bridge yellow candle ocean "
         "forest letter window copper meadow thunder basket harbor mirror ladder velvet").split()


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + (".\n" if rng.random() < 0.1 else "") for _ in range(words))


def odd_rows() -> list[tuple]:
    """NULLs in every column, blank and very long texts, repeated rows and ids."""
    return [
        (None, prose(1, 80), "en", "a", 5), (901, None, None, None, None), (902, "", "en", "a", 0),
        (903, " \t\n ", "en", None, 4), (904, prose(2, 30_000), "en", "a", 1),
        (905, prose(3, 70), None, "b", 1), (905, prose(3, 70), None, "b", 1),
        (905, prose(4, 70), "fr", "b", 1), (None, None, None, None, None),
        (906, "é𝄞ß " * 60 + "x" * 5000, "de", "a", 1),
    ]
