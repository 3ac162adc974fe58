"""Invented prose for the tests of the corpus operators."""

from __future__ import annotations

import random


def prose(rng: random.Random, words: int, letters: str = "aeioulmnrst") -> str:
    """Invented words; no sentence of them means anything."""
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(3, 8))) for _ in range(words))
