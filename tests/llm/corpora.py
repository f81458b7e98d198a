"""Small made-up corpora with copies, near copies, shared passages, odd rows and extra columns."""

from __future__ import annotations

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, score double, key string, spans string"
"""Some columns have names that the operators use themselves."""


def words(text: str | None) -> list[str]:
    return WORD.findall(text or "")


def fold(text: str | None) -> str:
    return (text or "").translate({c: c + 32 for c in range(65, 91)})


def corpus(seed: int = 5, size: int = 60) -> list[tuple]:
    """Rows of (doc_id, text, score, key, spans); texts are random words of a small vocabulary."""
    rng = random.Random(seed)
    vocabulary = [f"{a}{b}{c}" for a in ("Ba", "né", "ta", "x") for b in ("lo", "ri", "") for c in ("n", "st", "ü")]

    def write(n: int) -> str:
        return " ".join(rng.choice(vocabulary) for _ in range(n))

    shared, texts = write(40), [None, "", " \t\n", "one", "two words", "two words", "\x1c odd \x0b spaces\r\n", "long " * 3000]
    while len(texts) < size:
        kind = rng.random()
        if kind < 0.5 or not texts[8:]:
            texts.append(write(rng.randint(5, 120)))
        elif kind < 0.65:
            texts.append(rng.choice(texts[8:]))
        elif kind < 0.85:
            parts = rng.choice(texts[8:]).split(" ")
            parts[rng.randrange(len(parts))] = "Changed"
            texts.append(" ".join(parts))
        else:
            texts.append(f"{write(9)} {shared}\n{write(7)}")
    rng.shuffle(texts)
    return [(i, text, 0.5, "k", None) for i, text in enumerate(texts)]
