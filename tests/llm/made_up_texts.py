"""Made-up texts for the tests."""

import random


def prose(seed: int, words: int, syllables: str = "ka lo mi ter un sol bri ven dar pol es ti") -> str:
    """Made-up prose, different for each seed."""
    rng, parts = random.Random(seed), syllables.split()
    return " ".join("".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(words)).capitalize() + "."
