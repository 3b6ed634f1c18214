"""Made-up texts for the tests, and plain versions of what a word is."""

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(text):
    return WORD.findall(text or "")


def prose(rng: random.Random, n: int, vocabulary: int = 900) -> str:
    """``n`` invented words, some capitalised, with line breaks."""
    out = []
    for _ in range(n):
        k = int(vocabulary * rng.random() ** 2)
        w = "".join("bdfgklmnprstvz"[(k // 14**i) % 14] + "aeiou"[(k + i) % 5] for i in range(1 + k % 4))
        out.append((w.capitalize() if rng.random() < 0.1 else w) + ("\n" if rng.random() < 0.05 else " "))
    return "".join(out)


def edited(rng: random.Random, text: str, changes: int) -> str:
    """A near copy: some words replaced."""
    parts = text.split(" ")
    for _ in range(changes):
        parts[rng.randrange(len(parts))] = f"x{rng.randrange(10**6)}"
    return " ".join(parts)


#: Texts that are easy to get wrong.
ODD = [
    None,
    "",
    " \n\t ",
    "one",
    "One two\x0bthree",
    "a b  c",
    "é́ straße İstanbul \U0001f600 中文",
    "x" * 5000,
    "same same same same same same same same same same same same same same same same same same same same same same same",
]
