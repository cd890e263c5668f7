"""Synthetic documents for tests."""

import random
import re

from skyvet.sources.tables import create_local_table

_SYLLABLES = ["ba", "che", "di", "fo", "gu", "la", "mé", "ni", "po", "ru", "sä", "ti"]

# Synthetic edge cases: null and duplicate ids, duplicate rows, and unusual characters and whitespace.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c "),
    (9004, "one"),
    (9005, "Two  WORDS"),
    (None, "a text without an id"),
    (None, None),
    (9006, "the same row twice over"),
    (9006, "the same row twice over"),
    (9006, "the same id with another text"),
    (-7, "no break spaces \x1c\x85 stay inside words, É is not é 😀 中文\x00nul"),
    (2**62, "\n\nline\r\nline\r\n\nline\n  \n  \nline"),
]


def documents(spark, rows, num_partitions=3):
    """Create a DataFrame from (``doc_id``, ``text``) rows."""
    return create_local_table(spark, rows, "doc_id long, text string").coalesce(
        num_partitions
    )


def reference_words(text):
    """Split text on ASCII whitespace, independently of the code under test."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_prose(seed, n_words):
    """Generate deterministic lines of sentences made of random pseudo-words."""
    rng, sentences = random.Random(seed), []
    while n_words:
        length = min(n_words, rng.randint(4, 14))
        words = [
            "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(length)
        ]
        sentences.append(" ".join(words).capitalize() + rng.choice([". ", ". ", ".\n"]))
        n_words -= length
    return "".join(sentences).strip()


def make_low_quality_text(seed, n_words):
    """Generate prose with one of three kinds of noise, chosen by ``seed``."""
    add_noise = [
        lambda word: f"{word.upper()}!!",
        lambda word: f"{word} |",
        lambda word: f"{word}###",
    ][seed % 3]
    return "\n".join(
        " ".join(map(add_noise, line.split()))
        for line in make_prose(seed, n_words).split("\n")
    )


def sorted_rows(rows):
    """Return rows as sorted tuples for order-independent comparison."""
    return sorted(map(tuple, rows), key=repr)
