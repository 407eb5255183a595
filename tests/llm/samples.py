"""Synthetic test documents."""

import random
import re

from pyspark.sql import functions as F

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
INTERNAL_COLUMN_NAMES = (
    "row key n id chunk size rank shard slot sender place fingerprint found score distance"
    " rejected verdict copies draw n_tokens start pieces task vector a.b"
).split()


def generate_text(
    seed, n_words, syllables=("th", "er", "on", "an", "ing", "ly", "st", "ea")
):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


EDGE_CASE_ROWS = [
    (1, generate_text(1, 60), "en", "web"),
    (2, None, None, None),
    (3, "", "en", "web"),
    (4, " \t\r\n\x0b\x0c", "en", ""),
    (5, "One", None, "books"),
    (6, "ÄÖ two words   x\x00y \U0001f600 <|endoftext|>", "de", "books"),
    (7, generate_text(2, 150_000), "en", "Web"),
    (8, generate_text(1, 60).upper().replace(" ", "  \n"), "en", None),
    (9, generate_text(3, 40), "en", "web"),
    (9, generate_text(3, 40), "en", "web"),
    (9, generate_text(4, 30), "en", "web"),
    (None, generate_text(5, 25), "en", "web"),
    (None, generate_text(1, 60), "en", "web"),
    (-(2**63), "12 34 ... !!", "en", "books"),
    (2**63 - 1, "a a a a a a a a a a a a a a a a a a", "en", "books"),
]


def with_conflicting_columns(df):
    return df.withColumns({name: F.lit("mine") for name in INTERNAL_COLUMN_NAMES})


def to_lowercase_bytes(text):
    return (text or "").encode().lower()


def split_on_whitespace(text):
    return re.findall(rb"[^\x20\x09-\x0D]+", to_lowercase_bytes(text))
