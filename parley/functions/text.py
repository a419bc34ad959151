"""Text column helpers: word tokens, white-space splits and stop words."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a maximal run of Unicode letters, marks and numbers. Apostrophes,
# hyphens, colons and everything else separate words; U+02BC (modifier letter
# apostrophe) is itself a letter and so stays inside a word.
WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"

# Ukrainian function words removed before phrase and n-gram work (28 words).
STOP_WORDS_UK = [
    "на", "і", "в", "що", "не", "та", "до", "з", "як", "це", "а", "у", "я",
    "ти", "ми", "вже", "ще", "по", "за", "від", "то", "так", "бо", "й", "чи",
    "там", "тут", "коли",
]


def word_tokens(text: Column | str, pattern: str = WORD_PATTERN) -> Column:
    """All matches of ``pattern`` in text order, case kept; an empty array for no match."""
    text = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def whitespace_split(text: Column | str) -> Column:
    """Splits at every single white-space character and drops trailing empty strings.

    Leading and inner empty strings are kept, which is how MLlib's ``Tokenizer``
    splits; this is the same rule as a column expression.
    """
    text = F.col(text) if isinstance(text, str) else text
    parts = F.split(text, r"\s")
    # Index of the last non-empty piece (0 when all are empty).
    last = F.aggregate(
        F.transform(parts, lambda p, i: F.when(p != "", i + 1).otherwise(0)),
        F.lit(0), lambda acc, x: F.greatest(acc, x))
    return F.slice(parts, 1, last)
