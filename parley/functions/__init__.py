"""Column expressions shared by the operators.

All of them are built from Spark SQL built-ins, so they stay inside
whole-stage code generation and never call Python per row.
"""

from parley.functions.columns import (
    crawl_timestamp, dialog_slug, file_name_of, flag, hash_fraction,
    none_to_null, parse_day, sender_id,
)
from parley.functions.text import (
    STOP_WORDS_UK, WORD_PATTERN, whitespace_split, word_tokens,
)

__all__ = [
    "crawl_timestamp", "dialog_slug", "file_name_of", "flag", "hash_fraction",
    "none_to_null", "parse_day", "sender_id",
    "STOP_WORDS_UK", "WORD_PATTERN", "whitespace_split", "word_tokens",
]
