"""Reusable column expressions."""

from remarklens.functions.text import (
    MISSING_MARKERS,
    all_present,
    clean_remark,
    clean_word,
    is_missing,
    ngram_array,
    ngram_words,
    null_if_missing,
    token_array,
)

__all__ = [
    "MISSING_MARKERS",
    "all_present",
    "clean_remark",
    "clean_word",
    "is_missing",
    "ngram_array",
    "ngram_words",
    "null_if_missing",
    "token_array",
]
