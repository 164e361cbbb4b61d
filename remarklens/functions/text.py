"""Column expressions for CRM remark text.

Everything here returns a ``pyspark.sql.Column`` built only from Spark's
built-in functions, so it runs inside whole-stage code generation on the
executors and never calls back into Python.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# A CRM export writes a missing cell as NULL, as an empty string or as the text NA.
MISSING_MARKERS = ("", "NA")

# A remark keeps ASCII letters and the space when it is cleaned. Java searches for this
# class about five times faster than for the same one written as [^A-Za-z ].
NOT_LETTER_OR_SPACE = r"[^\p{Alpha} ]"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: str | Column) -> Column:
    """True when a cell is NULL, '' or exactly 'NA' (no trimming, case-sensitive)."""
    c = _col(c)
    return c.isNull() | c.isin(*MISSING_MARKERS)


def all_present(columns) -> Column:
    """True when none of ``columns`` is missing in the sense of :func:`is_missing`."""
    checks = [~is_missing(c) for c in columns]
    return reduce(lambda a, b: a & b, checks) if checks else F.lit(True)


def null_if_missing(c: str | Column) -> Column:
    """The cell itself, or NULL when it is missing."""
    c = _col(c)
    return F.when(is_missing(c), F.lit(None).cast("string")).otherwise(c)


def clean_remark(c: str | Column, replacement: str = "") -> Column:
    """Strip a remark to ASCII letters and spaces.

    With the default empty replacement, every other character is deleted, so
    neighbours fuse: 'follow-up' becomes 'followup' and 'café' becomes 'caf'.
    Case and spaces are kept and nothing is trimmed.
    """
    return F.regexp_replace(_col(c), NOT_LETTER_OR_SPACE, replacement)


def clean_word(c: str | Column) -> Column:
    """Strip an already tokenised word to ASCII letters, keeping case."""
    return F.regexp_replace(_col(c), "[^A-Za-z]", "")


def token_array(text: str | Column) -> Column:
    """The lower-cased maximal runs of the letters a-z in ``text``, in order."""
    return F.array_remove(F.split(F.lower(_col(text)), "[^a-z]+"), "")


def ngram_array(tokens: str | Column, n: int) -> Column:
    """Array of structs, one per run of ``n`` adjacent tokens.

    The struct fields are named '0'..'n-1'. It is built by zipping ``n``
    shifted slices of the token array, so no lambda is evaluated per
    element. Arrays shorter than ``n`` give an empty array.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    t = _col(tokens)
    runs = F.greatest(F.size(t) - F.lit(n - 1), F.lit(0))
    return F.arrays_zip(*[F.slice(t, i + 1, runs) for i in range(n)])


def ngram_words(struct_col: str | Column, n: int, prefix: str = "word") -> list[Column]:
    """``word1..wordN`` columns from one element of :func:`ngram_array`."""
    s = _col(struct_col)
    return [s.getField(str(i)).alias(f"{prefix}{i + 1}") for i in range(n)]
