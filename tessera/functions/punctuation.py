"""Punctuation-token removal as a native ``filter`` over annotation arrays.

A token is dropped when its text, trimmed of leading and trailing characters
up to U+0020 (the rule of Java's ``String.trim``), equals one of the effective
marks.  Characters are never stripped from inside a token.  Survivors keep
their order, span, untrimmed text and metadata and become ``token``
annotations without a vector.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from . import annotations as A

# The 32 ASCII punctuation characters, in code-point order.
DEFAULT_MARKS: tuple[str, ...] = tuple("!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~")

# Characters removed by the comparison trim: U+0000 to U+0020.
TRIM_CHARS = "".join(chr(c) for c in range(0x21))


def mark_problem(mark) -> str | None:
    """Why a configured mark is invalid, or None when it is valid.

    A mark is one character, or two characters beginning with a backslash.
    """
    if not isinstance(mark, str):
        return "mark is not a string"
    if len(mark) == 1 or (len(mark) == 2 and mark[0] == "\\"):
        return None
    return f"mark {mark!r} is neither one character nor a backslash pair"


def validate_marks(marks: Iterable[str], what: str = "punctuations") -> list[str]:
    marks = list(marks)
    for m in marks:
        problem = mark_problem(m)
        if problem:
            raise ValueError(f"{what}: {problem}")
    return marks


def effective_marks(marks: Sequence[str] | None, exceptions: Sequence[str] | None) -> list[str]:
    """Marks that are not exceptions; an exception outside the marks has no effect."""
    marks = list(DEFAULT_MARKS if marks is None else marks)
    spare = set(exceptions or ())
    return [m for m in marks if m not in spare]


def trimmed(text: Column) -> Column:
    return F.btrim(text, F.lit(TRIM_CHARS))


def is_mark(text: Column, marks: Sequence[str]) -> Column:
    """True when the trimmed text equals one of the marks (false for no marks)."""
    marks = sorted(set(marks))
    if not marks:
        return F.lit(False)
    return F.coalesce(trimmed(text).isin(marks), F.lit(False))


def clean(tokens: Column, marks: Sequence[str] = DEFAULT_MARKS) -> Column:
    """The annotations that survive cleaning, as vector-free token annotations.

    Every annotation is tested whatever its type; a null column counts as empty.
    """
    kept = F.filter(A.or_empty(tokens), lambda a: ~is_mark(a["result"], marks))
    return F.transform(
        kept,
        lambda a: F.struct(
            F.lit(A.TOKEN).alias("annotatorType"),
            a["begin"].alias("begin"),
            a["end"].alias("end"),
            a["result"].alias("result"),
            a["metadata"].alias("metadata"),
        ),
    )


def kept_count(tokens: Column, marks: Sequence[str] = DEFAULT_MARKS) -> Column:
    """Number of annotations kept by cleaning (a null column counts as empty)."""
    return F.size(F.filter(A.or_empty(tokens), lambda a: ~is_mark(a["result"], marks)))
