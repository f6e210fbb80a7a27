"""Text functions: concatenation with and without NULL propagation, 1-based
substrings, repetition, literal replacement and bracket quoting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def str_concat(*parts) -> Column:
    """Concatenate, converting to text and treating NULL as empty text; never NULL."""
    return F.concat(*[F.coalesce(_col(p).cast("string"), F.lit("")) for p in parts])


def str_plus(*parts) -> Column:
    """Concatenate where any NULL part makes the result NULL."""
    return F.concat(*[_col(p).cast("string") for p in parts])


def str_substring(s, start: int, length: int) -> Column:
    """Characters start..start+length-1 (1-based code points), clipped at the end.

    A start below 1 shortens the slice by the positions before the first
    character, so ('abcdef', 0, 3) is 'ab'.
    """
    end = start + length - 1
    if end < 1 or length < 0:
        return F.when(_col(s).isNotNull(), F.lit(""))
    first = max(start, 1)
    return F.substring(_col(s), first, end - first + 1)


def str_replicate(text: str | Column, n) -> Column:
    """``text`` (a literal string or a Column) repeated ``n`` times.

    NULL for a NULL count, empty text for a count below 1.
    """
    value = F.lit(text) if isinstance(text, str) else text
    count = F.lit(n) if isinstance(n, int) else _col(n)
    return F.repeat(value, count)


def str_replace(s, old: str, new: str) -> Column:
    """Replace every non-overlapping literal match, scanned left to right, case-sensitive."""
    return F.replace(_col(s), F.lit(old), F.lit(new))


def str_quotename(s, max_length: int = 128) -> Column:
    """'[' + text with ']' doubled + ']'; NULL when longer than ``max_length`` characters."""
    c = _col(s)
    quoted = F.concat(F.lit("["), F.replace(c, F.lit("]"), F.lit("]]")), F.lit("]"))
    return F.when(F.length(c) <= max_length, quoted)


def cast_text(x) -> Column:
    """An integer in decimal digits: no padding, a sign only when negative."""
    return _col(x).cast("string")
