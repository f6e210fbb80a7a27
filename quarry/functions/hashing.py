"""Checksums, identifiers and reproducible random draws.

A seeded draw depends only on (seed, salt, key), never on partitioning or
run: it is the first hex digits of md5('seed:salt:key') read as an integer.
md5 is available in every SQL engine, so the same draw can be recomputed
elsewhere. Use a separate salt for every independent draw.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _md5_of(seed, salt: str, key) -> Column:
    return F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(salt), _col(key).cast("string")))


def seeded_draw(key, seed, salt: str, hex_digits: int = 8) -> Column:
    """A non-negative integer draw with 4 * hex_digits bits (at most 15 digits)."""
    if not 1 <= hex_digits <= 15:
        raise ValueError("hex_digits must be 1..15")
    return F.conv(F.substring(_md5_of(seed, salt, key), 1, hex_digits), 16, 10).cast("long")


def seeded_rand(key, seed, salt: str) -> Column:
    """Uniform double in [0, 1), a function of (key, seed, salt) only. Different
    keys, seeds and salts give independent values, a NULL key gives NULL."""
    draw = seeded_draw(key, seed, salt, hex_digits=13) / F.lit(float(2 ** 52))
    return F.when(_col(key).isNotNull(), draw)


def row_checksum(*cols) -> Column:
    """32-bit signed checksum of the values (Murmur3); NULL inputs are allowed."""
    return F.hash(*[_col(c) for c in cols])


def new_id(key=None, seed=None) -> Column:
    """A GUID string, 8-4-4-4-12 lower-case hex.

    Without a seed every call and row gets a fresh random one. With a seed it
    is the md5 of (seed, key), reproducible in every run.
    """
    if seed is None:
        return F.lower(F.uuid())
    h = _md5_of(seed, "guid", key)
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))
