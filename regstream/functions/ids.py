"""Deterministic ids and pseudo-random draws computed from column values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def uuid_shape(hex32: Column) -> Column:
    """Format 32 hex digits in the 8-4-4-4-12 shape of a UUID."""
    return F.concat_ws(
        "-",
        F.substr(hex32, F.lit(1), F.lit(8)), F.substr(hex32, F.lit(9), F.lit(4)),
        F.substr(hex32, F.lit(13), F.lit(4)), F.substr(hex32, F.lit(17), F.lit(4)),
        F.substr(hex32, F.lit(21), F.lit(12)),
    )


def key_uuid(*parts: Column) -> Column:
    """UUID-shaped id that depends only on the given key columns.

    The same key always maps to the same id, in any run, so replays are
    idempotent.  It is the MD5 of the parts joined by a separator that cannot
    occur in them.
    """
    return uuid_shape(F.md5(F.concat_ws("\u0001", *[p.cast("string") for p in parts])))


def draw(seed: int, field: str, key: Column) -> Column:
    """Pseudo-random non-negative BIGINT from (seed, field, key).

    The first 32 bits of md5('<seed>:<field>:<key>'), so the same key always
    draws the same value and any SQL engine with md5 can reproduce it.
    """
    h = F.md5(F.concat(F.lit(f"{seed}:{field}:"), key.cast("string")))
    return F.conv(F.substr(h, F.lit(1), F.lit(8)), 16, 10).cast("bigint")


def uniform_int(seed: int, field: str, key: Column, lo: int, hi: int) -> Column:
    """Integer drawn uniformly from lo..hi, both inclusive."""
    return F.lit(lo) + F.pmod(draw(seed, field, key), F.lit(hi - lo + 1))


def choice(seed: int, field: str, key: Column, values: list[str]) -> Column:
    """One of ``values``, drawn uniformly."""
    idx = F.pmod(draw(seed, field, key), F.lit(len(values))) + F.lit(1)
    return F.element_at(F.array(*[F.lit(v) for v in values]), idx.cast("int"))


def uuid4_text(seed: int, key: Column) -> Column:
    """Version-4 UUID text drawn from (seed, key)."""
    h = F.md5(F.concat(F.lit(f"{seed}:id:"), key.cast("string")))
    variant = F.element_at(
        F.array(*[F.lit(c) for c in "89ab"]),
        (F.pmod(F.conv(F.substr(h, F.lit(17), F.lit(1)), 16, 10).cast("int"), F.lit(4)) + 1),
    )
    return F.concat_ws(
        "-",
        F.substr(h, F.lit(1), F.lit(8)), F.substr(h, F.lit(9), F.lit(4)),
        F.concat(F.lit("4"), F.substr(h, F.lit(14), F.lit(3))),
        F.concat(variant, F.substr(h, F.lit(18), F.lit(3))),
        F.substr(h, F.lit(21), F.lit(12)),
    )
