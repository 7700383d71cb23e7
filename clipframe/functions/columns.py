"""Column expressions shared by the operators (all JVM-side, codegen friendly)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalise_category(c: Column | str) -> Column:
    """Strip white space of any kind, lower-case and turn inner spaces into underscores; null stays null."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(F.lower(F.regexp_replace(c, r"^\s+|\s+$", "")), " ", "_")


def last_segment(c: Column | str) -> Column:
    """The part of a path after its last ``/``."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_extract(c, r"([^/]*)$", 1)


def base_name(c: Column | str) -> Column:
    """The part of an uploaded file name after its last ``/`` or backslash."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_extract(c, r"([^/\\]*)$", 1)


def is_wav(c: Column | str) -> Column:
    """True when the name ends in ``.wav`` in any letter case."""
    c = F.col(c) if isinstance(c, str) else c
    return F.lower(c).endswith(".wav")


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as double, 0 when the denominator is 0 or null."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def keyed_hash32(*parts: Column | str) -> Column:
    """A 32-bit integer from the md5 of the ``:``-joined parts.

    Deterministic across runs, partitionings and engines (DuckDB computes the
    same value with ``('0x' || substr(md5(s), 1, 8))::bigint``).
    """
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    s = F.concat_ws(":", *[c.cast("string") for c in cols])
    return F.conv(F.substring(F.md5(s), 1, 8), 16, 10).cast("long")


def keyed_uniform(*parts: Column | str) -> Column:
    """A uniform draw in (0, 1) keyed by the parts: (hash32 + 0.5) / 2^32."""
    return (keyed_hash32(*parts).cast("double") + F.lit(0.5)) / F.lit(4294967296.0)
