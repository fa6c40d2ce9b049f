"""Key derivation and time helpers, all built-in column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def prefixed_key(c: ColumnOrName, prefix: str = "bucket-") -> Column:
    """``prefix`` followed by the integer in decimal: 7 -> 'bucket-7', -1 -> 'bucket--1'.

    A null integer gives a null key (``concat`` is null-propagating).
    """
    return F.concat(F.lit(prefix), _col(c).cast("string"))


def signed_remainder(c: ColumnOrName, n: int = 10) -> Column:
    """Remainder that keeps the dividend's sign (Java ``%``), unlike ``pmod``."""
    return _col(c) % F.lit(n)


def remainder_key(c: ColumnOrName, n: int = 10, prefix: str = "key-") -> Column:
    """'key-' plus the signed remainder of ``c`` by ``n``: -13 -> 'key--3', 19 keys for n=10."""
    return F.concat(F.lit(prefix), signed_remainder(c, n).cast("string"))


def epoch_millis(ts: ColumnOrName) -> Column:
    """A timestamp as whole epoch milliseconds, truncated toward the past."""
    return floor_div(F.unix_micros(_col(ts)), 1000)


def floor_div(c: ColumnOrName, n: int | Column) -> Column:
    """Exact integer division rounding toward negative infinity."""
    c = _col(c)
    d = n if isinstance(n, Column) else F.lit(n)
    return F.call_function("div", c - F.pmod(c, d), d)


def truncate_millis(ts: ColumnOrName) -> Column:
    """A timestamp truncated toward the past to a whole millisecond."""
    return F.date_trunc("millisecond", _col(ts))


def millis_to_timestamp(ms: ColumnOrName) -> Column:
    return F.timestamp_millis(_col(ms))


def _int32(c: Column) -> Column:
    """Wrap a long to a signed 32-bit value, still typed as long."""
    return F.pmod(c + F.lit(2 ** 31), F.lit(2 ** 32)) - F.lit(2 ** 31)


def instant_hash(ms: ColumnOrName) -> Column:
    """Hash of an instant given as epoch milliseconds.

    The 32-bit folding of a long (``ms XOR (ms >>> 32)``, low 32 bits) plus the
    constant 885211, wrapped to a signed 32-bit integer. These are the values
    the session job keys its ticks by.
    """
    m = _col(ms).cast("long")
    folded = F.shiftrightunsigned(m, 32).bitwiseXOR(m)
    low = F.pmod(folded, F.lit(2 ** 32))
    return _int32(low + F.lit(885211)).cast("int")


def instant_hash_key(ms: ColumnOrName, n: int = 10) -> Column:
    """'key-' plus the signed remainder of the instant hash by ``n``."""
    return remainder_key(instant_hash(ms), n)
