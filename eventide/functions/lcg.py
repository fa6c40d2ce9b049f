"""Values of seeded ``java.util.Random`` sequences at any position, as a column.

``java.util.Random`` is a 48-bit linear congruential generator: the state
starts at ``(seed XOR 0x5DEECE66D) mod 2^48`` and steps by
``s -> (0x5DEECE66D * s + 0xB) mod 2^48``; ``nextInt()`` returns the top 32
bits of the new state as a signed int. Stepping ``n`` times is one affine map
``s -> A_n * s + C_n``, and the maps for powers of two compose, so the state
after ``n`` steps folds over the bits of ``n``: 48 multiply-adds per row, no
sequential state, and the same value whatever the partitioning.

Products of two 48-bit numbers would overflow a long, so they are taken
modulo 2^48 from 24-bit halves.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MULTIPLIER = 0x5DEECE66D
INCREMENT = 0xB
BITS = 48
MASK = (1 << BITS) - 1
_HALF = (1 << 24) - 1


def _jump_table() -> tuple[list[int], list[int]]:
    """``(A, C)`` of the affine map for ``2^j`` steps, j = 0..47."""
    mults, incs = [], []
    a, c = MULTIPLIER, INCREMENT
    for _ in range(BITS):
        mults.append(a)
        incs.append(c)
        a, c = (a * a) & MASK, (a * c + c) & MASK
    return mults, incs


JUMP_MULTIPLIERS, JUMP_INCREMENTS = _jump_table()


def _mulmod(x: Column, y: Column) -> Column:
    """``x * y mod 2^48`` for ``0 <= x, y < 2^48`` without overflow."""
    xh, xl = F.shiftright(x, 24), x.bitwiseAND(F.lit(_HALF))
    yh, yl = F.shiftright(y, 24), y.bitwiseAND(F.lit(_HALF))
    cross = (xh * yl + xl * yh).bitwiseAND(F.lit(_HALF))
    return (xl * yl + F.shiftleft(cross, 24)).bitwiseAND(F.lit(MASK))


def initial_state(seed: Column | str) -> Column:
    s = F.col(seed) if isinstance(seed, str) else seed
    return s.cast("long").bitwiseXOR(F.lit(MULTIPLIER)).bitwiseAND(F.lit(MASK))


def state_after(seed: Column | str, steps: Column | str) -> Column:
    """Generator state after ``steps`` steps from ``seed`` (``steps >= 0``)."""
    n = F.col(steps) if isinstance(steps, str) else steps
    n = n.cast("long")
    mults = F.array(*[F.lit(v) for v in JUMP_MULTIPLIERS])
    incs = F.array(*[F.lit(v) for v in JUMP_INCREMENTS])

    def step(acc: Column, j: Column) -> Column:
        jumped = (_mulmod(F.get(mults, j), acc) + F.get(incs, j)).bitwiseAND(F.lit(MASK))
        bit = F.call_function("shiftright", n, j).bitwiseAND(F.lit(1)) == F.lit(1)
        return F.when(bit, jumped).otherwise(acc)

    # Only the bits up to the highest set bit of n matter (n >= 1 for next_int_at).
    bits = F.sequence(F.lit(0), F.greatest(F.length(F.bin(n)), F.lit(1)) - F.lit(1))
    return F.aggregate(bits, initial_state(seed), step)


def next_int_at(seed: Column | str, seq: Column | str) -> Column:
    """The ``seq``-th ``nextInt()`` (0-based) of the sequence seeded with ``seed``."""
    k = F.col(seq) if isinstance(seq, str) else seq
    top = F.shiftright(state_after(seed, k.cast("long") + F.lit(1)), 16)
    # top is 0..2^32-1; flipping bit 31 and subtracting 2^31 reads it as signed.
    return (top.bitwiseXOR(F.lit(1 << 31)) - F.lit(1 << 31)).cast("int")
