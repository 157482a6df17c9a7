"""A keyed, format-preserving permutation implemented with built-in column expressions.

A value is an array of digits, each with its own radix. A Feistel round adds a keyed hash of the digits at odd indices
to those at even indices, or vice versa, modulo the radices. Each round is invertible by subtraction, so the network is
a bijection on the values of a given format and needs no cycle walking to preserve that format.
"""

import hashlib
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat,
    concat_ws,
    conv,
    lit,
    pmod,
    sha2,
    substring,
    transform,
    when,
)

from shelfspark.llm.columns import let

ROUNDS = 10


def permute(
    digits: Column, radices: Column, tweak: Column, key: str, inverse: bool = False
) -> Column:
    """Apply the permutation determined by `key`, the string `tweak` and `radices`, or its inverse, to `digits`."""
    key_digest = lit(hashlib.sha256(key.encode()).hexdigest())
    rounds, sign = (range(ROUNDS - 1, -1, -1), -1) if inverse else (range(ROUNDS), 1)

    def apply_round(bases: Column, state: Column, round_idx: Column) -> Column:
        fixed_half = F.filter(state, lambda _, idx: idx % 2 != round_idx % 2)
        message = concat_ws(
            "|",
            key_digest,
            tweak,
            *(part.cast("string") for part in (round_idx, bases, fixed_half))
        )

        def shift_digit(seed: Column, digit: Column, idx: Column) -> Column:
            shift = conv(
                substring(sha2(concat(seed, idx.cast("string")), 256), 1, 15), 16, 10
            ).cast("long")
            shifted = pmod(digit + sign * shift, bases[idx]).cast("int")
            return when(idx % 2 == round_idx % 2, shifted).otherwise(digit)

        return let(
            sha2(message, 256),
            lambda seed: transform(state, partial(shift_digit, seed)),
        )

    initial_state = digits.cast("ARRAY<INT>")
    return let(
        radices,
        lambda bases: aggregate(
            lit(list(rounds)), initial_state, partial(apply_round, bases)
        ),
    )
