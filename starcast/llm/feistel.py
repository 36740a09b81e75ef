"""Format-preserving keyed permutations, implemented as Spark SQL expressions.

A value is a list of symbols, each less than its own radix. Its even and odd positions form the two halves of a Feistel
network: each round adds a keyed SHA-256 of one half to the other, symbol by symbol and modulo the radix. Every round
is invertible, so the network is a bijection on the values of that format and needs no cycle walking.
"""

import hashlib
import re
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    concat_ws,
    conv,
    expr,
    instr,
    lit,
    pmod,
    regexp_extract_all,
    sha2,
    split,
    substring,
    transform,
    when,
    zip_with,
)

from starcast.llm.columns import bound

NUM_ROUNDS = 10


def interleave(segments: Column, values: Column) -> Column:
    """Concatenate ``segments`` into a string, inserting the next of ``values`` between each adjacent pair."""
    return array_join(
        zip_with(
            segments, values, lambda segment, value: concat_ws("", segment, value)
        ),
        "",
    )


@dataclass(frozen=True)
class FeistelCipher:
    """A cipher keyed by ``secret``; set ``inverse`` to decrypt. Each ``tweak`` selects a different permutation."""

    secret: str = field(repr=False)
    inverse: bool = False

    def __post_init__(self):
        if not self.secret:
            raise ValueError("the secret must not be empty")

    def symbols(self, symbols: Column, radices: Column, tweak: Column) -> Column:
        """Apply the cipher to an array of integers, each in [0, radix) for its entry in ``radices``."""
        key = hashlib.sha256(self.secret.encode()).hexdigest()
        sign = -1 if self.inverse else 1

        def run_rounds(moduli: Column) -> Column:
            def apply_round(state: Column, round_idx: Column) -> Column:
                fixed = F.filter(state, lambda _, pos: (pos + round_idx) % 2 == 1)
                message = concat_ws(
                    "|",
                    lit(key),
                    tweak,
                    moduli.cast("string"),
                    round_idx,
                    fixed.cast("string"),
                )
                return bound(
                    sha2(message, 256), lambda seed: shift_half(state, round_idx, seed)
                )

            def shift_half(state: Column, round_idx: Column, seed: Column) -> Column:
                def shift_symbol(symbol: Column, pos: Column) -> Column:
                    shift = conv(
                        substring(sha2(concat_ws("|", seed, pos), 256), 1, 15), 16, 10
                    )
                    shifted = pmod(symbol + sign * shift.cast("bigint"), moduli[pos])
                    return when((pos + round_idx) % 2 == 0, shifted).otherwise(symbol)

                return transform(state, shift_symbol)

            return aggregate(
                lit(list(range(NUM_ROUNDS))[::sign]),
                symbols.cast("array<bigint>"),
                apply_round,
            )

        return bound(radices, run_rounds)

    def characters(
        self, value: Column, alphabets: Sequence[str], tweak: Column
    ) -> Column:
        """Apply the cipher to a string, keeping each character within its alphabet.

        Characters outside ``alphabets`` pass through unchanged and do not affect the rest of the output.
        """
        charset = "".join(alphabets)
        char_pattern = f"[{re.escape(charset)}]"
        offsets = _numbers(
            charset.index(alphabet) for alphabet in alphabets for _ in alphabet
        )
        radices = _numbers(len(alphabet) for alphabet in alphabets for _ in alphabet)

        def permute_codes(codes: Column) -> Column:
            symbols = transform(codes, lambda code: code - offsets[code])
            permuted = self.symbols(
                symbols, transform(codes, lambda code: radices[code]), tweak
            )
            positions = zip_with(
                codes,
                permuted,
                lambda code, symbol: (offsets[code] + symbol + 1).cast("int"),
            )
            return transform(positions, lambda pos: substring(lit(charset), pos, 1))

        matched_chars = regexp_extract_all(value, lit(char_pattern), 0)
        codes = transform(
            matched_chars, lambda character: instr(lit(charset), character) - 1
        )
        return interleave(split(value, char_pattern), bound(codes, permute_codes))


def _numbers(values) -> Column:
    return expr(f"array({', '.join(map(str, values))})")
