"""Fingerprints of turn sequences that can be concatenated and split without reading the turns.

A fingerprint is a struct holding the number of `turns`, their total `chars`, and one polynomial
hash per lane: sum(hash(turn i) * base**i) modulo a prime. The fingerprint of two concatenated
sequences depends only on their individual fingerprints, and this product is associative. Methods
take and return Spark SQL expression strings.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property
from random import Random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Few conversations have more turns than this, so nearly all powers come from the lookup table.
NUM_PRECOMPUTED_POWERS = 32


@dataclass(frozen=True)
class HashMonoid:
    """Fingerprints made of `lanes` independent hashes modulo a `prime` of at most 31 bits."""

    lanes: int = 4
    prime: int = 2**31 - 1

    @property
    def identity(self) -> str:
        """The fingerprint of the empty sequence."""
        return _fingerprint_struct("0L", "0L", ["0L"] * self.lanes)

    def of_turn(self, digest: str, chars: str) -> str:
        """Return the fingerprint of a single turn, given its content digest."""
        sums = (
            f"pmod(xxhash64({lane}, {digest}), {self.prime})"
            for lane in range(self.lanes)
        )
        return _fingerprint_struct("1L", f"bigint({chars})", sums)

    def product(self, left: str, right: str) -> str:
        """Return the fingerprint of the concatenation of `left` and `right`."""
        sums = (
            f"({left}.sums[{lane}] + {self._shifted(f'{right}.sums[{lane}]', base, left)})"
            f" % {self.prime}"
            for lane, base in enumerate(self._bases)
        )
        return _fingerprint_struct(
            f"{left}.turns + {right}.turns", f"{left}.chars + {right}.chars", sums
        )

    def suffix(self, full: str, prefix: str) -> str:
        """Return the fingerprint of `full` with `prefix` removed."""
        sums = (
            self._shifted(
                f"pmod({full}.sums[{lane}] - {prefix}.sums[{lane}], {self.prime})",
                pow(base, -1, self.prime),
                prefix,
            )
            for lane, base in enumerate(self._bases)
        )
        return _fingerprint_struct(
            f"{full}.turns - {prefix}.turns", f"{full}.chars - {prefix}.chars", sums
        )

    def with_products_before(
        self, df: DataFrame, factor: str, window: str, output: str
    ) -> DataFrame:
        """Add column `output` with the product of `factor` over preceding rows in SQL `window`."""

        def sum_preceding(expr: str) -> str:
            frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
            return f"coalesce(sum({expr}) OVER ({window} {frame}), 0)"

        sizes = _fingerprint_struct(
            sum_preceding(f"{factor}.turns"), sum_preceding(f"{factor}.chars"), []
        )
        sums = (
            f"{sum_preceding(self._shifted(f'{factor}.sums[{lane}]', base, output))} % {self.prime}"
            for lane, base in enumerate(self._bases)
        )
        product = _fingerprint_struct(f"{output}.turns", f"{output}.chars", sums)
        return df.withColumn(output, F.expr(sizes)).withColumn(output, F.expr(product))

    @cached_property
    def _bases(self) -> list[int]:
        return [Random(lane).randrange(2, self.prime - 1) for lane in range(self.lanes)]

    def _shifted(self, value: str, base: int, prefix: str) -> str:
        """Return `value * base**prefix.turns % prime`, via table lookup or repeated squaring."""
        table = ", ".join(
            f"{pow(base, turns, self.prime)}L"
            for turns in range(NUM_PRECOMPUTED_POWERS)
        )
        step = f"power * power % {self.prime} * if(bit = '1', {base}, 1) % {self.prime}"
        fallback = (
            f"aggregate(split(bin({prefix}.turns), ''), 1L, (power, bit) -> {step})"
        )
        power = f"if({prefix}.turns < {NUM_PRECOMPUTED_POWERS}, array({table})[{prefix}.turns], {fallback})"
        return f"{value} * {power} % {self.prime}"


def _fingerprint_struct(turns: str, chars: str, sums: Iterable[str]) -> str:
    return f"named_struct('turns', {turns}, 'chars', {chars}, 'sums', array({', '.join(sums)}))"
