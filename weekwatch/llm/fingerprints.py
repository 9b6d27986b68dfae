"""Compact document fingerprints using one-permutation MinHash, built as shuffle-free column expressions.

Each word shingle is hashed once. The top bits of the hash select a bin, and each bin keeps its minimum hash
(Li, Owen and Zhang, 2012). An empty bin is filled from the first non-empty bin in its own random probe sequence
(optimal densification; Shrivastava, 2017). Only the lowest bits of each bin are kept (Li and Koenig, 2010).
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from weekwatch.llm.frames import let

_PROBES = 12


@dataclass(frozen=True)
class Fingerprinter:
    """Build fingerprints of ``bins`` values of ``bits`` bits each from lowercased shingles of ``words`` words."""

    words: int = 5
    bins: int = 256
    bits: int = 4

    def __post_init__(self) -> None:
        if (
            self.words < 1
            or self.bins.bit_count() != 1
            or self.bins < 64
            or self.bits not in (1, 2, 4, 8, 16, 32)
        ):
            raise ValueError(
                f"bins must be a power of two from 64, and bits one up to 32: {self}"
            )

    def fingerprint(self, text: Column) -> Column:
        """Compute the fingerprint of the full, untruncated text, packed into an array of longs.

        The result depends only on the text, so identical texts have identical fingerprints. A text shorter than
        the shingle size counts as a single shingle, so null, empty and blank texts share the same fingerprint.
        """
        words = F.regexp_extract_all(
            F.lower(F.coalesce(text, F.lit(""))), F.lit(r"\S+"), 0
        )
        minima = let(F.sort_array(let(words, self._shingle_hashes)), self._bin_minima)
        return let(
            minima,
            lambda hashes: let(
                self._by_bin(hashes), lambda by_bin: self._packed(hashes, by_bin)
            ),
        )

    def similarity(self, left: Column, right: Column) -> Column:
        """Estimate Jaccard similarity (0 to 1) from two fingerprints, correcting for random collisions."""
        low_bit_mask = sum(1 << shift for shift in range(0, 64, self.bits))
        low_bit_mask = int.from_bytes(low_bit_mask.to_bytes(8), signed=True)

        def add_mismatches(acc: Column, xor_bits: Column) -> Column:
            any_bit = reduce(
                lambda a, b: a.bitwiseOR(b),
                (F.shiftright(xor_bits, n) for n in range(self.bits)),
            )
            return acc + F.bit_count(
                any_bit.bitwiseAND(F.lit(low_bit_mask).cast("bigint"))
            )

        mismatches = F.aggregate(
            F.zip_with(left, right, lambda a, b: a.bitwiseXOR(b)),
            F.lit(0),
            add_mismatches,
        )
        return F.greatest(
            1 - mismatches / (self.bins * (1 - 0.5**self.bits)), F.lit(0.0)
        )

    def _shingle_hashes(self, words: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(words) - self.words, F.lit(0)))
        return F.transform(
            starts,
            lambda start: F.xxhash64(
                *(F.get(words, start + n) for n in range(self.words))
            ),
        )

    def _bin(self, value: Column) -> Column:
        """Return the bin index of a hash, or -1 for null. Bin indices follow signed hash order."""
        return F.coalesce(
            (F.shiftright(value, 65 - self.bins.bit_length()) + self.bins // 2).cast(
                "int"
            ),
            F.lit(-1),
        )

    def _bin_minima(self, sorted_hashes: Column) -> Column:
        return F.filter(
            sorted_hashes,
            lambda value, i: self._bin(value) != self._bin(F.get(sorted_hashes, i - 1)),
        )

    def _by_bin(self, minima: Column) -> Column:
        """Expand the minimum hashes into an array indexed by bin, with null for empty bins."""

        def pad_empty_bins(value: Column, i: Column) -> Column:
            gap = self._bin(value) - self._bin(F.get(minima, i - 1)) - 1
            return F.concat(
                F.array_repeat(F.lit(None).cast("bigint"), gap), F.array(value)
            )

        return F.flatten(F.transform(minima, pad_empty_bins))

    def _borrowed(self, minima: Column, by_bin: Column, empty_bin: Column) -> Column:
        """Return the densified value of an empty bin, rehashed with the bin index to avoid correlated collisions.

        After ``_PROBES`` misses, fall back to the non-empty bin with the lowest priority hash, which is equivalent
        to probing all bins in random order.
        """
        probes = (
            F.pmod(F.xxhash64(empty_bin, F.lit(-attempt)), self.bins)
            for attempt in range(1, _PROBES + 1)
        )
        by_priority = F.transform(
            minima,
            lambda x: F.struct(F.xxhash64(empty_bin, self._bin(x)), x.alias("one")),
        )
        value = F.coalesce(
            *(F.get(by_bin, probe.cast("int")) for probe in probes),
            F.array_min(by_priority)["one"],
        )
        return F.xxhash64(value, empty_bin)

    def _packed(self, minima: Column, by_bin: Column) -> Column:
        bins_per_long = 64 // self.bits

        def append_bin(acc: Column, bin_index: Column) -> Column:
            value = F.coalesce(
                F.get(by_bin, bin_index), self._borrowed(minima, by_bin, bin_index)
            )
            return F.shiftleft(acc, self.bits).bitwiseOR(
                value.bitwiseAND((1 << self.bits) - 1)
            )

        def pack_long(start: Column) -> Column:
            return F.aggregate(
                F.sequence(start, start + bins_per_long - 1),
                F.lit(0).cast("bigint"),
                append_bin,
            )

        return F.transform(
            F.sequence(F.lit(0), F.lit(self.bins - 1), F.lit(bins_per_long)), pack_long
        )


def as_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as a fixed-length lowercase hex string."""
    return F.lower(
        F.array_join(
            F.transform(fingerprint, lambda packed: F.lpad(F.hex(packed), 16, "0")), ""
        )
    )
