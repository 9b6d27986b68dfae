"""Deterministic train/validation/test split of each source's user-weeks.

Rows are ordered by a seeded hash of their key, and the split proportions are exact. This does not
require ranking every row, only finding the two hashes at the split boundaries. They are found by
counting hashes per prefix and narrowing to the prefix that contains each boundary, so only those
counts are sorted or shuffled, and labelling a row is then a simple comparison.
"""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekwatch.functions.literals import typed_literal

MIN_ROWS = 10
MOST_LISTED_ROWS = 5_000
_DIGITS_PER_PASS = 2


class TooFewRowsError(ValueError):
    """Raised when a source has too few user-weeks for a validation set."""


class SplitSizes(NamedTuple):
    train: int
    validation: int
    test: int


@dataclass(frozen=True)
class Shuffle:
    """Row ordering and split proportions. Each source is ordered independently unless ``aligned`` is set."""

    seed: int = 42
    aligned: bool = False
    train_share: float = 0.8
    validation_share: float = 0.1

    def position(self) -> Column:
        """Return the row's sort key: the seeded hash, followed by the entity key as a tie-breaker."""
        salt = "''" if self.aligned else "source"
        return F.expr(
            f"concat(md5(concat('{self.seed}', {salt}, '|', entity_key)), entity_key)"
        )

    def sizes(self, row_count: int) -> SplitSizes:
        """Return the split sizes, rounding train and validation down and assigning the remainder to test."""
        train, validation = (
            int(Fraction(str(s)) * row_count)
            for s in (self.train_share, self.validation_share)
        )
        return SplitSizes(train, validation, row_count - train - validation)


@dataclass(frozen=True)
class Split:
    """A fitted split: the row ordering and, per source, the sort keys where validation and test begin."""

    shuffle: Shuffle
    sizes: Mapping[str, SplitSizes]
    cuts: Mapping[str, Sequence[str]]

    def label(self) -> Column:
        """Label each row 'train', 'validation' or 'test' based on its ``source`` and ``entity_key``."""
        bounds = F.try_element_at(
            typed_literal(self.cuts, "map<string,array<string>>"), F.col("source")
        )
        sort_key = self.shuffle.position()
        return (
            F.when(sort_key < bounds[0], "train")
            .when(sort_key < bounds[1], "validation")
            .otherwise("test")
        )


class _Search(NamedTuple):
    """Search state for a boundary at offset ``rank`` among the ``rows`` sort keys starting with ``prefix``."""

    source: str
    prefix: str
    rank: int
    rows: int

    def descend(self, prefix_counts: Sequence[tuple[str, int]]) -> "_Search":
        rank = self.rank
        for prefix, row_count in prefix_counts:
            if prefix.startswith(self.prefix):
                if rank < row_count:
                    return _Search(self.source, prefix, rank, row_count)
                rank -= row_count
        raise RuntimeError(
            f"The {self.source} rows changed while they were being split."
        )


def _count_by_prefix(
    sort_keys_df: DataFrame, prefix_col: Column
) -> dict[str, list[tuple[str, int]]]:
    counts = defaultdict(list)
    for source, prefix, row_count in sorted(
        sort_keys_df.groupBy("source", prefix_col).count().collect()
    ):
        counts[source].append((prefix, row_count))
    return counts


def plan_split(
    df: DataFrame, sources: Iterable[str], shuffle: Shuffle = Shuffle()
) -> Split:
    """Find the split boundaries for ``df``, which must be unique by ``source`` and ``entity_key``.

    Two passes over the keys handle a million rows per source; each additional pass handles 256 times as many.
    """
    sort_keys_df = df.select("source", shuffle.position().alias("position"))
    prefix_len = _DIGITS_PER_PASS
    counts = _count_by_prefix(sort_keys_df, F.substring("position", 1, prefix_len))
    sizes = {
        source: shuffle.sizes(sum(row_count for _, row_count in counts[source]))
        for source in sources
    }
    searches = [
        _Search(source, "", rank, sum(size)).descend(counts[source])
        for source, size in sizes.items()
        if size.test
        for rank in (size.train, size.train + size.validation)
    ]

    # A search is complete once its boundary is the first row of its prefix: the prefix is then the boundary.
    use_full_keys = False
    while not use_full_keys and (
        pending_searches := [search for search in searches if search.rank]
    ):
        prefixes = [search.source + search.prefix for search in pending_searches]
        matched_df = sort_keys_df.filter(
            F.concat("source", F.substring("position", 1, prefix_len)).isin(prefixes)
        )
        prefix_len += _DIGITS_PER_PASS
        use_full_keys = all(
            search.rows <= MOST_LISTED_ROWS for search in pending_searches
        )
        counts = _count_by_prefix(
            matched_df,
            (
                F.col("position")
                if use_full_keys
                else F.substring("position", 1, prefix_len)
            ),
        )
        searches = [
            search.descend(counts[search.source]) if search.rank else search
            for search in searches
        ]

    boundaries = {
        source: [search.prefix for search in searches if search.source == source]
        for source in sizes
    }
    return Split(
        shuffle,
        sizes,
        {source: bounds for source, bounds in boundaries.items() if bounds},
    )


def require_enough_rows(row_counts: Mapping[str, int]) -> None:
    """Raise ``TooFewRowsError`` if a source is too small to have the validation rows its threshold depends on."""
    violations = [
        f"{source} has {row_count}"
        for source, row_count in row_counts.items()
        if row_count < MIN_ROWS
    ]
    if violations:
        raise TooFewRowsError(
            f"A source needs at least {MIN_ROWS} profile rows, but {', '.join(violations)}."
        )
