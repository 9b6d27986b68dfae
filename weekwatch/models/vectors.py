"""Moving feature vectors between Arrow batches and NumPy inside tasks."""

from collections.abc import Callable, Mapping
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from weekwatch.functions.literals import expr_by_source

_HASH_STEPS = 1 << 53
_MAX_GROUPS_PER_TASK = 128


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A non-empty array of equally long lists as a matrix with one row each."""
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def as_lists(matrix: np.ndarray) -> pa.ListArray:
    rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(rows + 1, dtype=np.int32) * width, matrix.ravel()
    )


def uniform_hash(seed: int, draw: str) -> Column:
    """A number in [0, 1) per ``entity_key`` and ``draw`` that looks random but is the same on every retry."""
    return F.expr(
        f"pmod(xxhash64({seed}, {draw}, entity_key), {_HASH_STEPS}) / {_HASH_STEPS}"
    )


def group_by_source_part(
    rows: DataFrame, part: str, parts: Mapping[str, int]
) -> GroupedData:
    """``rows`` grouped by ``source`` and ``part``, which counts from 0 up to that source's ``parts``.

    The groups are small but slow to process, so they are dealt evenly to the cores instead of being
    hashed, and merged into fewer tasks, by their size.
    """
    firsts = dict(zip(parts, accumulate(parts.values(), initial=0), strict=False))
    total = sum(parts.values())
    tasks = min(
        total,
        max(
            rows.sparkSession.sparkContext.defaultParallelism,
            total // _MAX_GROUPS_PER_TASK,
        ),
    )
    group = expr_by_source(
        {source: f"int({first} + {part})" for source, first in firsts.items()}
    )
    return (
        rows.withColumn("group", group).repartitionById(tasks, "group").groupBy("group")
    )


def apply_per_source(
    compute: Callable[[str, np.ndarray], pa.Array],
    return_type: str,
    only: Column | None = None,
) -> Column:
    """A column made by ``compute(source, matrix of z)``, one call per source and Arrow batch.

    Rows that do not meet the condition ``only`` are not computed, and get null.
    """

    def apply(sources: pa.Array, vectors: pa.Array) -> pa.Array:
        names = pc.unique(sources).drop_null().to_pylist()
        if not names:
            return pa.nulls(len(sources))
        rows = {name: pc.indices_nonzero(pc.equal(sources, name)) for name in names}
        results = pa.concat_arrays(
            [compute(name, as_matrix(vectors.take(own))) for name, own in rows.items()]
        )
        places = np.full(len(sources), -1)
        places[np.concatenate(list(rows.values()))] = np.arange(len(results))
        return results.take(pa.array(places, mask=places < 0))

    return F.arrow_udf(apply, return_type)(
        "source" if only is None else F.when(only, F.col("source")), "z"
    )
