"""Data-parallel autoencoder training, using the same algorithm for every dataset size.

Each source is hash-partitioned by key into at least two shards of bounded size, which are serialized once. An epoch
processes the shards in *rounds* (the ``turn`` column), whose order is reshuffled every epoch. The shards in a round run
mini-batch Adam in parallel from the same state, and the results are averaged, weighted by row count (local SGD;
Stich, 2019). Averaging alone would divide progress by the number of shards in the round, so the learning rate is
scaled by that number, up to a cap. A batch then updates the average as much as it would update a sequentially trained
network (Goyal et al., 2017). Each round also starts from a lookahead state that adds a fraction of the previous
round's update (block momentum; Chen and Huo, 2016).
The number of rounds grows with the data, logarithmically at scale, so more rows always give more sequential steps.

All sources share the same passes, and candidate settings are trained concurrently. Shards depend only on the data
and are summed in a fixed order, so the weights are independent of the cluster and of the input order.
"""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weekwatch.catalog import feature_count
from weekwatch.functions.literals import literal_by_source
from weekwatch.models import network
from weekwatch.models.vectors import (
    apply_per_source,
    as_lists,
    as_matrix,
    group_by_source_part,
)
from weekwatch.operators.splitting import SplitSizes
from weekwatch.session import concurrently, small_table
from weekwatch.storage.files import store
from weekwatch.storage.workspace import new_scratch_path

FAN_IN = 64
TURNS_PER_DOUBLING = 4
MIN_SHARDS = 2
# One round is added per group of this many shards, until the round count reaches its logarithmic cap.
SHARDS_PER_GROUP = 4
BLOCK_MOMENTUM = 0.3

_SHARD_SCHEMA = "source string, shard bigint, rows binary, parts binary, turn bigint"
_SUM_SCHEMA = "run bigint, shard bigint, sums binary"


@dataclass(frozen=True)
class AutoencoderSettings:
    """Hyperparameters. For d features, the layer widths are d, hidden, bottleneck, hidden, d.

    ``hidden`` defaults to max(16, 2d). ``keep_best`` selects the first epoch with the lowest validation loss
    instead of the last epoch.
    """

    bottleneck: int = 8
    hidden: int | None = None
    epochs: int = 15
    learning_rate: float = 1e-3
    batch_size: int = 256
    seed: int = 42
    keep_best: bool = True
    shard_rows: int = 32_768

    def widths(self, num_features: int) -> tuple[int, ...]:
        hidden = self.hidden or max(16, 2 * num_features)
        return num_features, hidden, self.bottleneck, hidden, num_features


class Autoencoder(NamedTuple):
    """A trained network: its layer widths, and its weights and biases in the layout used by ``network``."""

    widths: Sequence[int]
    parameters: np.ndarray


def rounds_per_epoch(num_groups: int) -> int:
    """Return the number of sequential rounds per epoch for ``num_groups`` groups of ``SHARDS_PER_GROUP`` shards."""
    return min(num_groups, TURNS_PER_DOUBLING * num_groups.bit_length())


class Schedule(NamedTuple):
    """A source's shard count and rounds per epoch (``turns``). Each round trains equally many shards in parallel."""

    shards: int
    turns: int

    @classmethod
    def of(cls, rows: int, shard_rows: int) -> "Schedule":
        required_shards = max(math.ceil(rows / shard_rows), MIN_SHARDS)
        num_rounds = rounds_per_epoch(math.ceil(required_shards / SHARDS_PER_GROUP))
        return cls(num_rounds * math.ceil(required_shards / num_rounds), num_rounds)

    @property
    def stride(self) -> int:
        """The learning rate multiplier for each shard's local steps."""
        return min(self.shards // self.turns, SHARDS_PER_GROUP)


class Holdout(NamedTuple):
    """The ``source`` to train on, and the ``part`` values held out for ``validation`` and ``test``."""

    source: str
    validation: int
    test: int


class _TrainingJob(NamedTuple):
    """The inputs for one network's pass over the shards of the rounds listed in ``turns``."""

    run: int
    holdout: Holdout
    settings: AutoencoderSettings
    widths: tuple[int, ...]
    stride: int
    turns: list[int]
    epoch: int
    state_before_epoch: np.ndarray
    state: np.ndarray


class TrainingRun:
    """Tracks one network's initial state, its state after each epoch and its loss history."""

    def __init__(
        self,
        source: str,
        settings: AutoencoderSettings,
        sizes: SplitSizes,
        schedule: Schedule,
        holdout: Holdout,
    ):
        self.source = source
        self.settings = settings
        self.widths = settings.widths(feature_count(source))
        self.states = [
            network.initial_state(self.widths, np.random.default_rng(settings.seed))
        ]
        self.train_losses: list[float] = []
        self.val_losses: list[float] = []
        self._sizes = sizes
        self._holdout = holdout
        self._turns = schedule.turns
        self._stride = schedule.stride
        self._state = self.states[0]
        self._turns_taken = 0
        self._errors = np.zeros(2)
        self._ahead = self._state

    @property
    def finished(self) -> bool:
        return len(self.val_losses) == self.settings.epochs

    @property
    def best_epoch(self) -> int:
        return int(np.argmin(self.val_losses))

    @property
    def model(self) -> Autoencoder:
        state = self.states[self.best_epoch + 1 if self.settings.keep_best else -1]
        return Autoencoder(self.widths, state[: network.parameter_count(self.widths)])

    def next_assignment(self, run_id: int) -> _TrainingJob:
        """Return the job for the next round. After the last epoch, a single job validates on all shards."""
        epoch = len(self.train_losses)
        round_order = (
            np.random.default_rng([self.settings.seed, epoch])
            .permutation(self._turns)
            .tolist()
        )
        round_ids = (
            round_order
            if epoch == self.settings.epochs
            else [round_order[self._turns_taken]]
        )
        static_args = run_id, self._holdout, self.settings, self.widths, self._stride
        return _TrainingJob(
            *static_args, round_ids, epoch, self.states[-1], self._ahead
        )

    def record(self, sums: np.ndarray) -> None:
        """Update the run from a round's totals: validation error, training error, row count and row-weighted state."""
        epoch = len(self.train_losses)
        is_training = epoch < self.settings.epochs
        self._errors, self._turns_taken = self._errors + sums[:2], self._turns_taken + 1
        if is_training and sums[2]:
            prev_state, self._state, num_params = (
                self._state,
                sums[3:] / sums[2],
                network.parameter_count(self.widths),
            )
            self._ahead = self._state.copy()
            self._ahead[:num_params] += (
                BLOCK_MOMENTUM * (self._state - prev_state)[:num_params]
            )
        if is_training and self._turns_taken < self._turns:
            return
        if epoch > 0:
            self.val_losses.append(float(self._errors[0] / self._sizes.validation))
        if is_training:
            self.train_losses.append(float(self._errors[1] / self._sizes.train))
            self.states.append(self._state)
        self._errors, self._turns_taken = np.zeros(2), 0


def _pack_shard(rows: pa.Table) -> pa.Table:
    """Serialize a shard into a single row holding its feature matrix and each input row's ``part``."""
    rows = rows.sort_by("entity_key")
    blobs = {
        "rows": [as_matrix(rows["z"]).tobytes()],
        "parts": [rows["part"].to_numpy().astype(np.uint8).tobytes()],
    }
    return pa.table(
        {
            "source": rows["source"][:1],
            "shard": rows["shard"][:1],
            **blobs,
            "turn": rows["turn"][:1],
        }
    )


def _build_shards(vectors: DataFrame, schedules: Mapping[str, Schedule]) -> DataFrame:
    shard_counts = {source: schedule.shards for source, schedule in schedules.items()}
    round_counts = {source: schedule.turns for source, schedule in schedules.items()}
    sharded_df = (
        vectors.select("source", "entity_key", "part", "z")
        .withColumn(
            "shard",
            F.pmod(
                F.xxhash64("entity_key"), literal_by_source(shard_counts).cast("bigint")
            ),
        )
        .withColumn(
            "turn", F.col("shard") % literal_by_source(round_counts).cast("bigint")
        )
    )
    return group_by_source_part(sharded_df, "shard", shard_counts).applyInArrow(
        _pack_shard, _SHARD_SCHEMA
    )


def _shuffled_batches(
    train: np.ndarray, batch_size: int, seed: Sequence[int]
) -> Iterator[np.ndarray]:
    rows = train[np.random.default_rng(seed).permutation(len(train))]
    return (
        rows[start : start + batch_size] for start in range(0, len(train), batch_size)
    )


def _train_shard(shard: dict, job: _TrainingJob) -> dict:
    """Train on one shard and return its validation error, training error, row count and row-weighted state.

    The validation error is for the previous epoch, which saves a pass. The pass after the last epoch only validates.
    """
    rows = np.frombuffer(shard["rows"]).reshape(-1, job.widths[0])
    parts = np.frombuffer(shard["parts"], np.uint8)
    is_validation = parts == job.holdout.validation
    train = rows[~is_validation & (parts != job.holdout.test)]
    validation = rows[is_validation]
    state = job.state
    train_error = 0.0
    settings = job.settings
    if job.epoch < settings.epochs:
        batches = _shuffled_batches(
            train, settings.batch_size, [settings.seed, shard["shard"], job.epoch]
        )
        state, train_error = network.adam_steps(
            state, job.widths, batches, job.stride * settings.learning_rate
        )
    val_error = network.total_error(job.state_before_epoch, job.widths, validation)
    sums = np.concatenate([[val_error, train_error, len(train)], state * len(train)])
    return {"run": job.run, "shard": shard["shard"], "sums": sums.tobytes()}


def _train_shards(
    batches: Iterable[pa.RecordBatch], jobs: Sequence[_TrainingJob]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard in batch.to_pylist():
            for job in jobs:
                if job.holdout.source == shard["source"] and shard["turn"] in job.turns:
                    yield pa.RecordBatch.from_pylist([_train_shard(shard, job)])


def _sum_results(results: pa.Table) -> pa.Table:
    sums = sum(map(np.frombuffer, results.sort_by("shard")["sums"].to_pylist()))
    return pa.table(
        {
            "run": results["run"][:1],
            "shard": results["group"][:1],
            "sums": [sums.tobytes()],
        }
    )


def _sum_over_shards(results: DataFrame, shards: int) -> dict[int, np.ndarray]:
    """Sum shard results by tree aggregation, so that no step handles more than ``FAN_IN`` results per network."""
    while shards > FAN_IN:
        grouped = results.withColumn("group", F.expr(f"shard div {FAN_IN}")).groupBy(
            "run", "group"
        )
        results = grouped.applyInArrow(_sum_results, _SUM_SCHEMA)
        shards = math.ceil(shards / FAN_IN)
    totals = {}
    for run_id, _, sums in sorted(results.collect()):
        totals[run_id] = totals.get(run_id, 0) + np.frombuffer(sums)
    return totals


def _run_training_rounds(
    trainings: Sequence[TrainingRun], shards: DataFrame, most_shards: int
) -> None:
    while jobs := [
        run.next_assignment(run_id)
        for run_id, run in enumerate(trainings)
        if not run.finished
    ]:
        round_ids = ", ".join(
            map(str, sorted({round_id for job in jobs for round_id in job.turns}))
        )
        results = shards.filter(f"turn IN ({round_ids})").mapInArrow(
            partial(_train_shards, jobs=jobs), _SUM_SCHEMA
        )
        for run_id, sums in _sum_over_shards(results, most_shards).items():
            trainings[run_id].record(sums)


def train_autoencoders(
    vectors: DataFrame,
    sizes: Mapping[str, SplitSizes],
    candidates: Sequence[AutoencoderSettings] = (AutoencoderSettings(),),
) -> list[TrainingRun]:
    """Train one network per source and candidate on ``vectors`` (source, entity_key, split, z)."""
    df = vectors.filter("split != 'test'").withColumn(
        "part", F.expr("int(split = 'validation')")
    )
    return train_on_parts(
        df,
        {source: Holdout(source, validation=1, test=2) for source in sizes},
        sizes,
        candidates,
    )


def train_on_parts(
    rows: DataFrame,
    holdouts: Mapping[str, Holdout],
    sizes: Mapping[str, SplitSizes],
    candidates: Sequence[AutoencoderSettings],
) -> list[TrainingRun]:
    """Train one network per named holdout and candidate on ``rows`` (source, entity_key, z, and ``part`` < 256).

    The input is shuffled and materialized once, then shared by all networks, such as those in a cross-validation.
    """
    spark = rows.sparkSession
    shard_rows = min(settings.shard_rows for settings in candidates)
    max_train_rows = {
        holdouts[name].source: sizes[name].train
        for name in sorted(sizes, key=sizes.get)
    }
    schedules = {
        source: Schedule.of(train_rows, shard_rows)
        for source, train_rows in max_train_rows.items()
    }
    shards = store(
        _build_shards(rows, schedules),
        new_scratch_path(spark, "shards"),
        partition_by=["turn"],
    )
    trainings = [
        TrainingRun(name, settings, sizes[name], schedules[holdout.source], holdout)
        for name, holdout in holdouts.items()
        for settings in candidates
    ]
    run_rounds = partial(
        _run_training_rounds, shards=shards, most_shards=max(schedules.values()).shards
    )
    concurrently(
        spark,
        *(
            partial(run_rounds, trainings[i :: len(candidates)])
            for i in range(len(candidates))
        ),
    )
    return trainings


def reconstruction_error(models: Mapping[str, Autoencoder]) -> Column:
    """Return the mean squared error between each row's ``z`` and its reconstruction by the source's model."""

    def compute_errors(source: str, rows: np.ndarray) -> pa.Array:
        return pa.array(
            network.reconstruct(models[source].parameters, models[source].widths, rows)[
                1
            ]
        )

    return apply_per_source(compute_errors, "double")


def with_reconstruction(
    vectors: DataFrame, models: Mapping[str, Autoencoder]
) -> DataFrame:
    """Add the network's output ``reconstruction`` and its error ``ae_err``."""

    def reconstruct_batch(source: str, rows: np.ndarray) -> pa.Array:
        reconstructed, errors = network.reconstruct(
            models[source].parameters, models[source].widths, rows
        )
        return pa.StructArray.from_arrays(
            [as_lists(reconstructed), pa.array(errors)], ["reconstruction", "ae_err"]
        )

    output = apply_per_source(
        reconstruct_batch, "reconstruction array<double>, ae_err double"
    )
    return vectors.withColumn("output", output).select(*vectors.columns, "output.*")


def weights_table(spark: SparkSession, models: Mapping[str, Autoencoder]) -> DataFrame:
    """Return one row per source, layer (1-based) and output unit, with the unit's weights and bias."""
    rows = [
        (source, layer, unit, weights[:, unit].tolist(), bias)
        for source, model in models.items()
        for layer, (weights, biases) in enumerate(
            network.layers(model.parameters, model.widths), start=1
        )
        for unit, bias in enumerate(biases)
    ]
    return small_table(
        spark,
        rows,
        "source string, layer int, unit int, weights array<double>, bias double",
    )


def history_table(spark: SparkSession, trainings: Iterable[TrainingRun]) -> DataFrame:
    """Return the losses per epoch; ``is_best`` marks the first epoch with the lowest validation loss."""
    rows = [
        (run.source, epoch, *losses, epoch == run.best_epoch)
        for run in trainings
        for epoch, losses in enumerate(
            zip(run.train_losses, run.val_losses, strict=True)
        )
    ]
    return small_table(
        spark,
        rows,
        "source string, epoch int, train_loss double, val_loss double, is_best boolean",
    )
