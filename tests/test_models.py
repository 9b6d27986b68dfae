"""Tests for the autoencoder, isolation forest and peer groups: numerical correctness, quality and reproducibility."""

import math
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.helpers import rows_of
from weekwatch.catalog import FEATURES, SOURCES
from weekwatch.models import autoencoder, forest, network, peers
from weekwatch.models.autoencoder import AutoencoderSettings
from weekwatch.models.detector import ModelStore, score_profiles
from weekwatch.models.vectors import as_matrix
from weekwatch.operators.scoring import calibrate, flag_scores
from weekwatch.operators.splitting import SplitSizes
from weekwatch.plans import diagnostics, training
from weekwatch.plans.features import prepare_features_from_logs
from weekwatch.session import small_table
from weekwatch.sources.tables import read_logs


@pytest.fixture(scope="module")
def features(spark, large_dir):
    return prepare_features_from_logs(read_logs(spark, large_dir))


@pytest.fixture(scope="module")
def vectors(features) -> pd.DataFrame:
    return (
        features.vectors.toArrow()
        .to_pandas()
        .set_index(["source", "entity_key"])
        .sort_index()
    )


@pytest.fixture(scope="module")
def trainings(features):
    return autoencoder.train_autoencoders(features.vectors, features.sizes)


@pytest.fixture(scope="module")
def reconstructions(features):
    return training.autoencoder_scores(features)


def feature_matrix(vectors: pd.DataFrame, source: str, split: str) -> np.ndarray:
    source_vectors = vectors.loc[source]
    return np.stack(source_vectors.z[source_vectors.split == split])


def reorder_features(features):
    return replace(
        features,
        vectors=features.vectors.repartition(5).sortWithinPartitions(
            F.desc("entity_key")
        ),
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    widths = (3, 5, 2, 5, 3)
    parameters = rng.normal(size=network.parameter_count(widths))
    rows = rng.normal(size=(20, 3))

    def compute_loss(values: np.ndarray) -> float:
        return network.reconstruct(values, widths, rows)[1].mean()

    numerical_gradient = [
        (compute_loss(parameters + step) - compute_loss(parameters - step)) / 2e-6
        for step in 1e-6 * np.eye(len(parameters))
    ]
    loss, gradient = network.error_and_gradient(parameters, widths, rows)
    assert [loss, *gradient] == pytest.approx(
        [compute_loss(parameters), *numerical_gradient], abs=1e-5
    )


def test_first_adam_step_size_equals_learning_rate():
    rng = np.random.default_rng(0)
    widths = (3, 16, 8, 16, 3)
    state = network.initial_state(widths, rng)
    rows = rng.normal(size=(50, 3))
    gradient = network.error_and_gradient(state, widths, rows)[1]
    update = (network.adam_steps(state, widths, [rows], 1e-3)[0] - state)[
        : len(gradient)
    ]
    assert update == pytest.approx(-1e-3 * gradient / (np.abs(gradient) + 1e-8))


def test_reconstruction_error_is_independent_of_batching(trainings, vectors):
    widths, parameters = trainings[0].model
    rows = feature_matrix(vectors, "host", "test")[:101]
    single_row_errors = [
        network.reconstruct(parameters, widths, row[None])[1][0] for row in rows
    ]
    assert (
        network.reconstruct(parameters, widths, rows)[1].tolist() == single_row_errors
    )


def test_training_halves_error_and_keeps_best_epoch(spark, trainings, vectors):
    history = autoencoder.history_table(spark, trainings).toPandas()
    assert [len(run.model.parameters) for run in trainings] == [665, 494, 395]
    for run in trainings:
        train, validation = (
            feature_matrix(vectors, run.source, split)
            for split in ("train", "validation")
        )
        source_history = history[history.source == run.source]
        assert source_history.epoch.tolist() == list(range(15))
        assert source_history.train_loss.iloc[-1] < source_history.train_loss.iloc[0]
        assert (
            network.reconstruct(run.model.parameters, run.widths, train)[1].mean()
            < np.square(train).mean() / 2
        )
        best_loss = network.reconstruct(run.model.parameters, run.widths, validation)[
            1
        ].mean()
        assert (
            source_history.val_loss[source_history.is_best].tolist()
            == [source_history.val_loss.min()]
            == pytest.approx([best_loss])
        )


def test_keeps_earlier_epoch_when_validation_loss_worsens(features):
    high_lr_settings = AutoencoderSettings(learning_rate=0.5)
    candidates = [high_lr_settings, replace(high_lr_settings, keep_best=False)]
    best, last = autoencoder.train_autoencoders(
        features.vectors, features.sizes, candidates
    )[:2]
    assert best.best_epoch < 14
    assert (best.model.parameters == best.states[best.best_epoch + 1][:665]).all()
    assert (last.model.parameters == best.states[-1][:665]).all()


def test_shard_averaging_reduces_error_and_is_independent_of_partitioning(
    features, vectors, monkeypatch
):
    monkeypatch.setattr("weekwatch.models.autoencoder.FAN_IN", 3)
    monkeypatch.setattr("weekwatch.models.autoencoder.TURNS_PER_DOUBLING", 1)
    settings = AutoencoderSettings(shard_rows=2_000, batch_size=32, epochs=4)
    runs, reordered_runs = (
        autoencoder.train_autoencoders(inputs.vectors, inputs.sizes, [settings])
        for inputs in (features, reorder_features(features))
    )
    for run, reordered_run in zip(runs, reordered_runs, strict=True):
        assert (run.model.parameters == reordered_run.model.parameters).all()
        validation = feature_matrix(vectors, run.source, "validation")
        error = network.reconstruct(run.model.parameters, run.widths, validation)[
            1
        ].mean()
        assert error == pytest.approx(min(run.val_losses))
        assert error < np.square(validation).mean() / 2


def sequential_loss(
    train: np.ndarray, validation: np.ndarray, settings: AutoencoderSettings
) -> float:
    rng = np.random.default_rng(settings.seed)
    widths = settings.widths(train.shape[1])
    losses = []
    state = network.initial_state(widths, rng)
    for _ in range(settings.epochs):
        batches = np.split(rng.permutation(train), range(256, len(train), 256))
        state, _ = network.adam_steps(state, widths, batches, settings.learning_rate)
        losses.append(network.total_error(state, widths, validation) / len(validation))
    return min(losses)


def test_two_shard_loss_is_comparable_to_sequential_for_every_source(features, vectors):
    candidates = [AutoencoderSettings(seed=seed) for seed in (1, 2, 42)]
    runs = autoencoder.train_autoencoders(features.vectors, features.sizes, candidates)
    for source in features.sizes:
        splits = [
            feature_matrix(vectors, source, split) for split in ("train", "validation")
        ]
        baseline_loss = np.median(
            [sequential_loss(*splits, settings) for settings in candidates]
        )
        assert (
            np.median([min(run.val_losses) for run in runs if run.source == source])
            < 2 * baseline_loss
        )


def test_multi_shard_loss_is_comparable_to_sequential(spark):
    num_train, num_validation = 293_216, 10_000
    df = spark.range(0, num_train + num_validation, numPartitions=4).selectExpr(
        "id", "randn(1) AS a", "exp(randn(2) / 2) AS b"
    )
    df = df.selectExpr(
        "'mail' AS source",
        "string(id) AS entity_key",
        f"IF(id < {num_train}, 'train', 'validation') AS split",
        "array(a, b - 1, (a * b + randn(3) / 4) / 2) AS z",
    )

    splits = (
        df.where(f"split = '{split}'").toArrow()["z"]
        for split in ("train", "validation")
    )
    train, validation = map(as_matrix, splits)

    candidates = [AutoencoderSettings(seed=seed, bottleneck=2) for seed in (1, 2, 3)]
    assert autoencoder.Schedule.of(num_train, candidates[0].shard_rows) == (9, 3)
    runs = autoencoder.train_autoencoders(
        df, {"mail": SplitSizes(num_train, num_validation, 0)}, candidates
    )
    baseline_loss = np.median(
        [sequential_loss(train, validation, settings) for settings in candidates]
    )
    assert np.median([min(run.val_losses) for run in runs]) < 2 * baseline_loss


def test_every_round_has_multiple_shards_of_bounded_size():
    for num_rows in (8, 10_000, 131_073, 10**6, 10**10):
        shards, rounds = autoencoder.Schedule.of(num_rows, 32_768)
        assert (
            shards % rounds == 0
            and shards // rounds >= 2
            and num_rows / shards <= 32_768
        )


def test_rounds_per_epoch_is_monotonic_in_shard_count():
    rounds = [
        autoencoder.rounds_per_epoch(shards)
        for shards in (1, 2, 20, 100, 10_000, 1_000_000)
    ]
    assert rounds == [1, 2, 20, 28, 56, 80]


@pytest.mark.parametrize(
    ("heavy_rows", "shard_rows", "batch_size"), [(3, 1_000, 32), (1, 40_000, 2_048)]
)
def test_training_fits_rare_extreme_outliers(
    spark, monkeypatch, heavy_rows, shard_rows, batch_size
):
    monkeypatch.setattr("weekwatch.models.autoencoder.TURNS_PER_DOUBLING", 1)
    raw = np.random.default_rng(0).normal(size=(41_000, 3))
    raw[:heavy_rows] = 5_000
    z = (raw - raw.mean(axis=0)) / raw.std(axis=0)
    rows = [
        ("mail", str(n), "train" if n < 40_000 else "validation", vector)
        for n, vector in enumerate(z)
    ]
    df = small_table(
        spark, rows, "source string, entity_key string, split string, z array<double>"
    )
    settings = AutoencoderSettings(
        shard_rows=shard_rows, batch_size=batch_size, keep_best=False
    )
    (run,) = autoencoder.train_autoencoders(
        df, {"mail": SplitSizes(40_000, 1_000, 0)}, [settings]
    )
    assert network.reconstruct(run.model.parameters, run.widths, z)[1].mean() < 0.5


def test_autoencoder_scores_match_exported_weights(spark, trainings, reconstructions):
    weights = autoencoder.weights_table(
        spark, {run.source: run.model for run in trainings}
    ).toPandas()
    for source, scores in reconstructions.toPandas().groupby("source"):
        activations = z = np.stack(scores.z)
        for layer, units in (
            weights[weights.source == source].sort_values("unit").groupby("layer")
        ):
            activations = (
                activations @ np.stack(units.weights).T + units.bias.to_numpy()
            )
            activations = np.maximum(activations, 0) if layer < 4 else activations
        assert np.allclose(np.stack(scores.reconstruction), activations)
        assert np.allclose(scores.ae_err, np.square(activations - z).mean(axis=1))
        validation, test = (
            scores[scores.split == split] for split in ("validation", "test")
        )
        assert np.allclose(scores.threshold, np.percentile(validation.ae_err, 95))
        assert validation.ae_flag.isna().all()
        assert (test.ae_flag == (test.ae_err > test.threshold)).all()


def test_attribution_decomposes_error_by_feature(reconstructions):
    attributions = defaultdict(list)
    for row in diagnostics.error_attribution(reconstructions).collect():
        attributions[row.source, row.entity_key].append(row)
    for scored in reconstructions.where("split = 'test'").collect():
        ranked = sorted(
            attributions.pop((scored.source, scored.entity_key)),
            key=lambda row: row.place,
        )
        squared_errors = np.array([(row.reconstruction - row.z) ** 2 for row in ranked])
        assert [row.place for row in ranked] == list(range(1, len(scored.z) + 1))
        assert {row.feature: row.raw_value for row in ranked} == {
            name: scored[name] for name in FEATURES[scored.source]
        }
        assert np.allclose(
            [row.share for row in ranked],
            np.sort(squared_errors)[::-1] / squared_errors.sum(),
        )
        assert math.isclose(squared_errors.mean(), scored.ae_err)
    assert not attributions


def test_bottleneck_search_matches_default_network(
    features, trainings, reconstructions
):
    results = {
        (row.source, row.bottleneck): row
        for row in diagnostics.bottleneck_search(features).collect()
    }
    assert sorted(results) == sorted(
        (source, width) for source in SOURCES for width in (1, 2, 4, 8)
    )
    for run in trainings:
        wide = results[run.source, 8]
        narrow = results[run.source, 1]
        test_df = reconstructions.where(f"source = '{run.source}' AND split = 'test'")
        totals = test_df.selectExpr(
            "max(threshold)", "count(*)", "sum(ae_flag)"
        ).first()
        assert (wide.best_epoch, wide.val_loss) == (run.best_epoch, min(run.val_losses))
        assert (wide.threshold, wide.test_rows, wide.flagged) == totals
        assert (
            narrow.shared_flags
            <= min(narrow.flagged, wide.flagged)
            <= wide.shared_flags
        )
        assert narrow.parameters < wide.parameters


@pytest.mark.parametrize("tables", ["tiny_dir", "large_dir"])
def test_trees_are_well_formed(spark, request, tables):
    features = prepare_features_from_logs(
        read_logs(spark, request.getfixturevalue(tables))
    )
    rows = rows_of(
        forest.node_table(forest.grow_forests(features.vectors, features.sizes))
    )
    nodes = {row[:3]: row[3:] for row in rows}
    assert Counter(source for source, _, node in nodes if node == 0) == dict.fromkeys(
        SOURCES, 200
    )
    for source, tree, node, depth, size, feature, threshold, left, right in rows:
        sample_size = min(256, features.sizes[source].train)
        assert node > 0 or (depth, size) == (0, sample_size)
        if feature is None:
            assert (threshold, left, right) == (None, None, None)
        else:
            children = [nodes[source, tree, child] for child in (left, right)]
            assert 0 <= feature < len(FEATURES[source])
            assert depth < math.ceil(math.log2(sample_size))
            assert [child[0] for child in children] == [depth + 1] * 2
            assert sum(child[1] for child in children) == size


def test_nodes_split_until_rows_are_identical_or_max_depth():
    rng = np.random.default_rng(0)
    samples = np.concatenate(
        [rng.integers(0, 3, (30, 50, 2)), np.ones((30, 50, 1))], axis=2
    )
    trees = forest.grow_trees(samples, rng)

    def check_subtree(tree: int, node: int, rows: np.ndarray, depth: int) -> None:
        feature = trees.features[tree, node]
        threshold = trees.cuts[tree, node]
        assert trees.sizes[tree, node] == len(rows)
        assert (feature == -1) == (depth == 6 or (rows == rows[0]).all())
        if feature != -1:
            assert rows[:, feature].min() <= threshold < rows[:, feature].max()
            check_subtree(
                tree, 2 * node + 1, rows[rows[:, feature] <= threshold], depth + 1
            )
            check_subtree(
                tree, 2 * node + 2, rows[rows[:, feature] > threshold], depth + 1
            )

    for tree, rows in enumerate(samples):
        check_subtree(tree, 0, rows, 0)


def test_forest_scores_match_exported_trees(features, vectors):
    def average_path_length(size: int) -> float:
        return (
            size - 1
            if size <= 2
            else 2 * (math.log(size - 1) + 0.5772156649) - 2 * (size - 1) / size
        )

    def path_length(source: str, tree: int, z: np.ndarray, node: int = 0) -> float:
        depth, size, feature, threshold, left, right = nodes[source, tree, node]
        if feature is None:
            return depth + average_path_length(size)
        return path_length(source, tree, z, left if z[feature] <= threshold else right)

    reordered = reorder_features(features)
    nodes = {
        row[:3]: row[3:]
        for row in rows_of(
            forest.node_table(forest.grow_forests(reordered.vectors, reordered.sizes))
        )
    }
    scores = (
        training.compute_forest_scores(features)
        .toPandas()
        .join(vectors.z, on=["source", "entity_key"])
    )
    for source, group in scores.groupby("source"):
        assert len(group) == features.sizes[source].test
        for row in group.head(100).itertuples():
            assert row.mean_path == pytest.approx(
                np.mean([path_length(source, tree, row.z) for tree in range(200)])
            )
        assert np.allclose(
            group.iso_raw, 2 ** (-group.mean_path / average_path_length(256)) - 0.5
        )
        assert np.allclose(
            group.iso,
            (group.iso_raw - group.iso_raw.min()) / (np.ptp(group.iso_raw) + 1e-9),
        )
        assert (
            group.iso.rank().corr(group.z.map(lambda z: np.square(z).mean()).rank())
            > 0.3
        )


def test_score_table_matches_join_of_both_model_outputs(features, reconstructions):
    raw_scores = training.train_and_score(features)
    expected_df = reconstructions.join(
        training.compute_forest_scores(features), ["source", "entity_key"]
    )
    scores = flag_scores(raw_scores, calibrate(raw_scores))
    assert sorted(rows_of(scores)) == sorted(
        rows_of(expected_df.select(scores.columns))
    )


def test_reloaded_models_reproduce_scores_and_detect_injected_anomaly(
    spark, features, tmp_path
):
    detectors = training.fit_detectors(features)
    store = ModelStore(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        store.load()
    store.save({"mail": detectors["mail"]})
    store.save(detectors)

    test_df = features.vectors.where("source = 'host' AND split = 'test'")
    extreme_values = {
        "unique_pcs": 40,
        "offhour_logons": 90,
        "file_ops": 900,
        "bytes_total": 10**11,
        "usb_mounts": 50,
    }
    anomaly_df = test_df.limit(1).withColumns(
        {"entity_key": F.lit("planted")}
        | {k: F.lit(v) for k, v in extreme_values.items()}
    )
    before, after = (
        score_profiles(test_df.union(anomaly_df), models)
        .toPandas()
        .set_index("entity_key")
        .sort_index()
        for models in (detectors, store.load())
    )
    assert before[["ae_err", "threshold", "iso_raw"]].equals(
        after[["ae_err", "threshold", "iso_raw"]]
    )
    assert after.ae_err.idxmax() == "planted"
    assert after.iso_raw["planted"] > after.iso_raw.quantile(0.99)


def best_kmeans_cost(rows: np.ndarray, n_init: int = 10) -> float:
    def squared_distances(centers) -> np.ndarray:
        return np.stack([np.square(rows - center).sum(axis=1) for center in centers])

    rng, costs = np.random.default_rng(0), []
    for _ in range(n_init):
        centers, labels = [rng.choice(rows)], None
        while len(centers) < 8:
            centers.append(
                rng.choice(
                    rows,
                    p=(min_sq_dist := squared_distances(centers).min(axis=0))
                    / min_sq_dist.sum(),
                )
            )
        while not np.array_equal(
            labels, labels := squared_distances(centers).argmin(axis=0)
        ):
            centers = [
                rows[labels == label].mean(axis=0) for label in np.unique(labels)
            ]
        costs.append(squared_distances(centers).min(axis=0).sum())
    return min(costs)


def test_peer_groups_are_compact_consistent_and_deterministic(features):
    groups_df, reordered_groups_df = (
        peers.peer_groups(inputs.vectors.where("source = 'host'"))
        for inputs in (features, reorder_features(features))
    )
    assert sorted(rows_of(groups_df)) == sorted(rows_of(reordered_groups_df))
    assignments = groups_df.toPandas()
    z = np.stack(assignments.z)
    centers = np.unique(np.stack(assignments.center), axis=0)
    assert len(centers) == assignments.peer_group.nunique() <= 8
    assert np.allclose(
        assignments.distance, np.linalg.norm(z - np.stack(assignments.center), axis=1)
    )
    assert np.allclose(
        assignments.distance, np.linalg.norm(z[:, None] - centers, axis=2).min(axis=1)
    )
    for _, members in assignments.groupby("peer_group"):
        assert (members.group_size == len(members)).all()
        assert (
            np.linalg.norm(np.stack(members.z).mean(axis=0) - members.center.iloc[0])
            < 0.1
        )
    assert np.square(assignments.distance).sum() < 1.1 * best_kmeans_cost(z)


def test_peer_groups_handle_fewer_distinct_rows_than_groups(spark):
    df = small_table(
        spark,
        [("host", str(n), [n % 2 * 2.0 - 1, 0.0]) for n in range(6)],
        "source string, entity_key string, z array<double>",
    )
    assert Counter(rows_of(peers.peer_groups(df).select("group_size", "distance"))) == {
        (3, 0.0): 6
    }
