"""Bundle each source's fitted components into a detector that can be saved, loaded and used for scoring."""

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from weekwatch.models.autoencoder import Autoencoder, reconstruction_error
from weekwatch.models.forest import Forest, with_isolation
from weekwatch.operators.scaling import Scaling, standardize_features
from weekwatch.operators.scoring import with_flag
from weekwatch.session import small_table
from weekwatch.storage.tables import BatchTable

_SCHEMA = (
    "source string, means array<double>, deviations array<double>, widths array<int>, parameters array<double>, "
    "threshold double, trees int, sizes array<int>, features array<int>, cuts array<double>"
)


class Detector(NamedTuple):
    """One source's fitted scaling, models and alert threshold."""

    scaling: Scaling
    autoencoder: Autoencoder
    threshold: float
    forest: Forest


class ModelStore:
    """Versioned detector storage, one Parquet row per source. Each save adds a version; ``load`` reads the latest."""

    def __init__(self, spark: SparkSession, folder: str):
        self._table = BatchTable(spark, folder, _SCHEMA)

    def versions(self) -> list[str]:
        """Return the names of the saved versions, oldest first."""
        return self._table.labels()

    def save(self, detectors: Mapping[str, Detector]) -> None:
        """Atomically save ``detectors`` as the next version."""
        rows = [
            (
                source,
                scaling.means,
                scaling.deviations,
                *network,
                threshold,
                len(forest.sizes),
                *map(np.ravel, forest),
            )
            for source, (scaling, network, threshold, forest) in detectors.items()
        ]
        self._table.append(
            small_table(self._table.spark, rows, _SCHEMA),
            f"v{len(self.versions()) + 1}",
        )

    def load(self) -> dict[str, Detector]:
        """Load the latest version's detectors, keyed by source."""
        latest = self._table.batches()[-1:]
        if not latest:
            raise FileNotFoundError(f"No models have been saved in {self._table.path}.")
        detectors_pdf = self._table.scan(latest).toArrow().to_pandas()
        return {
            row.source: Detector(
                Scaling(tuple(row.means.tolist()), tuple(row.deviations.tolist())),
                Autoencoder(tuple(row.widths.tolist()), row.parameters),
                row.threshold,
                Forest(
                    *(
                        values.reshape(row.trees, -1)
                        for values in (row.sizes, row.features, row.cuts)
                    )
                ),
            )
            for row in detectors_pdf.itertuples()
        }


def score_profiles(profiles: DataFrame, detectors: Mapping[str, Detector]) -> DataFrame:
    """Add z, ae_err, threshold, ae_flag, mean_path and iso_raw. Each row is scored independently."""
    scalings, networks, thresholds, forests = (
        dict(zip(detectors, components, strict=True))
        for components in zip(*detectors.values(), strict=True)
    )
    vectors = profiles.where(profiles["source"].isin(*detectors)).withColumn(
        "z", standardize_features(scalings)
    )
    scored_df = vectors.withColumn("ae_err", reconstruction_error(networks))
    return with_flag(with_isolation(scored_df, forests), thresholds)
