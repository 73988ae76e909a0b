"""A t-SNE map that can be applied to new rows.

t-SNE only embeds the rows it was fitted on. This module runs it on a sample (the landmarks) and
trains a regression model from their vectors to their coordinates. That model can then embed any
number of rows independently of each other.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skerry.functions.places import WEIGHT_RULES, WeightRule, weighted_centroid
from skerry.numerics.tree import MAX_DEPTH
from skerry.numerics.tsne import Check, TsneSettings
from skerry.operators.embedding import embed
from skerry.operators.landmarks import Landmarks
from skerry.operators.trees import BINS, CoordinateTrees
from skerry.operators.vectors import compact
from skerry.runtime import materialize
from skerry.sources.outputs import Outputs

ESTIMATORS = ("knn", "tree")


@dataclass(frozen=True)
class MapConfig:
    """Configuration for fitting a map. The 'tree' estimator predicts faster; 'knn' is more accurate.

    `k` and `weights` apply to 'knn'; `max_depth`, `min_leaf` and `bins` apply to 'tree'.
    """

    settings: TsneSettings = TsneSettings()
    estimator: str = "tree"
    k: int = 5
    weights: str = "distance"
    max_depth: int = MAX_DEPTH
    min_leaf: int = 2
    bins: int = BINS

    def __post_init__(self):
        if self.estimator not in ESTIMATORS:
            raise ValueError(
                f"estimator must be one of {ESTIMATORS}, not {self.estimator!r}"
            )
        if self.weights not in WEIGHT_RULES:
            raise ValueError(
                f"weights must be one of {list(WEIGHT_RULES)}, not {self.weights!r}"
            )

    def fit(self, vectors: DataFrame) -> FittedMap:
        """Fit a map using `vectors` as landmarks; their coordinates are in the result's `landmarks`."""
        vectors = vectors.select("id", "vector")
        vectors = materialize(compact(vectors) if self.estimator == "knn" else vectors)
        coordinates, checks = embed(vectors, self.settings)
        landmarks = materialize(vectors.join(coordinates, "id"))
        if self.estimator == "knn" or landmarks.isEmpty():
            return FittedMap(self, landmarks, None, checks)
        trees = CoordinateTrees.fit(
            landmarks, self.max_depth, self.min_leaf, self.bins, self.settings.axes
        )
        return FittedMap(self, landmarks, trees, checks)


@dataclass
class FittedMap:
    """A map's config (`recipe`), its `landmarks` (id, vector and a column per axis) and any trees fitted to them."""

    recipe: MapConfig
    landmarks: DataFrame
    trees: CoordinateTrees | None = None
    checks: list[Check] = field(default_factory=list)

    def transform(
        self, vectors: DataFrame, weights: WeightRule | None = None
    ) -> DataFrame:
        """Replace each row's `vector` with one coordinate column per axis.

        `weights` overrides the configured weighting of the nearest landmarks.
        """
        axes = self.recipe.settings.axes
        if self.trees:
            return self.trees.predict(vectors).withColumnsRenamed(
                {f"predicted_{axis}": axis for axis in axes}
            )
        knn = Landmarks(compact(self.landmarks)).nearest(vectors, self.recipe.k)
        embedded = knn.withColumn(
            "place",
            weighted_centroid(
                F.col("neighbours"), weights or self.recipe.weights, axes
            ),
        )
        return embedded.select(*knn.drop("neighbours").columns, "place.*")

    def save(self, outputs: Outputs) -> None:
        """Save the map. The `map` table holds the full config and the artifact paths, and is written last."""
        trees_dir = ""
        if self.trees:
            trees_dir = f"trees/{uuid.uuid4().hex}"
            self.trees.save(outputs.spark, f"{outputs.folder}/{trees_dir}")
        version = outputs.table("landmarks").write(self.landmarks).rsplit("/", 1)[1]
        outputs.report(
            "map",
            landmarks=f"landmarks/{version}",
            trees=trees_dir,
            recipe=json.dumps(asdict(self.recipe)),
        )

    @classmethod
    def load(cls, outputs: Outputs) -> FittedMap:
        manifest = outputs.table("map").read().first()
        options = json.loads(manifest.recipe)
        config = MapConfig(TsneSettings(**options.pop("settings")), **options)
        trees = None
        if manifest.trees:
            trees = CoordinateTrees.load(
                outputs.spark,
                f"{outputs.folder}/{manifest.trees}",
                config.settings.axes,
            )
        return cls(
            config,
            outputs.spark.read.parquet(f"{outputs.folder}/{manifest.landmarks}"),
            trees,
        )
