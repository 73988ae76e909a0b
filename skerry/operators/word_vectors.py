"""Token vectors from co-occurrence counts.

Each token is represented by its positive pointwise mutual information (PPMI) with each neighbour
at each offset. This sparse, high-dimensional representation is projected to a short vector by
signed feature hashing, which approximately preserves angles. Every step is a join or an aggregation,
so unlike with word2vec no machine has to hold the vocabulary.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skerry.functions.chance import random_bucket
from skerry.operators.corpus import each_token
from skerry.operators.joins import Lookup
from skerry.runtime import materialize

CONTEXT_RADIUS = 2


def _count_cooccurrences(chunks: DataFrame) -> DataFrame:
    """Count co-occurrences by `token`, `neighbour` and signed `offset`, in both directions."""
    gap = F.col("gap")
    pairs = (
        each_token(chunks, 1)
        .withColumn(
            "gap", F.explode(F.sequence(F.lit(1), F.least("at", F.lit(CONTEXT_RADIUS))))
        )
        .groupBy("token", F.get("tokens", F.col("at") - gap).alias("earlier"), "gap")
        .count()
    )
    symmetric_pairs = F.array(
        F.struct("token", F.col("earlier").alias("neighbour"), (-gap).alias("offset")),
        F.struct(
            F.col("earlier").alias("token"),
            F.col("token").alias("neighbour"),
            gap.alias("offset"),
        ),
    )
    return pairs.select(F.inline(symmetric_pairs), "count")


def token_vectors(
    chunks: DataFrame, counts: DataFrame, dimensions: int, seed: int
) -> DataFrame:
    """Add a unit `vector` to the token `counts`, computed from chunks that overlap by `CONTEXT_RADIUS` tokens.

    Tokens with no neighbours get the zero vector.
    """
    counts = materialize(counts)
    total = float(counts.agg(F.sum("occurrences")).first()[0] or 0)
    neighbour_counts = Lookup(
        counts.toDF("neighbour", "neighbour_occurrences"), ["neighbour"]
    )
    pairs = neighbour_counts.attach(
        Lookup(counts, ["token"]).attach(_count_cooccurrences(chunks))
    )
    expected = F.col("occurrences") / total * F.col("neighbour_occurrences")
    # log1p is a smooth alternative to clipping PMI at zero. sqrt(count) stops chance co-occurrences of
    # rare tokens from outweighing frequent pairs. Closer neighbours are more informative, so weigh more.
    weight = F.log1p(F.col("count") / expected) * F.sqrt("count") / F.abs("offset")
    bucket = random_bucket(2 * dimensions, seed, "projection", "neighbour", "offset")
    sparse_vectors = (
        pairs.groupBy("token", (bucket % dimensions).alias("dimension"))
        .agg(
            F.sum(F.when(bucket < dimensions, weight).otherwise(-weight)).alias("value")
        )
        .groupBy("token")
        .agg(F.collect_list(F.struct("dimension", "value")).alias("entries"))
    )

    @F.pandas_udf("array<float>")
    def to_unit_vectors(indices: pd.Series, values: pd.Series) -> pd.Series:
        vectors = np.zeros((len(indices), dimensions))
        for vector, row_indices, row_values in zip(vectors, indices, values):
            if row_indices is not None:
                vector[row_indices] = row_values
        norms = np.linalg.norm(vectors, axis=1, keepdims=True)
        return pd.Series(
            list((vectors / np.where(norms > 0, norms, 1)).astype(np.float32))
        )

    return counts.join(sparse_vectors, "token", "left").select(
        "token",
        "occurrences",
        to_unit_vectors("entries.dimension", "entries.value").alias("vector"),
    )
