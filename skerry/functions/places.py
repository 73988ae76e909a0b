"""Interpolate a row's map coordinates from those of its nearest neighbours."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

WeightRule = Callable[[Column], Column]


def _inverse_distance_weight(distance: Column) -> Column:
    return F.coalesce(F.try_divide(F.lit(1.0), distance), F.lit(math.inf))


WEIGHT_RULES: dict[str, WeightRule] = {
    "distance": _inverse_distance_weight,
    "uniform": lambda _: F.lit(1.0),
}


def neighbour_weights(neighbours: Column, weights: str | WeightRule) -> Column:
    """Compute each neighbour's weight using a named rule or a function that maps distance to weight.

    Neighbours with infinite weight, such as exact matches under 'distance', share all weight equally.
    """
    if not callable(weights) and weights not in WEIGHT_RULES:
        raise ValueError(
            f"weights must be a function or one of {list(WEIGHT_RULES)}, not {weights!r}"
        )
    weight_fn = weights if callable(weights) else WEIGHT_RULES[weights]
    distances = neighbours["distance"]
    return F.when(
        F.exists(distances, lambda distance: weight_fn(distance) == math.inf),
        F.transform(
            distances, lambda distance: (weight_fn(distance) == math.inf).cast("double")
        ),
    ).otherwise(F.transform(distances, weight_fn))


def weighted_centroid(
    neighbours: Column,
    weights: str | WeightRule = "distance",
    axes: Sequence[str] = "xy",
) -> Column:
    """Average the neighbours' coordinates using `neighbour_weights`, returning a struct with one field per axis."""

    def build_terms(neighbour: Column, weight: Column) -> Column:
        return F.array(*[weight * neighbour[axis] for axis in axes], weight)

    def add_terms(acc: Column, terms: Column) -> Column:
        return F.zip_with(acc, terms, lambda left, right: left + right)

    def normalise(sums: Column) -> Column:
        return F.struct(
            *[
                F.try_divide(sums[index], sums[len(axes)]).alias(axis)
                for index, axis in enumerate(axes)
            ]
        )

    weighted_terms = F.zip_with(
        neighbours, neighbour_weights(neighbours, weights), build_terms
    )
    return F.aggregate(
        weighted_terms, F.array_repeat(F.lit(0.0), len(axes) + 1), add_terms, normalise
    )
