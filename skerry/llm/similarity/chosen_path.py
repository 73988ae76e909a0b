"""Chosen Path set similarity search (Christiani, Pagh and Sivertsen, 2018).

Each run starts with all sets in one bucket. A bucket samples `1 / threshold` token positions on
average and splits into one child per token value at those positions, so a similar pair is expected
to collide in one child, and a dissimilar pair in fewer. Small buckets are compared by brute force
on their sketches; large ones are split recursively. Runs are repeated until, given the depths they
reached, a pair at the threshold is found with the target recall.

Candidate pairs are never materialized. Each set has a *label*, the smallest node ID it is known to
be connected to, and comparisons only lower labels; buckets with a single label are pruned. Two
rules prevent large buckets from being split indefinitely:

- A dense bucket (large, with high mean similarity) would barely shrink when split. It becomes one
  neighbourhood, which the verification stage compares exactly.
- A set that is in only a few large buckets after the first split, e.g. due to shared boilerplate,
  is pruned early: a true match would also have collided with it in one of its many small buckets.
"""

from __future__ import annotations

import itertools
import logging
import math
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skerry.functions.chance import random_bucket, random_key, uniform
from skerry.llm.batches import rebatch_by_key
from skerry.llm.similarity.components import local_roots
from skerry.llm.similarity.shingles import SAMPLES
from skerry.operators.joins import Lookup, attach
from skerry.runtime import ScratchSpace, compact

SMALL_BUCKET = 256
# A bucket is dense if its mean similarity is at least this fraction of the threshold.
DENSE_SHARE = 0.625
# Depth assumed when choosing the initial number of runs. More runs are added if the search goes deeper.
USUAL_DEPTH = 12
# Fractions of the false negative budget allocated to sketch comparison and early pruning.
SKETCH_MISSES, LEAVING_MISSES = 0.1, 0.1
COMPARISON_SCHEMA = "node BIGINT, label BIGINT, path BIGINT, density DOUBLE"

log = logging.getLogger("skerry")


def _binomial_pmf(trials: int, probability: float) -> np.ndarray:
    """Return the binomial probabilities of 0 to `trials` successes."""
    return reduce(np.convolve, [[1 - probability, probability]] * trials, np.ones(1))


class RecallModel:
    """Models the false negative rate for a pair exactly at the threshold, an upper bound for more similar pairs."""

    def __init__(self, threshold: float, recall: float):
        self.threshold = threshold
        self.allowed = 1 - recall
        self._extra = 1 / threshold % 1
        self._always = int(1 / threshold)
        self._share = np.linspace(0, 1, SAMPLES + 1)
        self._chance = _binomial_pmf(SAMPLES, threshold)
        self.min_agreement = self._rarely_below(self._chance, SKETCH_MISSES)
        if not self.min_agreement:
            raise ValueError(
                f"sketches of {SAMPLES} samples cannot reach a recall of {recall} at {threshold}"
            )

    def _rarely_below(self, pmf: np.ndarray, budget_fraction: float) -> int:
        return int(
            np.searchsorted(np.cumsum(pmf), budget_fraction * self.allowed, "right")
        )

    def min_common_buckets(self, num_runs: int) -> int:
        """Return a high-probability lower bound on the pair's shared buckets after the first split of all runs."""
        collision_pmfs = [
            np.convolve(
                _binomial_pmf(num_runs * self._always, p),
                _binomial_pmf(num_runs, self._extra * p),
            )
            for p in self._share
        ]
        return max(self._rarely_below(self._chance @ collision_pmfs, LEAVING_MISSES), 1)

    def missed(self, depths: Sequence[int]) -> float:
        """Return the false negative rate after runs of the given depths.

        A pair is missed if its sketches disagree, either set is pruned early, or no shared path survives.
        """
        extinction_probs = [np.zeros(SAMPLES + 1)]
        for _ in range(max(depths, default=0)):
            branch_miss = 1 - self._share * (1 - extinction_probs[-1])
            extinction_probs.append(
                branch_miss**self._always
                * (1 - self._extra + self._extra * branch_miss)
            )
        miss_probs = np.prod(
            [np.ones(SAMPLES + 1), *(extinction_probs[depth] for depth in depths)],
            axis=0,
        )
        miss_probs[: self.min_agreement] = 1
        return float(self._chance @ miss_probs) + LEAVING_MISSES * self.allowed

    def runs_needed(self, depths: Sequence[int]) -> int:
        """Return how many more runs the target recall requires, assuming each reaches the maximum depth so far."""
        max_depth = max(depths, default=USUAL_DEPTH)
        return next(
            n
            for n in itertools.count()
            if self.missed([*depths, *[max_depth] * n]) <= self.allowed
        )


def _child_paths(threshold: float, seed: int) -> Column:
    """Return a set's child paths under the bucket `path`. Fan-out and token positions depend only on the bucket."""
    extra_prob, min_fanout = math.modf(1 / threshold)
    fanout = F.lit(int(min_fanout)) + (
        uniform(seed, "fanout", "path") < extra_prob
    ).cast("int")

    def hash_child_path(branch: int) -> Column:
        position = random_bucket(SAMPLES, seed, "position", "path", F.lit(branch)).cast(
            "int"
        )
        return F.xxhash64("path", F.lit(branch), F.get("tokens", position))

    return F.slice(
        F.array([hash_child_path(branch) for branch in range(int(min_fanout) + 1)]),
        1,
        fanout,
    )


def _compare_sketches(
    sketches: np.ndarray, chunk: np.ndarray, min_agreement: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compare all pairs of sketches within each chunk.

    Returns the row pairs that match in at least `min_agreement` positions, and the mean similarity of each
    row's chunk. Rows are sorted by chunk size so that each row offset takes one vectorized comparison.
    """
    _, chunk_idx, sizes = np.unique(chunk, return_inverse=True, return_counts=True)
    order = np.argsort(-sizes[chunk_idx], kind="stable").astype(np.int32)
    sketches = np.ascontiguousarray(sketches[order].T)
    chunk = chunk_idx[order]
    neg_sizes = -sizes[chunk_idx][order]
    pairs = [np.zeros((2, 0), np.int32)]
    totals = np.zeros(len(order))
    for offset in range(1, sizes.max()):
        end = np.searchsorted(neg_sizes, -offset)
        agreement = (
            (sketches[:, offset:end] == sketches[:, : end - offset])
            .view(np.uint8)
            .sum(axis=0, dtype=np.uint8)
        )
        same_chunk = chunk[offset:end] == chunk[: end - offset]
        totals[offset:end] += agreement * same_chunk
        matches = np.flatnonzero((agreement >= min_agreement) & same_chunk)
        pairs.append(order[np.stack([matches, matches + offset])])
    density = np.bincount(chunk, totals) / (SAMPLES * sizes * (sizes - 1) / 2).clip(1)
    return np.concatenate(pairs, axis=1), density[chunk_idx]


def _brute_force(
    batches: Iterable[pa.RecordBatch], min_agreement: int
) -> Iterator[pa.RecordBatch]:
    """Propagate the minimum label across matching rows within each chunk.

    A chunk is either a small bucket or a random subset of a large one; only the latter has a non-null `path`.
    Yields the rows whose label decreased or whose bucket is large.
    """
    for batch in rebatch_by_key(batches, "chunk"):
        sketches = np.frombuffer(
            b"".join(batch["marks"].to_pylist()), np.uint8
        ).reshape(-1, SAMPLES)
        pairs, density = _compare_sketches(
            sketches, batch["chunk"].to_numpy(), min_agreement
        )
        roots = local_roots(len(batch), *pairs)
        labels = batch["label"].to_numpy()
        min_labels = labels.copy()
        np.minimum.at(min_labels, roots, labels)
        columns = {
            "node": batch["node"],
            "label": min_labels[roots],
            "path": batch["path"],
            "density": density,
        }
        yield pa.record_batch(columns).filter(
            (min_labels[roots] < labels) | np.asarray(batch["path"].is_valid())
        )


def _expand_paths(
    active: DataFrame,
    num_paths: int,
    model: RecallModel,
    seed: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Expand the active `paths` by one level. Return the new `labels` and active `paths` of nodes that have any."""
    path = F.col("path")
    size = F.col("size")
    min_agreement = model.min_agreement
    exploded = active.withColumn("path", F.explode("paths"))
    exploded = exploded.select(
        "node",
        "label",
        "marks",
        F.explode(_child_paths(model.threshold, seed)).alias("path"),
    )
    buckets = exploded.groupBy(path).agg(
        F.count("*").alias("size"), (F.min("label") < F.max("label")).alias("mixed")
    )
    members = Lookup(
        compact(buckets.filter("mixed").drop("mixed"), num_paths), ["path"]
    ).attach(exploded, reread=True)

    chunk = F.xxhash64(
        path, random_bucket(F.ceil(size / SMALL_BUCKET), seed, "chunk", path, "node")
    )
    chunks = members.withColumns(
        {"chunk": chunk, "path": F.when(size > SMALL_BUCKET, path)}
    ).repartition("chunk")
    ordered = compact(chunks, num_paths).sortWithinPartitions("chunk")
    compared = scratch.table(
        ordered.mapInArrow(
            lambda batches: _brute_force(batches, min_agreement), COMPARISON_SCHEMA
        )
    )

    large = compared.filter(path.isNotNull()).groupBy(path)
    large = large.agg(F.min("label").alias("crowd"), F.avg("density").alias("density"))
    dense = compact(
        large.filter(F.col("density") >= DENSE_SHARE * model.threshold).drop("density"),
        num_paths,
    )
    return (
        attach(compared, dense, ["path"], "left", reread=True)
        .groupBy("node")
        .agg(
            F.array_union(F.collect_set("label"), F.collect_set("crowd")).alias(
                "labels"
            ),
            F.collect_set(F.when(F.col("crowd").isNull(), path)).alias("paths"),
        )
    )


def _traverse_levels(
    sets: DataFrame, runs: range, model: RecallModel, seed: int, scratch: ScratchSpace
) -> Iterator[DataFrame]:
    """Execute `runs` together, breadth-first. Yield the `labels` assigned to each `node` at each level."""
    roots = F.array([random_key(seed, "run", F.lit(run)) for run in runs])
    active = sets.select(
        "node", F.col("node").alias("label"), roots.alias("paths"), "tokens", "marks"
    )
    min_paths = model.min_common_buckets(len(runs)) if runs.start == 0 else 1
    while num_paths := active.agg(F.sum(F.array_size("paths"))).first()[0]:
        level = _expand_paths(active, num_paths, model, seed, scratch).join(
            active.select("node", "tokens", "marks"), "node"
        )
        level = scratch.table(compact(level, num_paths))
        yield level
        active = level.filter(F.array_size("paths") >= min_paths).withColumn(
            "label", F.array_min("labels")
        )
        min_paths = 1


def candidate_edges(
    sets: DataFrame, threshold: float, recall: float, seed: int, scratch: ScratchSpace
) -> DataFrame:
    """Return candidate edges (`node`, `other`) between similar sets.

    Any two sets with similarity at or above `threshold` are connected with probability at least `recall`.
    `sets` must be a materialized table of unique `node` IDs with the sketch columns `tokens` and `marks`.
    """
    model, depths, levels = RecallModel(threshold, recall), [], []
    while num_runs := model.runs_needed(depths):
        new_levels = list(
            _traverse_levels(
                sets, range(len(depths), len(depths) + num_runs), model, seed, scratch
            )
        )
        depths += [len(new_levels)] * num_runs
        levels += new_levels
    log.info(
        "chosen path: %d runs, depth %d, recall %.5f",
        len(depths),
        max(depths),
        1 - model.missed(depths),
    )
    empty_edges = sets.select("node", F.col("node").alias("other")).limit(0)
    return reduce(
        DataFrame.union,
        (level.select("node", F.explode("labels")) for level in levels),
        empty_edges,
    )
