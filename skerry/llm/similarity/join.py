"""Jaccard similarity self-join on word n-grams, and near-duplicate document removal.

Two documents are *linked* if the exact similarity of their shingle sets is at least the threshold,
and a *class* is a connected component of the link graph. Identical sets are deduplicated first.
The Chosen Path search then groups the distinct sets into neighbourhoods of candidate matches, and
only the candidates' texts are reread for exact verification.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skerry.llm.batches import prepare_for_python
from skerry.llm.rows import keep_one_per_group, row_key
from skerry.llm.similarity.chosen_path import candidate_edges
from skerry.llm.similarity.components import connected_components
from skerry.llm.similarity.shingles import as_bytes, minhash_sketch
from skerry.llm.similarity.verification import verify_links
from skerry.operators.joins import attach, broadcast_if_small
from skerry.runtime import ScratchSpace, materialize_as_parquet, compact

WORDS = 5
THRESHOLD = 0.8
RECALL = 0.995


@dataclass(frozen=True)
class _Settings:
    words: int
    threshold: float
    recall: float
    seed: int
    counts_links: bool

    def __post_init__(self):
        if self.words < 1 or not 0 < self.threshold <= 1 or not 0 < self.recall < 1:
            raise ValueError(
                "words must be positive, threshold in (0, 1] and recall in (0, 1)"
            )

    @property
    def core_similarity(self) -> float:
        """Pivot similarity above which sets are pairwise linked or, if links are not counted, in the same class."""
        return (1 + self.threshold) / 2 if self.counts_links else self.threshold


def _deduplicate_sets(sketches: DataFrame) -> DataFrame:
    """Return one row per distinct shingle set, with a `node` ID, its row count as `copies`, and its minimum `key`."""
    sketch_aggs = (F.first(name).alias(name) for name in ("size", "tokens", "marks"))
    sets = sketches.groupBy("digest").agg(
        F.min("key").alias("key"), F.count("*").alias("copies"), *sketch_aggs
    )
    return sets.withColumn("node", F.monotonically_increasing_id())


def _with_root_rows(components: DataFrame) -> DataFrame:
    """Add a row mapping each root to itself to the output of `connected_components`."""
    return components.union(components.select("root").distinct().select("root", "root"))


def _find_linked_sets(
    docs: DataFrame, sets: DataFrame, settings: _Settings, scratch: ScratchSpace
) -> DataFrame:
    """Return the `node`, link count (`links`) and class `root` of each set that is linked to another set."""
    candidates = candidate_edges(
        sets, settings.threshold, settings.recall, settings.seed, scratch
    )
    neighbours = _with_root_rows(connected_components(candidates, scratch)).toDF(
        "node", "neighbourhood"
    )
    num_sets = sets.count()
    to_verify = scratch.table(
        compact(
            sets.select("node", "key", "size", "copies").join(neighbours, "node"),
            num_sets,
        )
    )
    texts = docs.select(row_key().alias("key"), as_bytes("text").alias("text"))
    members = scratch.table(
        texts.join(broadcast_if_small(to_verify), "key").drop("key").distinct()
    )
    verified = verify_links(
        members, settings.words, settings.threshold, settings.core_similarity, scratch
    )
    verified = scratch.table(verified.filter(F.col("links") > 0))
    link_counts = verified.groupBy("node").agg(F.sum("links").alias("links"))
    roots = connected_components(verified.select("node", "other"), scratch)
    return compact(
        link_counts.join(roots, "node", "left").withColumn(
            "root", F.coalesce("root", "node")
        ),
        num_sets,
    )


def _assign_classes(docs: DataFrame, settings: _Settings) -> DataFrame:
    """Return each row's `key`, the minimum key in its class as `keeper`, and its link count as `links`."""
    with ScratchSpace(docs.sparkSession) as scratch:
        columns = row_key().alias("key"), minhash_sketch(
            "text", settings.words, settings.seed
        ).alias("set")
        sketches = scratch.table(
            prepare_for_python(docs.select("doc_id", "text"))
            .select(*columns)
            .select("key", "set.*")
        )
        sets = scratch.table(_deduplicate_sets(sketches))
        links = F.coalesce("links", F.lit(0)) + F.col("copies") - 1
        matched = sets.join(
            _find_linked_sets(docs, sets, settings, scratch), "node", "left"
        ).filter(links > 0)
        matched = matched.select(
            "digest",
            "key",
            F.coalesce("root", "node").alias("root"),
            links.alias("links"),
        )
        matched = scratch.table(matched)
        canonical_keys = matched.groupBy("root").agg(F.min("key").alias("keeper"))
        class_lookup = attach(matched, canonical_keys, ["root"], reread=True).drop(
            "key", "root"
        )
        rows = attach(
            sketches.select("key", "digest"),
            class_lookup,
            ["digest"],
            "left",
            reread=True,
        )
        return materialize_as_parquet(
            rows.withColumn("keeper", F.coalesce("keeper", "key"))
            .fillna({"links": 0})
            .drop("digest")
        )


def jaccard_classes(
    docs: DataFrame,
    *,
    words: int = WORDS,
    threshold: float = THRESHOLD,
    recall: float = RECALL,
    seed: int = 0,
) -> DataFrame:
    """Cluster `docs` (`doc_id`, `text`) by a Jaccard similarity self-join on shingles of `words` words.

    Returns one row per input row: `doc_id`, `class_id` (the smallest ID in the class) and `n_links`
    (the number of other rows it is linked to). There are no false positives. A pair at `threshold`
    is found with probability at least `recall`, and more similar pairs with higher probability.

    Words are compared without normalization. A text shorter than `words` words is a single shingle,
    so null and empty texts are linked only to each other. Duplicate rows are linked like any other
    identical texts. `class_id` is null only if every ID in the class is null. Texts are never
    truncated, other columns are ignored, and empty input produces empty output.
    """
    return _assign_classes(
        docs, _Settings(words, threshold, recall, seed, counts_links=True)
    ).select(
        F.col("key.doc_id").alias("doc_id"),
        F.col("keeper.doc_id").alias("class_id"),
        F.col("links").alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    words: int = WORDS,
    threshold: float = THRESHOLD,
    recall: float = RECALL,
    seed: int = 0,
) -> DataFrame:
    """Keep the row with the smallest ID in each class (see `jaccard_classes`), preserving all columns of `docs`."""
    assignments = _assign_classes(
        docs, _Settings(words, threshold, recall, seed, counts_links=False)
    )
    return keep_one_per_group(docs, assignments.filter(F.col("links") > 0))
