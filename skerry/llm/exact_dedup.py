"""Exact deduplication by deterministic block naming (Karp, Miller and Rosenberg, 1972), using only built-in functions.

Texts are split into fixed-size blocks, and sorting assigns equal blocks the same integer id ("name").
Adjacent pairs of ids are then assigned ids in the same way, level by level, until each text has a
single id. Hashes are used only for partitioning; equality is always checked on the bytes, so
different texts never share an id. The blocks are shuffled once, and each later level is
half the size of the previous one.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skerry.llm.rows import WHITESPACE_CHARS, keep_one_per_group, row_key
from skerry.operators.joins import HOT_KEYS, attach
from skerry.runtime import ScratchSpace, materialize_as_parquet, compact, task_count

BLOCK_BYTES = 1024
# A bucket with more parts than this is sorted in several shards.
SHARD_PARTS = 1000
# Rows with the same id and text are exploded back out in chunks of this size.
REPEATS_AT_ONCE = 10_000


def normalise_whitespace(text: Column | str) -> Column:
    """Collapse each run of whitespace to a single space. Null becomes the empty string."""
    # The pattern skips single spaces between words, since they need no replacement.
    return F.regexp_replace(
        F.coalesce(text, F.lit("")),
        rf"[{WHITESPACE_CHARS}](?:[{WHITESPACE_CHARS}]+|(?<!\x20))",
        " ",
    )


def _split_into_parts(
    texts: DataFrame, length: Column, width: int, part: Callable[[Column], Column]
) -> DataFrame:
    """Explode each text into one row per `width` units; `part` extracts the content at a 1-based offset.

    An empty text produces one empty part. Only the first part carries the text-level `digest` and `rows`.
    """
    offsets = F.sequence(F.lit(1), F.greatest(length, F.lit(1)), F.lit(width))
    parts = texts.select(
        "key",
        "digest",
        "rows",
        F.posexplode(F.transform(offsets, part)).alias("position", "content"),
    )
    return parts.withColumns(
        {
            name: F.when(F.col("position") == 0, F.col(name))
            for name in ("digest", "rows")
        }
    )


def _find_skewed_buckets(parts: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return up to `HOT_KEYS` of the most skewed buckets, with the number of shards each needs."""
    counts = parts.groupBy("bucket").count().filter(F.col("count") > SHARD_PARTS)
    num_shards = F.least(
        F.ceil(F.col("count") / SHARD_PARTS), F.lit(task_count(parts.sparkSession))
    )
    return scratch.table(
        counts.orderBy(F.desc("count"))
        .limit(HOT_KEYS)
        .select("bucket", num_shards.alias("shards"))
    )


def _ranked(parts: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Add `rank`, the dense rank of each part's content within its bucket.

    Skewed buckets are salted into shards and ranked per shard. A second, small sort over one
    representative per distinct content and shard then maps shard-local ranks to bucket-wide ranks.
    """
    skewed_buckets = _find_skewed_buckets(parts, scratch)
    if skewed_buckets.isEmpty():
        return parts.withColumn(
            "rank", F.dense_rank().over(Window.partitionBy("bucket").orderBy("content"))
        )

    shard = F.pmod(
        F.xxhash64("key", "position", F.spark_partition_id()),
        F.coalesce("shards", F.lit(1)),
    )
    shard_window = Window.partitionBy("bucket", "shard").orderBy("content")
    is_representative = F.col("shards").isNotNull() & (
        F.row_number().over(shard_window) == F.rank().over(shard_window)
    )
    sharded = parts.join(F.broadcast(skewed_buckets), "bucket", "left").withColumn(
        "shard", shard
    )
    rank_columns = {
        "rank": F.dense_rank().over(shard_window),
        "content": F.when(is_representative, F.col("content")),
    }
    ranked = scratch.table(sharded.withColumns(rank_columns))

    join_keys = ["bucket", "shard", "rank"]
    bucket_rank = F.dense_rank().over(Window.partitionBy("bucket").orderBy("content"))
    rank_mapping = ranked.filter(F.col("content").isNotNull()).select(
        *join_keys, bucket_rank.alias("overall")
    )
    return attach(ranked, rank_mapping, join_keys, "left", reread=True).withColumn(
        "rank", F.coalesce("overall", "rank")
    )


def _assign_part_ids(parts: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return one row per text with its ordered part ids in `names`. Two parts share an id only if they are equal."""
    ranked = _ranked(parts.withColumn("bucket", F.hash("content")), scratch)
    part_id = F.shiftleft(F.col("bucket").cast("long"), 32) + F.col("rank")
    sorted_parts = F.sort_array(
        F.collect_set(F.struct("position", part_id.alias("name")))
    )
    return ranked.groupBy("key").agg(
        F.max("digest").alias("digest"),
        F.sum("rows").alias("rows"),
        sorted_parts["name"].alias("names"),
    )


def assign_text_ids(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Assign each normalised text a collision-free id, the pair (`level`, `name`).

    Returns one row per `key` (see `row_key`), with its row count in `rows` and the
    SHA-256 `digest` of the normalised text. Ids are consistent within one call, regardless of
    partitioning; use the digest to compare across calls.
    """
    body = F.col("body")
    texts = docs.select(
        row_key().alias("key"),
        normalise_whitespace("text").cast("binary").alias("body"),
    )
    texts = texts.withColumns(
        {"digest": F.unhex(F.sha2(body, 256)), "rows": F.lit(1).cast("long")}
    )
    blocks = _split_into_parts(
        texts,
        F.length(body),
        block_bytes,
        lambda start: F.substring(body, start, block_bytes),
    )
    num_parts, resolved = F.array_size("names"), []
    with ScratchSpace(docs.sparkSession) as scratch:
        encoded = scratch.table(_assign_part_ids(blocks, scratch))
        for level in itertools.count():
            id_columns = F.lit(level).alias("level"), F.col("names")[0].alias("name")
            resolved.append(
                encoded.filter(num_parts == 1).select(
                    "key", "rows", "digest", *id_columns
                )
            )
            unresolved = encoded.filter(num_parts > 1)
            remaining_parts = unresolved.agg(F.sum(num_parts)).first()[0]
            if not remaining_parts:
                return materialize_as_parquet(reduce(DataFrame.unionByName, resolved))
            pairs = _split_into_parts(
                unresolved, num_parts, 2, lambda start: F.slice("names", start, 2)
            )
            encoded = scratch.table(
                compact(_assign_part_ids(pairs, scratch), remaining_parts)
            )


def _assign_duplicate_groups(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Return every row with its group's `keeper` and `group_size`; `repeat` is the 1-based row number within a key."""
    text_ids = assign_text_ids(docs, block_bytes)
    groups = text_ids.groupBy("level", "name").agg(
        F.min("key").alias("keeper"), F.sum("rows").alias("group_size")
    )
    joined = attach(
        text_ids,
        groups.filter(F.col("group_size") > 1),
        ["level", "name"],
        "left",
        reread=True,
    )
    chunk_end = F.least(F.col("first") + REPEATS_AT_ONCE - 1, "rows")
    return joined.withColumn(
        "first", F.explode(F.sequence(F.lit(1), "rows", F.lit(REPEATS_AT_ONCE)))
    ).select(
        "key",
        "digest",
        F.coalesce("keeper", "key").alias("keeper"),
        F.coalesce("group_size", "rows").alias("group_size"),
        F.explode(F.sequence("first", chunk_end)).alias("repeat"),
    )


def find_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Group the rows of `docs` (`doc_id`, `text`) whose texts are equal after whitespace normalisation.

    Returns one row per input row: `doc_id`, `keep_id` (the group's smallest id), `group_size`,
    `kept` and `text_sha256` of the normalised text. Exactly one row per group is kept.

    Null text is treated as empty. A row with a null id is kept only if all ids in its group are null.
    Identical rows count as duplicates of each other. Texts are compared in full, regardless of length.
    Other columns are ignored, and empty input produces empty output.
    """
    return _assign_duplicate_groups(docs, block_bytes).select(
        F.col("key.doc_id").alias("doc_id"),
        F.col("keeper.doc_id").alias("keep_id"),
        "group_size",
        ((F.col("key") == F.col("keeper")) & (F.col("repeat") == 1)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return the rows that `find_exact_duplicates` marks as kept, with all columns of `docs` unchanged."""
    return keep_one_per_group(
        docs,
        _assign_duplicate_groups(docs, block_bytes).filter(F.col("group_size") > 1),
    )
