"""Pack document pieces into sequences and concatenate each sequence's tokens.

Only the length histogram is collected to the driver. The packing plan built from it assigns the
n-th piece of each length to a slot, so packing is global even though each task sees only its partition.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skerry.functions.arithmetic import integer_divide
from skerry.llm.packing.layout import GROUPS, Run, plan_bins
from skerry.runtime import materialize_as_parquet, create_small_df

CAPACITY = 2048
SLOTS_SCHEMA = "length BIGINT, first_rank BIGINT, end_rank BIGINT, per_sequence INT, first_sequence BIGINT, first_offset BIGINT"


def _slot_rows(runs: Iterable[Run]) -> Iterator[tuple]:
    """Yield one `SLOTS_SCHEMA` row per run and length, with the range of piece ranks assigned to it."""
    next_rank, first_sequence = Counter(), 0
    for run in runs:
        offset = 0
        for length, count in Counter(run.lengths).items():
            yield length, next_rank[length], next_rank[
                length
            ] + count * run.bins, count, first_sequence, offset
            next_rank[length] += count * run.bins
            offset += count * length
        first_sequence += run.bins


def pack(
    pieces: DataFrame, capacity: int = CAPACITY, groups: int = GROUPS
) -> DataFrame:
    """Bin-pack the rows of `pieces` by `length` into a near-minimal number of sequences.

    Returns all rows and columns, with `sequence_id` and `offset` added, or replaced if they exist.
    Pieces in a sequence are contiguous from offset 0. Duplicate rows are packed separately, and
    empty input produces no sequences. Raises `ValueError` if a length is null or outside 1 to
    `capacity`. Full-length pieces are not shuffled. The rest are shuffled once, by length and
    source partition, so the length distribution can be arbitrarily skewed.
    """
    length, row_id = F.col("length"), F.col("serial")
    id_cols = F.spark_partition_id().alias(
        "shard"
    ), F.monotonically_increasing_id().alias("serial")
    staged_df = materialize_as_parquet(
        pieces.select(length.cast("long"), *id_cols, F.struct("*").alias("row"))
    )
    counts = dict(
        staged_df.groupBy(F.when(length.between(1, capacity), length)).count().collect()
    )
    if None in counts:
        raise ValueError(f"{counts[None]} pieces have no length from 1 to {capacity}")
    counts.pop(capacity, None)
    runs = plan_bins(counts, capacity, groups)
    slots_df = F.broadcast(
        create_small_df(pieces.sparkSession, _slot_rows(runs), SLOTS_SCHEMA)
    )

    partial_df = staged_df.filter(length < capacity)
    shard_offset = F.sum("count").over(
        Window.partitionBy(length).orderBy("shard")
    ) - F.col("count")
    shard_offsets_df = (
        partial_df.groupBy(length, "shard").count().withColumn("before", shard_offset)
    )
    rank_in_shard = (
        F.row_number().over(Window.partitionBy(length, "shard").orderBy(row_id)) - 1
    )
    ranked_df = partial_df.withColumn("in_shard", rank_in_shard).join(
        shard_offsets_df, ["length", "shard"]
    )
    rank = F.col("before") + F.col("in_shard")
    assigned_df = ranked_df.join(slots_df, "length").filter(
        (rank >= F.col("first_rank")) & (rank < F.col("end_rank"))
    )

    def with_position(df: DataFrame, sequence_id: Column, offset: Column) -> DataFrame:
        row = (
            F.col("row")
            .withField("sequence_id", sequence_id)
            .withField("offset", offset.cast("long"))
        )
        return df.select(row.alias("row")).select("row.*")

    index = rank - F.col("first_rank")
    per_seq = F.col("per_sequence")
    partial_pos = (
        F.col("first_sequence") + integer_divide(index, per_seq),
        F.col("first_offset") + index % per_seq * length,
    )
    full_pos = row_id + sum(run.bins for run in runs), F.lit(0)
    return with_position(assigned_df, *partial_pos).union(
        with_position(staged_df.filter(length == capacity), *full_pos)
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Aggregate packed pieces into training rows with `sequence_id`, `token_ids`, `doc_ids` and `lengths`."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "token_ids"))
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            F.aggregate(
                "parts.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("token_ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.length").alias("lengths"),
        )
    )
