"""Joins and groupings that handle key skew."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from skerry.runtime import materialize_as_parquet, core_count, materialize, task_count

BROADCAST_BYTES = 64 << 20
HOT_KEYS, HOT_BYTES = 10_000, 64 << 20
TILE_WAVES = 8
RESIDENT_TILES_PER_TASK = 32


def _byte_size(value: Column, kind: DataType) -> Column:
    if isinstance(kind, StructType):
        field_sizes = (
            _byte_size(value[field.name], field.dataType) for field in kind.fields
        )
        return sum(field_sizes, F.lit(16).cast("long"))
    if isinstance(kind, ArrayType) and isinstance(kind.elementType, NumericType):
        return 16 + 8 * F.coalesce(F.array_size(value), F.lit(0)).cast("long")
    if isinstance(kind, ArrayType):
        size = F.aggregate(
            value,
            F.lit(0).cast("long"),
            lambda acc, element: acc + _byte_size(element, kind.elementType),
        )
        return 16 + F.coalesce(size, F.lit(0))
    if isinstance(kind, MapType):
        keys_size = _byte_size(F.map_keys(value), ArrayType(kind.keyType))
        return keys_size + _byte_size(F.map_values(value), ArrayType(kind.valueType))
    if isinstance(kind, (StringType, BinaryType)):
        return 16 + F.coalesce(F.octet_length(value), F.lit(0))
    return F.lit(8)


def _measure_bytes(rows: DataFrame) -> tuple[int, int]:
    """Estimate the total size of a DataFrame and the size of its largest row, in bytes."""
    row_size = _byte_size(F.struct("*"), rows.schema)
    total_bytes, max_row_bytes = rows.agg(F.sum(row_size), F.max(row_size)).first()
    return total_bytes or 0, max_row_bytes or 1


def fits_broadcast(rows: DataFrame) -> bool:
    """Measure a DataFrame and return whether it is small enough to broadcast."""
    return _measure_bytes(rows)[0] <= BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if its measured size is within the threshold."""
    return F.broadcast(df) if fits_broadcast(df) else df


class Lookup:
    """A lookup table with one row per key, materialized and measured once for skew-aware joins.

    A small table is broadcast in full. For a large one, only the rows for the n most frequent join
    keys are broadcast, with n capped by `HOT_KEYS` and `HOT_BYTES`. Every other key then accounts
    for under 1/n of the input rows and shuffles evenly.
    """

    def __init__(self, lookup_df: DataFrame, keys: Sequence[str]):
        self.facts = materialize(lookup_df)
        self.keys = list(keys)
        self.total_bytes, self.row_bytes = _measure_bytes(self.facts)

    def attach(
        self, rows: DataFrame, how: str = "inner", *, reread: bool = False
    ) -> DataFrame:
        """Join `rows` to the lookup table; `how` is 'inner' or 'left'.

        A large lookup table requires three passes over `rows`, so they are materialized first.
        Set `reread` to skip this when recomputing them costs little more than a scan.
        """
        keys = self.keys
        if self.total_bytes <= BROADCAST_BYTES:
            return rows.join(F.broadcast(self.facts), keys, how)
        rows = rows if reread else materialize_as_parquet(rows)
        key_counts = rows.groupBy(keys).count().orderBy(F.desc("count"), *keys)
        hot_keys = F.broadcast(
            materialize(
                key_counts.limit(min(HOT_KEYS, HOT_BYTES // self.row_bytes)).select(
                    keys
                )
            )
        )
        hot_lookup = F.broadcast(self.facts.join(hot_keys, keys, "left_semi"))
        hot_joined = rows.join(hot_keys, keys, "left_semi").join(hot_lookup, keys, how)
        cold_joined = rows.join(hot_keys, keys, "left_anti").join(self.facts, keys, how)
        return hot_joined.unionByName(cold_joined)


def attach(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    reread: bool = False,
) -> DataFrame:
    """Join `rows` to `lookup_df`, which has one row per key, using a single-use `Lookup`."""
    return Lookup(lookup_df, keys).attach(rows, how, reread=reread)


def group_by_tile(rows: DataFrame, num_tiles: int) -> GroupedData:
    """Group rows by `tile`, an index below `num_tiles`, distributing tiles evenly across partitions.

    A tile is a bounded unit of expensive work. Hash partitioning a small number of tiles would
    put several in the same task and leave other cores idle.
    """
    num_partitions = max(1, min(num_tiles, TILE_WAVES * task_count(rows.sparkSession)))
    # Alias each column to its own name to avoid ambiguous references in a self-cogroup.
    aliased = rows.withColumn("tile", F.col("tile").cast("int")).toDF(*rows.columns)
    return aliased.repartitionById(num_partitions, "tile").groupBy("tile")


class PartitionedFacts:
    """Facts partitioned by `tile`, an index below `tiles`, shuffled once and cached for repeated cogroups."""

    def __init__(self, facts: DataFrame, tiles: int):
        cores = core_count(facts.sparkSession)
        self.tiles = tiles
        self._partitions = min(
            tiles, cores * math.ceil(tiles / cores / RESIDENT_TILES_PER_TASK)
        )
        # Materialize first to truncate the lineage, keeping each cogroup's plan short and the cache cheap to rebuild.
        self._facts = (
            self._dealt_out(materialize(facts)).sortWithinPartitions("tile").persist()
        )
        # Populate the cache now. Until then, Spark does not know its partitioning and plans another shuffle.
        self._facts.count()

    def _dealt_out(self, rows: DataFrame) -> DataFrame:
        return rows.repartitionById(self._partitions, "tile")

    def visit(
        self,
        rows: DataFrame,
        answer: Callable[[pa.Table, pa.Table], pa.Table],
        schema: StructType | str,
        *extra: Column,
    ) -> DataFrame:
        """Cogroup `rows` with the facts by tile and apply `answer`. The `extra` columns are added after the shuffle."""
        facts = self._facts.toDF(*self._facts.columns).groupBy("tile")
        return (
            self._dealt_out(rows)
            .select("*", *extra)
            .groupBy("tile")
            .cogroup(facts)
            .applyInArrow(answer, schema)
        )

    def release(self) -> None:
        """Unpersist the cached facts. Call this once all `visit` results are materialized."""
        self._facts.unpersist()


def materialize_after_passes(
    rows: DataFrame, transform: Callable[[DataFrame], DataFrame], passes: int
) -> DataFrame:
    """Chain several passes over `PartitionedFacts` into one plan and materialize the result."""
    for _ in range(passes):
        rows = transform(rows)
    return materialize(rows)
