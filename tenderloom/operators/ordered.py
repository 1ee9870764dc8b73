"""Row numbers, running totals, lag and lead over groups of any size.

A window function processes a whole group in one task. Here large groups are split into blocks of similar
size at sampled boundaries, the window runs per block, and a small table carries each group's state across
blocks. That table has one row per block of a split group, and the number of boundaries is capped, so it can
be broadcast. The boundaries are literals in the plan, so a recomputed task assigns the same blocks. If the
sample shows no large group, there are no boundaries and the plan is a plain window.

Ordering is ascending with nulls first. Null is treated as a regular group key.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from tenderloom.functions.arrays import bind_once
from tenderloom.functions.text import ColumnOrName, column
from tenderloom.session import get_rows_per_task, get_shuffle_partitions
from tenderloom.storage import materialize

_BLOCKS_PER_PARTITION = 4
_MAX_BLOCKS = 16_384
_SAMPLES_PER_BLOCK = 16
_JSON_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


class OrderedGroups:
    """The block layout of ``df``, grouped by ``keys`` and sorted by ``order``.

    ``order`` must be unique within each group. The layout can be applied to any DataFrame with these columns,
    such as a filtered ``df``; a poor fit can cause skew but does not affect correctness.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], order: Sequence[str]):
        self._keys = list(map(column, keys))
        self._order = list(map(column, order))
        self._group = F.xxhash64(F.lit(0), *self._keys)
        # Spark compares flat structs many times faster than nested ones.
        sort_cols = [
            col
            for name in order
            for col in _flatten_sort_key(column(name), df.schema[name].dataType)
        ]
        self._position = F.struct(
            self._group.alias("group"),
            *[col.alias(f"by_{i}") for i, col in enumerate(sort_cols)],
        )
        positions = df.select(self._position.alias("position"))
        self._position_type = positions.schema[0].dataType
        self._cuts = _sample_block_boundaries(positions)

    def running_total(
        self, df: DataFrame, value: ColumnOrName, output_col: str
    ) -> DataFrame:
        """Add the cumulative sum of a non-null ``value``, including the current row."""
        value = column(value)
        return self._scan(
            df,
            output_col,
            per_block=F.sum(value),
            carried=lambda state, window: F.sum(state).over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            per_row=lambda carry, window: (
                F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, 0))
                + F.coalesce(carry, F.lit(0))
            ),
        )

    def previous(
        self, df: DataFrame, value: ColumnOrName, output_col: str
    ) -> DataFrame:
        """Add the previous row's ``value`` (lag), or null for a group's first row."""
        return self._neighbour(df, column(value), output_col, F.lag, F.max_by)

    def following(
        self, df: DataFrame, value: ColumnOrName, output_col: str
    ) -> DataFrame:
        """Add the next row's ``value`` (lead), or null for a group's last row."""
        return self._neighbour(df, column(value), output_col, F.lead, F.min_by)

    def settle(self, df: DataFrame) -> DataFrame:
        """Materialize an intermediate result if any group is split, since later steps then read it twice."""
        return materialize(df, "ordered_rows") if self._cuts else df

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """Return the rows of groups that fit in one task, and the rows of split groups (None if there are none)."""
        return (
            (df.filter(~self._is_cut()), df.filter(self._is_cut()))
            if self._cuts
            else (df, None)
        )

    def _is_cut(self) -> Column:
        return self._group.isin(sorted({boundary.group for boundary in self._cuts}))

    def _neighbour(
        self,
        df: DataFrame,
        value: Column,
        output_col: str,
        shift_fn: Callable,
        edge_agg: Callable,
    ) -> DataFrame:
        # Wrap the value in a struct to distinguish a null value from having no adjacent row in this block.
        wrapped = F.struct(value.alias("value"))
        return self._scan(
            df,
            output_col,
            per_block=edge_agg(wrapped, self._position),
            carried=lambda state, window: shift_fn(state).over(window),
            per_row=lambda carry, window: F.coalesce(
                shift_fn(wrapped).over(window), carry
            )["value"],
        )

    def _scan(
        self,
        df: DataFrame,
        output_col: str,
        per_block: Column,
        carried: Callable[[Column, WindowSpec], Column],
        per_row: Callable[[Column, WindowSpec], Column],
    ) -> DataFrame:
        """Aggregate each block of a split group, propagate that state across blocks, then compute each row's result."""
        row_window = Window.partitionBy(*self._keys).orderBy(*self._order)
        if not self._cuts:
            return df.withColumn(output_col, per_row(F.lit(None), row_window))

        block = F.col("_block")
        group = F.struct(F.lit(0).alias("_all"), *self._keys)
        is_split = self._is_cut()
        block_window = Window.partitionBy("_cut_group").orderBy("_cut_block")
        carry_df = (
            df.filter(is_split)
            .groupBy(
                group.alias("_cut_group"), self._block_number().alias("_cut_block")
            )
            .agg(per_block.alias("_state"))
            .select(
                "_cut_group",
                "_cut_block",
                carried(F.col("_state"), block_window).alias("_carry"),
            )
        )
        return (
            df.withColumn("_block", F.when(is_split, self._block_number()))
            .join(
                F.broadcast(carry_df),
                (block == F.col("_cut_block")) & (group == F.col("_cut_group")),
                "left",
            )
            .withColumn(
                output_col,
                per_row(F.col("_carry"), row_window.partitionBy(block, *self._keys)),
            )
            .drop("_block", "_cut_group", "_cut_block", "_carry")
        )

    def _block_number(self) -> Column:
        """Count the block boundaries at or before the row, using binary search."""
        boundaries_json = ",".join(boundary.position for boundary in self._cuts)
        boundaries = F.from_json(
            F.lit(f"[{boundaries_json}]"),
            ArrayType(self._position_type),
            _JSON_TIMESTAMP_OPTIONS,
        )
        strides = F.lit(
            [1 << bit for bit in reversed(range(len(self._cuts).bit_length()))]
        )

        def binary_search(position: Column) -> Column:
            def advance(index: Column, stride: Column) -> Column:
                return F.when(
                    F.get(boundaries, index + stride - 1) <= position, index + stride
                ).otherwise(index)

            return F.aggregate(strides, F.lit(0), advance)

        return bind_once(self._position, binary_search)


def _flatten_sort_key(value: Column, data_type: DataType) -> list[Column]:
    """Flatten ``value`` into non-struct columns with the same sort order."""
    if not isinstance(data_type, StructType):
        return [value]
    return [
        value.isNotNull(),
        *[
            col
            for field in data_type
            for col in _flatten_sort_key(value[field.name], field.dataType)
        ],
    ]


def _sample_block_boundaries(positions: DataFrame) -> list[Row]:
    """Sample evenly spaced boundaries in groups larger than a block, each with its ``group`` and JSON ``position``."""
    spark = positions.sparkSession
    if (row_count := positions.count()) <= get_rows_per_task(spark):
        return []
    num_partitions = min(
        math.ceil(row_count / get_rows_per_task(spark)), get_shuffle_partitions(spark)
    )
    sample_size = _SAMPLES_PER_BLOCK * min(
        _BLOCKS_PER_PARTITION * num_partitions, _MAX_BLOCKS
    )
    fraction = min(1.0, sample_size / row_count)
    ranked = (
        positions.sample(fraction, seed=0)
        .repartition(1)
        .withColumn("rank", F.row_number().over(Window.orderBy("position")))
        .withColumn(
            "group_samples", F.count("*").over(Window.partitionBy("position.group"))
        )
    )
    is_large = F.col("group_samples") > max(
        _SAMPLES_PER_BLOCK, fraction * get_rows_per_task(spark)
    )
    boundaries = ranked.filter(is_large & (F.col("rank") % _SAMPLES_PER_BLOCK == 0))
    position_json = F.to_json("position", _JSON_TIMESTAMP_OPTIONS).alias("position")
    return sorted(boundaries.select("rank", "position.group", position_json).collect())


def add_row_ordinal(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    output_col: str = "ordinal",
) -> DataFrame:
    """Add a consecutive, zero-based row number within each group."""
    numbered = OrderedGroups(df, keys, order).running_total(df, F.lit(1), output_col)
    return numbered.withColumn(output_col, column(output_col) - 1)


def earliest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order``, nulls first.

    Spark pushes the one-row limit into every map task, so a hot key shuffles only one row per task.
    """
    rank = F.row_number().over(
        Window.partitionBy(*map(column, keys)).orderBy(*map(column, order))
    )
    return df.withColumn("_rank", rank).filter(F.col("_rank") == 1).drop("_rank")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the last row by ``order``."""
    return earliest_per_key(df, keys, [column(col).desc() for col in order])


def order_by_process(df: DataFrame, key: str) -> DataFrame:
    """Sort by ``key``, nulls first, so that each process's rows are contiguous.

    A hash of the row breaks ties, which lets one large process span several range partitions.
    """
    return df.orderBy(column(key), F.xxhash64(*map(column, df.columns)))
