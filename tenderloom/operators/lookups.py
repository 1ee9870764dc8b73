"""Code lists and lookup sheets stored in a single table, and the recoding operators that use them."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderloom.functions.text import (
    WHITE_SPACE,
    blank_to_null,
    column,
    is_present,
    split_codes,
)
from tenderloom.operators.joins import join_lookup
from tenderloom.operators.ordered import earliest_per_key
from tenderloom.storage import estimate_input_sizes

BROADCAST_THRESHOLD_BYTES = 4 * 1024 * 1024


class Lookups:
    """Lookup lists backed by a table of ``row_id, list_name, code, title, description, ref_code``.

    A list may contain duplicate codes, which fan out rows when joined. With ``first_only``, each list is
    deduplicated to the earliest entry per code.

    Lists are broadcast if the stored size of the whole table is at most ``broadcast_bytes``. Otherwise the
    join strategy is left to Spark, which knows each list's size after filtering.
    """

    def __init__(
        self,
        table: DataFrame,
        *,
        first_only: bool = False,
        broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES
    ):
        self._first_only = first_only
        self._is_small = sum(estimate_input_sizes(table)) <= broadcast_bytes
        # With a single partition, a list can be ranked or counted before the broadcast without a shuffle.
        self.table = table.coalesce(1) if self._is_small else table

    def join_side(self, df: DataFrame) -> DataFrame:
        """Add a broadcast hint to a DataFrame filtered or aggregated from the table, if the table is small."""
        return F.broadcast(df) if self._is_small else df

    def rows(self, list_name: str) -> DataFrame:
        """Return the rows of one list."""
        return self.table.filter(F.col("list_name") == list_name)

    def entries(self, list_name: str, **aliases: str) -> DataFrame:
        """Return a list prepared for joining. Keyword arguments map the columns to select to their aliases."""
        rows = self.rows(list_name)
        return self._named(
            earliest_per_key(rows, ["code"], ["row_id"]) if self._first_only else rows,
            aliases,
        )

    def translations(self, list_name: str, **aliases: str) -> DataFrame:
        """Like :meth:`entries`, but keep only the earliest entry with a title for each code."""
        valid_rows = self.rows(list_name).filter(
            is_present("code") & is_present("title")
        )
        return self._named(earliest_per_key(valid_rows, ["code"], ["row_id"]), aliases)

    def _named(self, df: DataFrame, aliases: Mapping[str, str]) -> DataFrame:
        return self.join_side(
            df.select(*[F.col(name).alias(alias) for name, alias in aliases.items()])
        )


def recode_with_passthrough(
    df: DataFrame,
    lookups: Lookups,
    list_by_column: Mapping[str, str],
    passthrough: Collection[str],
) -> DataFrame:
    """Replace local labels with standard codes. ``list_by_column`` maps each column to its code list.

    An unmatched label is kept if its list is in ``passthrough`` and becomes null otherwise. Blank
    labels become null.
    """
    recoded = df
    for name, list_name in list_by_column.items():
        codes = lookups.translations(list_name, code="_label", title="_code")
        code = (
            F.coalesce("_code", blank_to_null(name))
            if list_name in passthrough
            else F.col("_code")
        )
        labelled = recoded.withColumn("_label", column(name))
        recoded = (
            join_lookup(labelled, codes, "_label")
            .withColumn(name, code)
            .drop("_label", "_code")
        )
    return recoded


def recode_values(
    df: DataFrame,
    lookups: Lookups,
    list_names: Collection[str],
    passthrough: Collection[str],
) -> DataFrame:
    """Like :func:`recode_with_passthrough`, for ``path`` and ``value`` rows. Rows left with a null value are dropped.

    Each list applies to the path that equals its name without the leading slash.
    """
    valid_rows = lookups.table.filter(
        F.col("list_name").isin(list(list_names))
        & is_present("code")
        & is_present("title")
    )
    codes = earliest_per_key(valid_rows, ["list_name", "code"], ["row_id"]).select(
        "list_name", "code", "title"
    )
    keyed = df.withColumn("_list", F.concat(F.lit("/"), "path"))
    joined = keyed.join(
        lookups.join_side(codes.toDF("_list", "value", "_code")),
        ["_list", "value"],
        "left",
    )
    is_strict = F.col("_list").isin(
        [name for name in list_names if name not in passthrough]
    )
    recoded = joined.withColumn(
        "value", F.coalesce("_code", F.when(~is_strict, F.col("value")))
    )
    return recoded.dropna(subset="value").drop("_list", "_code")


def expand_milestones(
    df: DataFrame,
    codes_col: str,
    lookups: Lookups,
    list_name: str = "milestone",
    separators: str = WHITE_SPACE,
) -> DataFrame:
    """Explode delimited ``codes_col`` into one row per code, with a 1-based ``milestone_nr``, title and description.

    Unknown codes are kept, with a null title and description.
    """
    codes = df.select(
        "*",
        F.posexplode(split_codes(codes_col, separators)).alias("milestone_nr", "code"),
    ).drop(codes_col)
    earliest = earliest_per_key(lookups.rows(list_name), ["code"], ["row_id"])
    milestones = lookups.join_side(earliest.select("code", "title", "description"))
    return join_lookup(
        codes.withColumn("milestone_nr", F.col("milestone_nr") + 1), milestones, "code"
    )
