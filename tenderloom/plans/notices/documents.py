"""Merge the rows of each publication into a single document."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderloom.functions.aggregates import first_non_null
from tenderloom.plans.notices.cells import with_derived_columns


def merge_publications(notices: DataFrame) -> DataFrame:
    """Return one row per publication with its distinct ``lots`` and ``suppliers``.

    Each field takes its first non-null value. Duplicate rows are combined map-side before any shuffle, and each
    array is aggregated separately and directly into its final elements, so the task memory needed for a
    publication is bounded by the size of its output document.
    """
    df = with_derived_columns(notices).filter(F.isnotnull("publication_id"))

    def first_value(col_name: str, alias: str) -> Column:
        return first_non_null(col_name, "position").alias(alias)

    def collect_by_key(output_col: str, key_col: str, *agg_exprs: Column) -> DataFrame:
        elements = (
            df.filter(F.isnotnull(key_col))
            .groupBy("publication_id", F.col(key_col).alias("id"))
            .agg(*agg_exprs)
        )
        sorted_elements = F.sort_array(F.collect_list(F.struct(*elements.columns[1:])))
        return elements.groupBy("publication_id").agg(sorted_elements.alias(output_col))

    headers = df.groupBy("publication_id").agg(
        F.count("*").alias("row_count"),
        *[first_value(name, name) for name in ("tender_title", "buyer_name")]
    )
    related_lots = F.sort_array(F.collect_set("lot_id")).alias("relatedLots")
    lots = collect_by_key("lots", "lot_id", first_value("lot_title", "title"))
    suppliers = collect_by_key(
        "suppliers", "supplier_key", first_value("supplier_name", "name"), related_lots
    )
    merged_df = headers.join(lots, "publication_id", "left").join(
        suppliers, "publication_id", "left"
    )
    return merged_df.withColumns(
        {name: F.coalesce(name, F.array()) for name in ("lots", "suppliers")}
    )
