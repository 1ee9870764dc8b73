"""Export of the limited feed as sorted flat files, for consumers that read processes sequentially."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tenderloom.functions.text import column
from tenderloom.operators.mapping import ColumnMapping
from tenderloom.operators.ordered import OrderedGroups
from tenderloom.operators.skew import salted_join
from tenderloom.sources.delimited import LINE_END, scan_csv, with_file_position
from tenderloom.storage import materialize

PROCESS_LABEL = "Requisition (Number)"

LIMITED_LABELS: ColumnMapping = (
    ("req_nbr", PROCESS_LABEL),
    ("contract_key", "Requisition (Contract Number)"),
    ("title", "Requisition (Title)"),
    ("status", "Requisition (Status)"),
    ("main_category", "Requisition (Main Category)"),
    ("award_criteria", "Requisition (Award Criteria)"),
    ("procurement_method", "Requisition (Procurement Method)"),
    ("submission_method", "Requisition (Submission Method)"),
    ("bureau_abbr", "Requisition (Bureau)"),
    ("bureau_abbr", "Bureau (Abbreviation)"),
    ("bureau_name", "Bureau (Name)"),
    ("prequal_code", "Prequalification (Code)"),
    ("prequal_value_1", "Prequalification (Limit)"),
    ("prequal_value_2", "Prequalification (Limit)"),
    ("po_date", "Requisition (Order Date)"),
    ("vendor_id", "Requisition (Vendor)"),
    ("purchasing_doc", "Order (Number)"),
    ("order_total", "Order (Total)"),
    ("first_created", "Order (First Created)"),
    ("last_delivery", "Order (Last Delivery)"),
    ("item", "Order Line (Item)"),
    ("line_vendor_id", "Order Line (Vendor)"),
    ("created_on", "Order Line (Created On)"),
    ("delivery_date", "Order Line (Delivery Date)"),
    ("quantity", "Order Line (Quantity)"),
    ("invoiced_value", "Order Line (Invoiced Value)"),
    ("short_text", "Order Line (Short Text)"),
    ("outline_agreement", "Order Line (Outline Agreement)"),
    ("unit_code", "Unit (Code)"),
    ("unit_name", "Unit (Name)"),
    ("material_group", "Material Group (Code)"),
    ("material_description", "Material Group (Description)"),
)


def build_process_index(
    spark: SparkSession,
    export_dir: str,
    schema: StructType,
    process_col: str = PROCESS_LABEL,
) -> DataFrame:
    """Index an export by the first and last row position of each ``req_nbr``, numbered from 1 across all files."""
    lines = with_file_position(scan_csv(spark, export_dir, schema, LINE_END))
    spans_per_file = lines.groupBy("file", column(process_col).alias("req_nbr")).agg(
        F.min("line").alias("first_line"),
        F.max("line").alias("last_line"),
        F.count("*").alias("rows"),
    )
    spans = materialize(spans_per_file, "export_spans")
    file_stats = spans.groupBy("file").agg(
        F.max("last_line").alias("end_line"), F.sum("rows").alias("file_rows")
    )
    end_positions = OrderedGroups(file_stats, [], ["file"]).running_total(
        file_stats, "file_rows", "end_position"
    )
    offset = F.col("end_position") - F.col("end_line")
    return (
        salted_join(spans, end_positions, ["file"])
        .groupBy("req_nbr")
        .agg(
            F.min(F.col("first_line") + offset).alias("first_position"),
            F.max(F.col("last_line") + offset).alias("last_position"),
            F.sum("rows").alias("row_count"),
        )
    )
