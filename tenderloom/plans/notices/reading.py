"""Read a folder of published release packages, tolerating malformed files."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderloom.plans.notices.schema import NOTICE_RELEASE
from tenderloom.schemas import prune_schema
from tenderloom.sources.packages import scan_releases, find_unreadable_documents
from tenderloom.storage import store

logger = logging.getLogger(__name__)

_LISTED_PATHS = (
    "ocid",
    "date",
    "tag",
    "buyer/name",
    "tender/id",
    "tender/title",
    "awards/id",
    "awards/value/amount",
)


def list_published_releases(
    spark: SparkSession, folder: str, report_path: str
) -> DataFrame:
    """Return one summary row per release under ``folder``, and list unreadable files in a table at ``report_path``."""
    schema = prune_schema(NOTICE_RELEASE, _LISTED_PATHS)
    if unreadable_count := store(
        find_unreadable_documents(spark, folder, schema), report_path
    ).count():
        logger.warning(
            "%d documents in %s are unreadable; see %s",
            unreadable_count,
            folder,
            report_path,
        )
    first_award = F.get("release.awards", 0)
    return scan_releases(spark, folder, schema).select(
        "release.ocid",
        F.col("release.date").alias("release_date"),
        F.col("release.tender.id").alias("tender_id"),
        F.array_join("release.tag", ";").alias("tags"),
        F.col("release.buyer.name").alias("buyer_name"),
        F.col("release.tender.title").alias("tender_title"),
        first_award["id"].alias("award_id"),
        first_award["value"]["amount"].alias("award_amount"),
        F.col("publishedDate").alias("published_date"),
    )
