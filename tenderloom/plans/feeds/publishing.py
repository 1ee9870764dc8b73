"""Feed publishing job: run any configured feed into a publication folder, with support for resuming."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from operator import call

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tenderloom.functions.text import is_present
from tenderloom.operators.documents import MappedField
from tenderloom.operators.fragments import merge_documents
from tenderloom.operators.lookups import Lookups
from tenderloom.operators.packaging import (
    PackageSettings,
    add_package_fragments,
    build_package_json,
    materialize_documents,
)
from tenderloom.plans.feeds import releases
from tenderloom.plans.feeds.accounts import FEED_INTAKES, feed_ledger, unidentified_rows
from tenderloom.plans.feeds.assembly import ReleaseSettings
from tenderloom.plans.feeds.grains import FEED_GRAINS, Grains
from tenderloom.plans.feeds.mapped import MappedFeed, load_feed_mapping
from tenderloom.plans.feeds.rows import Tables
from tenderloom.plans.feeds.selectors import Selector
from tenderloom.session import run_concurrently
from tenderloom.sources.accounts import (
    PUBLISHED,
    QUARANTINED,
    READ,
    save_and_reconcile_row_counts,
    quarantine_and_count,
)
from tenderloom.sources.inputs import TableSource
from tenderloom.sources.publication import SCHEMAS_TOPIC, Publication
from tenderloom.storage import scratch_scope

logger = logging.getLogger(__name__)

SELECTOR_SOURCE = "selector"
"""Source table name under which a selector's rows appear in the row count reconciliation."""

FEED_TABLES = {
    "direct": ("po_lines", "requisitions", "lookups"),
    "limited": ("requisitions", "po_lines", "lookups"),
    "outline": (
        "requisitions",
        "contracts",
        "payments",
        "po_lines",
        "task_orders",
        "quotes",
        "lookups",
    ),
    "undefined": ("requisitions", "lookups"),
}
FEED_RELEASE_BUILDERS: dict[str, Callable[[Tables, ReleaseSettings], DataFrame]] = {
    "direct": releases.direct_releases,
    "limited": releases.limited_releases,
    "outline": releases.outline_releases,
    "undefined": releases.undefined_releases,
}


@dataclass(frozen=True)
class ValidatedFeed:
    """A feed whose inputs have been validated.

    ``build`` returns the ``id``, ``part`` and JSON ``text`` of its releases; ``schema`` is set only for mapped feeds.
    ``sort_out`` returns the rows with no process ID, and a ledger of the outcomes of all rows in ``tables``.
    """

    build: Callable[[], DataFrame]
    schema: StructType | None
    sort_out: Callable[[], tuple[DataFrame, DataFrame]]
    tables: Sequence[str]


@dataclass(frozen=True)
class FeedJob:
    """Configuration for one feed: its source tables, output folder and release settings.

    The four standard feeds have built-in document schemas. If ``mapped`` is set, the ``feed_mappings`` table defines
    their content instead, and an explicit ``mapping`` overrides that table. A feed with a ``selector`` may have any
    name and is always mapped.
    """

    feed: str
    source: TableSource
    output: str
    settings: ReleaseSettings
    mapped: bool = False
    selector: Selector | None = None
    mapping: Sequence[MappedField] = ()

    def __post_init__(self):
        if not self.selector and self.feed not in FEED_TABLES:
            raise ValueError(
                f"The feed {self.feed!r} needs a selector; built in are {', '.join(FEED_TABLES)}"
            )

    def open(self, spark: SparkSession) -> ValidatedFeed:
        """Read and validate the source tables and the mapping."""
        tables = self.source.read(
            spark, ["lookups"] if self.selector else FEED_TABLES[self.feed]
        )
        lookups = Lookups(tables["lookups"])
        if self.selector:
            grains = self.selector.grains(spark, self.source, lookups)
            return ValidatedFeed(
                *self._mapped(spark, grains, lookups),
                lambda: _build_selector_ledger(grains),
                [SELECTOR_SOURCE],
            )

        def classify_rows() -> tuple[DataFrame, DataFrame]:
            return unidentified_rows(tables, self.feed), feed_ledger(tables, self.feed)

        if self.mapped or self.mapping:
            grains = FEED_GRAINS[self.feed](
                tables, lookups, self.settings.package.run_date
            )
            return ValidatedFeed(
                *self._mapped(spark, grains, lookups),
                classify_rows,
                list(FEED_INTAKES[self.feed]),
            )
        return ValidatedFeed(
            lambda: self._built_in(tables),
            None,
            classify_rows,
            list(FEED_INTAKES[self.feed]),
        )

    def _built_in(self, tables: Tables) -> DataFrame:
        return FEED_RELEASE_BUILDERS[self.feed](tables, self.settings).select(
            "id", "part", F.to_json("release").alias("text")
        )

    def _mapped(
        self, spark: SparkSession, grains: Grains, lookups: Lookups
    ) -> tuple[Callable, StructType]:
        mapping = self.mapping or load_feed_mapping(
            *self.source.read(spark, ["feed_mappings"]).values(), self.feed
        )
        feed = MappedFeed(self.feed, grains, mapping, lookups, self.settings)
        return feed.releases, feed.schema


def _build_selector_ledger(grains: Grains) -> tuple[DataFrame, DataFrame]:
    """Return the selector's rows with no process ID, and the row count ledger for all of its rows."""
    outcomes = F.array(
        F.lit(READ),
        F.when(is_present(grains.process), PUBLISHED).otherwise(QUARANTINED),
    )
    ledger = grains.parents.select(
        F.lit(SELECTOR_SOURCE), F.explode(outcomes), F.lit(1)
    ).toDF("source_table", "fate", "rows")
    return grains.parents.filter(~is_present(grains.process)).select("feed.*"), ledger


def feed_publication(spark: SparkSession, folder: str) -> Publication:
    """Open ``folder`` as a publication with one section per feed, for a new run or for reading."""
    return Publication(spark, folder, "feed")


def publish_feeds(
    spark: SparkSession, jobs: Sequence[FeedJob], *, resume: bool = False
) -> list[str]:
    """Publish the feeds concurrently in a single run and return the names of those written.

    All sources are validated before anything is written. Each feed is marked complete independently, once its row
    counts are saved and reconciled. With ``resume``, completed feeds are skipped; otherwise each feed is fully
    overwritten.
    """
    publications = {job.output: feed_publication(spark, job.output) for job in jobs}
    pending_jobs = [
        job
        for job in jobs
        if not (resume and job.feed in publications[job.output].completed())
    ]
    with scratch_scope(spark):
        validated_jobs = run_concurrently(
            spark,
            lambda job: (job, job.open(spark), publications[job.output]),
            pending_jobs,
        )
        return run_concurrently(
            spark, lambda args: _publish_feed(*args), validated_jobs
        )


def _publish_feed(job: FeedJob, feed: ValidatedFeed, publication: Publication) -> str:
    def quarantine_and_reconcile() -> None:
        path = publication.quarantine_path(job.feed, publication.run)
        save_and_reconcile_row_counts(
            publication,
            job.feed,
            quarantine_and_count(*feed.sort_out(), feed.tables, path),
        )

    with scratch_scope(publication.spark):
        packages = _build_packages(feed.build(), job.settings.package)
        with publication.replacing([job.feed]):
            run_concurrently(
                publication.spark,
                call,
                [
                    quarantine_and_reconcile,
                    lambda: publication.fill(job.feed, *packages),
                ],
            )
            if feed.schema:
                publication.keep_note(SCHEMAS_TOPIC, job.feed, feed.schema.jsonValue())
    logger.info(
        "Run %d published the %s feed in %s", publication.run, job.feed, job.output
    )
    return job.feed


def _build_packages(
    parts: DataFrame, settings: PackageSettings
) -> tuple[DataFrame, DataFrame | None]:
    """Return packages for normal-sized releases, and fragments for any that are too large for a single row."""
    materialized, totals = materialize_documents(parts, last_part=F.max("part"))
    if not totals["last_part"]:
        return (
            build_package_json(materialized, settings, "releases", totals["places"]),
            None,
        )
    ranked = materialized.withColumns({"rank": F.lit(0), "order": F.col("part")})
    merged = merge_documents(
        ranked, materialized.filter(F.col("part") == 1), consecutive=True
    )
    return (
        build_package_json(merged.whole, settings, "releases", totals["places"]),
        add_package_fragments(merged.fragments, settings, "releases"),
    )
