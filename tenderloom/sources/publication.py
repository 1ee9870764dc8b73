"""A publication folder: packages partitioned into sections (years or feeds), with a run log of which are complete.

The run log is an append-only folder of empty marker files named ``<run>.<state>.<section>``. Creating a
marker is atomic, so the log stays consistent if a run is interrupted at any point. Concurrent runs must
not write to the same folder.
"""

import json
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tenderloom.functions.codes import recode_codelist
from tenderloom.operators.packaging import package_schema
from tenderloom.sources.json_files import extract_partition_value, sink_fragments
from tenderloom.sources.packages import (
    COMPLETE,
    EMPTY,
    RUNS_FOLDER,
    STARTED,
    list_published_folders,
    scan_release_pieces,
    read_section_states,
    sink_packages,
)
from tenderloom.storage import (
    archive,
    create_marker,
    exists,
    list_names,
    next_run_path,
    read_text,
    write_text,
)

SCHEMAS_TOPIC = "schemas"
"""Metadata topic that stores each section's release schema."""


class Publication:
    """A publication stored in ``folder``, partitioned by the string column ``section_col``.

    All writes through one instance belong to a single run, numbered after the latest run in the log.
    """

    def __init__(self, spark: SparkSession, folder: str, section_col: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.section = section_col
        self.run = 1 + max((run for run, _ in self._states().values()), default=0)

    def completed(self) -> dict[str, int]:
        """Map each section whose latest run finished to that run's number."""
        return {
            name: run
            for name, (run, state) in self._states().items()
            if state != STARTED
        }

    def folders(self, name: str) -> list[str]:
        """Return the section's folder in a list, or an empty list if the section is incomplete or has no packages."""
        return (
            [self._folder_of(name)] if COMPLETE in self._states().get(name, ()) else []
        )

    @contextmanager
    def replacing(self, names: Sequence[str]) -> Iterator[None]:
        """Clear the named sections so that the ``with`` block can rewrite them. They are unpublished until it succeeds.

        Existing packages are not deleted but archived in ``_retired``, which readers ignore.
        """
        for name in names:
            self.record(name, STARTED)
        for name in names:
            archive(
                self.spark,
                self._folder_of(name),
                f"{self.folder}/_retired/before-run-{self.run}",
            )
        yield
        for name in names:
            self.record(
                name, COMPLETE if exists(self.spark, self._folder_of(name)) else EMPTY
            )

    def fill(
        self, name: str, packages: DataFrame, fragments: DataFrame | None = None
    ) -> None:
        """Write a section that is being replaced.

        Oversized packages are passed in ``fragments``, as rows of ``id``, ``part`` and ``text``.
        """
        sink_packages(
            packages.withColumn(self.section, F.lit(name)), self.folder, self.section
        )
        if fragments is not None and not fragments.isEmpty():
            keyed_fragments = fragments.withColumn("package", F.sha2("id", 256))
            sink_fragments(
                keyed_fragments,
                f"{self._folder_of(name)}/oversized",
                "package",
                ["part"],
            )

    def read(self, release_schema: StructType) -> DataFrame:
        """Read the complete sections as one row per package, with the section column and ``written_by_run``."""
        runs_by_section = {
            name: run
            for name, (run, state) in self._states().items()
            if state == COMPLETE
        }
        packages = self.spark.read.schema(package_schema(release_schema)).json(
            list(map(self._folder_of, runs_by_section)),
            multiLine=True,
            recursiveFileLookup=True,
            mode="FAILFAST",
        )
        with_section = packages.withColumn(
            self.section,
            extract_partition_value(self.section, F.col("_metadata.file_path")),
        )
        return with_section.withColumn(
            "written_by_run", recode_codelist(self.section, runs_by_section).cast("int")
        )

    def releases(
        self, release_schema: StructType | None = None, name: str | None = None
    ) -> DataFrame:
        """Read the releases of one complete section, or of the whole folder, using :func:`scan_release_pieces`.

        The folder may come from any publisher; the section column is null for packages outside any section.
        """
        paths = (
            list_published_folders(self.spark, self.folder)
            if name is None
            else self.folders(name)
        )
        releases = scan_release_pieces(self.spark, paths, release_schema)
        return releases.withColumn(
            self.section,
            (
                extract_partition_value(self.section, "file")
                if name is None
                else F.lit(name)
            ),
        )

    def keep_note(self, topic: str, name: str, content: object) -> None:
        """Save a small piece of run metadata about ``name``, such as row counts, in a folder that readers ignore."""
        # A run that publishes nothing does not consume its run number, so the next run appends to the same folder.
        path = f"{self.folder}/_{topic}/{name}/run-{self.run}"
        write_text(
            self.spark,
            next_run_path(self.spark, path, "note"),
            json.dumps(content, indent=1),
        )

    def note(self, topic: str, name: str, run: int) -> object:
        """Return the latest metadata saved by :meth:`keep_note` in ``run``, or None if there is none."""
        path = f"{self.folder}/_{topic}/{name}/run-{run}"
        note_count = len(list_names(self.spark, path))
        return (
            json.loads(read_text(self.spark, f"{path}/note-{note_count}"))
            if note_count
            else None
        )

    def quarantine_path(self, name: str, run: int) -> str:
        """Return the path where a run quarantines the rows it could not publish in a section."""
        return f"{self.folder}/_quarantine/{name}/run-{run}"

    def record(self, name: str, state: str) -> None:
        """Append a run log marker recording that a section reached ``state`` in this run."""
        create_marker(
            self.spark, f"{self.folder}/{RUNS_FOLDER}/{self.run:06d}.{state}.{name}"
        )

    def _folder_of(self, name: str) -> str:
        return f"{self.folder}/{self.section}={name}"

    def _states(self) -> dict[str, tuple[int, str]]:
        return read_section_states(self.spark, self.folder)
