"""Job settings from TOML files. The keys are the fields of the settings classes; see ``examples``.

Relative paths in a file are taken from the folder that the file is in.
"""

import datetime
import posixpath
import tomllib
from collections.abc import Mapping
from pathlib import Path
from urllib.parse import urlparse

from pyspark.sql import SparkSession

from tenderloom.operators.documents import MappedField
from tenderloom.operators.packaging import PackageSettings
from tenderloom.plans.feeds.assembly import ReleaseSettings
from tenderloom.plans.feeds.publishing import FeedJob
from tenderloom.plans.feeds.selectors import ChildSelector, CodeSplit, Selector
from tenderloom.plans.indicators.importing import Dataset, ImportJob
from tenderloom.plans.regions.tree import Layer, RegionSettings
from tenderloom.sources.inputs import TableInput, TableSource
from tenderloom.storage import read_text


class _SettingsFile:
    """A local file, or one on any store that the active session can reach."""

    def __init__(self, path: str):
        is_local = not urlparse(path).scheme
        text = (
            Path(path).read_text(encoding="utf-8")
            if is_local
            else read_text(SparkSession.active(), path)
        )
        self.values = tomllib.loads(text)
        self._folder = posixpath.dirname(Path(path).resolve() if is_local else path)

    def resolve(self, path: str) -> str:
        return path if urlparse(path).scheme else posixpath.join(self._folder, path)

    def located(self, table: Mapping[str, object]) -> dict[str, object]:
        return {
            key: self.resolve(value) if key == "path" else value
            for key, value in table.items()
        }


def load_feed_jobs(path: str, run_date: datetime.date) -> list[FeedJob]:
    """One job per ``[feeds.<name>]`` table. What a feed does not set comes from the top of the file."""
    file, jobs = _SettingsFile(path), []
    for feed, own in file.values.pop("feeds").items():
        package, releases, inputs = (
            file.values.get(section, {}) | own.get(section, {})
            for section in ("package", "releases", "inputs")
        )
        given = file.values | own
        tables = {
            name: [TableInput(**file.located(part)) for part in parts]
            for name, parts in inputs.items()
        }
        source = TableSource(file.resolve(given.get("source", ".")), tables)
        output = file.resolve(given["output"])
        settings = ReleaseSettings(
            PackageSettings(run_date=run_date, **package), **releases
        )
        selector = _parse_selector(given["selector"]) if "selector" in given else None
        mapping = [MappedField(**field) for field in given.get("mapping", [])]
        jobs.append(
            FeedJob(
                feed,
                source,
                output,
                settings,
                given.get("mapped", False),
                selector,
                mapping,
            )
        )
    return jobs


def _parse_selector(given: dict) -> Selector:
    children = {
        name: ChildSelector(
            **child
            | {"split": CodeSplit(**child["split"]) if "split" in child else None}
        )
        for name, child in given.get("children", {}).items()
    }
    return Selector(**given | {"children": children})


def load_import_job(path: str) -> ImportJob:
    """The settings of an import of regions, and of any number of ``[datasets.<name>]``."""
    file = _SettingsFile(path)
    given = file.values
    layers = tuple(Layer(**file.located(layer)) for layer in given.pop("layers"))
    datasets = {
        name: Dataset(
            **{
                role: TableInput(**file.located(table))
                for role, table in inputs.items()
            }
        )
        for name, inputs in given.pop("datasets", {}).items()
    }
    regions = RegionSettings(layers, **given.pop("regions", {}))
    return ImportJob(regions, datasets, file.resolve(given.pop("output")), **given)
