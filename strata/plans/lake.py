"""Where each layer's tables live inside one dataset's lake folder.

A run writes its tables to a version folder of its own.  Once all of them are
written, a small manifest names the version that holds each layer, and readers
follow the newest manifest.  A version may hold some gold tables only and name
the folders where the others are.  So a failed run changes no table, simultaneous runs
don't touch each other's files, and a DataFrame read earlier stays valid.  Old
versions are left to the storage's retention rule.
"""

from __future__ import annotations

import json
import time
import uuid
from dataclasses import dataclass, replace

from pyspark.sql import SparkSession

from strata.plans.files import read_newest, write_new
from strata.session import dataset_dir


@dataclass(frozen=True)
class Lake:
    root: str
    #: Gold tables that lie in the folder of an earlier version, and that folder.
    kept: tuple[tuple[str, str], ...] = ()

    def bronze(self, name: str) -> str:
        return f"{self.root}/bronze/{name}"

    def silver(self) -> str:
        """Events and, in partitions of their own, rejected lines."""
        return f"{self.root}/silver/enriched_events"

    def verdicts(self) -> str:
        """The reputation documents' verdicts that events were joined to."""
        return f"{self.root}/silver/verdicts"

    def gold(self, name: str) -> str:
        return f"{dict(self.kept).get(name, self.root)}/gold/{name}"

    def gold_files(self, name: str) -> str:
        """The landing files that a gold table has taken in."""
        return f"{dict(self.kept).get(name, self.root)}/gold_files/{name}"

    def keeping(self, earlier: Lake, names: list[str]) -> Lake:
        """This version with the given gold tables as they are in an earlier one."""
        return replace(self, kept=tuple((name, dict(earlier.kept).get(name, earlier.root)) for name in names))

    def table(self, *parts: str) -> str:
        return "/".join([self.root, *parts])


@dataclass(frozen=True)
class Stored:
    """A version of a layer, and a digest of the inputs it was built from."""

    lake: Lake
    built_from: str


def lake_for(spark: SparkSession, data_dir: str) -> Lake:
    return Lake(dataset_dir(spark, data_dir))


def new_version(lake: Lake) -> Lake:
    """A folder that no other run writes to."""
    return Lake(lake.table("versions", f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"))


def _manifest(spark: SparkSession, lake: Lake) -> dict:
    return json.loads(read_newest(spark, lake.table("manifests")) or "{}")


def stored(spark: SparkSession, lake: Lake, layer: str) -> Stored | None:
    """The current version of a layer, or None if it was never built."""
    entry = _manifest(spark, lake).get(layer)
    return entry and Stored(Lake(entry["root"], tuple(map(tuple, entry.get("kept", [])))), entry["built_from"])


def publish(spark: SparkSession, lake: Lake, version: Lake, layers: list[str], built_from: str) -> None:
    """Make `version` the current one of the given layers, all at once."""
    entry = {"root": version.root, "kept": version.kept, "built_from": built_from}
    manifest = _manifest(spark, lake) | dict.fromkeys(layers, entry)
    write_new(spark, lake.table("manifests"), f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}", json.dumps(manifest))
