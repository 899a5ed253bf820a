"""Versioned storage for job outputs.

Each write goes to a new version folder and is committed by writing its manifest. Readers use the latest committed
version. A rerun therefore replaces an output atomically, a failed job leaves the previous version in place, and
nothing is ever deleted.
"""

import json
import logging
import re
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ballast.sources import files
from ballast.sources.scratch import new_scratch_path, materialize
from ballast.sources.tables import write_parquet

MANIFEST = "_manifest.json"
_APPEND_EXCLUSIONS_KEY = "adds_to_all_but"

# Audits a DataFrame before it is published. Returns metadata for the manifest, or None to reject the write.
AuditCallback = Callable[[DataFrame], Mapping[str, Any] | None]

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Version:
    """One version of an output. `facts` holds the metadata recorded in its manifest."""

    number: int
    path: str
    facts: Mapping[str, Any]


@dataclass(frozen=True)
class Warehouse:
    """Named, versioned outputs under one root folder. Each output supports only one writer at a time."""

    spark: SparkSession
    root: str

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in shared scratch storage, for results that need not outlive the application."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def publish(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        **metadata: Any,
    ) -> DataFrame:
        """Replace a table with a new version and return a DataFrame that reads it."""
        draft = self.draft(name)
        write_parquet(df, draft.path, partition_by)
        self.commit(draft, schema=df.schema.jsonValue(), **metadata)
        return self._scan([draft.path], df.schema)

    def publish_reviewed(self, name: str, df: DataFrame, audit: AuditCallback) -> bool:
        """Replace a table using write-audit-publish, and return whether the audit passed.

        The data is staged in scratch storage, so rejected data never reaches the warehouse. Accepted data is moved
        into place, and only has to be copied if the warehouse is on a different file system.
        """
        staging_path = new_scratch_path(self.spark, "review")
        staged_df = materialize(df, staging_path)
        metadata = audit(staged_df)
        if metadata is None:
            return False
        draft = self.draft(name)
        try:
            files.move(self.spark, staging_path, draft.path)
        except (OSError, Py4JJavaError, PySparkException):
            log.info(
                "Copying %s, which cannot be moved to %s", staging_path, draft.path
            )
            write_parquet(staged_df, draft.path)
        self.commit(draft, schema=staged_df.schema.jsonValue(), **metadata)
        return True

    def append(self, name: str, df: DataFrame, **metadata: Any) -> None:
        """Append rows to a table. Each manifest lists all failed writes so far, so readers need only the latest."""
        latest = self.latest(name)
        failed_versions = range(
            latest.number + 1 if latest else 1, self.draft(name).number
        )
        self.publish(
            name,
            df,
            **{
                _APPEND_EXCLUSIONS_KEY: [
                    *(latest.facts[_APPEND_EXCLUSIONS_KEY] if latest else []),
                    *failed_versions,
                ]
            },
            **metadata,
        )

    def read(self, name: str) -> DataFrame:
        """Read the current snapshot of a table."""
        version = self.current(name)
        paths = [
            self._path(name, number) for number in _get_active_version_numbers(version)
        ]
        return self._scan(paths, StructType.fromJson(version.facts["schema"]))

    def read_versions(self, versions: Sequence[Version]) -> DataFrame:
        """Read one version, or several unpartitioned versions with the same schema."""
        return self._scan(
            [version.path for version in versions],
            StructType.fromJson(versions[0].facts["schema"]),
        )

    def draft(self, name: str) -> Version:
        """Return the next version of an output to write to. Readers ignore it until it is committed."""
        number = max(self._numbers(name), default=0) + 1
        return Version(number, self._path(name, number), {})

    def commit(self, draft: Version, **metadata: Any) -> None:
        """Write the manifest of a fully written draft, making it the current version."""
        files.write_text(self.spark, f"{draft.path}/{MANIFEST}", json.dumps(metadata))
        log.info("Published %s", draft.path)

    def versions(self, name: str, after: int = 0) -> Iterator[Version]:
        """Yield the committed versions with a number greater than `after`, newest first."""
        for number in sorted(self._numbers(name), reverse=True):
            if number > after and files.exists(
                self.spark, f"{self._path(name, number)}/{MANIFEST}"
            ):
                yield self.version(name, number)

    def version(self, name: str, number: int) -> Version:
        """Load a version from its manifest. The version must already be committed."""
        path = self._path(name, number)
        return Version(
            number, path, json.loads(files.read_text(self.spark, f"{path}/{MANIFEST}"))
        )

    def superseded(
        self, name: str, retained_versions: Collection[int] = ()
    ) -> list[str]:
        """Return the paths of old versions that no new reader will use. Deleting them is left to their owner."""
        latest = self.latest(name)
        if latest is None:
            return []
        unused_versions = set(self._numbers(name)) - {
            *_get_active_version_numbers(latest),
            *retained_versions,
        }
        return [
            self._path(name, number)
            for number in sorted(unused_versions)
            if number < latest.number
        ]

    def latest(self, name: str) -> Version | None:
        """Return the current version of an output, or None if it was never published."""
        return next(self.versions(name), None)

    def current(self, name: str) -> Version:
        """Return the current version of an output. Raise FileNotFoundError if it was never published."""
        version = self.latest(name)
        if version is None:
            raise FileNotFoundError(f"Nothing is published as {name} in {self.root}")
        return version

    def progress(self, name: str) -> str:
        """Return the checkpoint location of the streaming query that writes an output."""
        return f"{self.root}/{name}/progress"

    def _numbers(self, name: str) -> list[int]:
        entries = files.list_directory(self.spark, f"{self.root}/{name}")
        return [int(entry[1:]) for entry in entries if re.fullmatch(r"v\d+", entry)]

    def _path(self, name: str, number: int) -> str:
        return f"{self.root}/{name}/v{number:06d}"

    def _scan(self, paths: Sequence[str], schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*paths).select(schema.names)


def _get_active_version_numbers(version: Version) -> list[int]:
    """Return the version numbers in a snapshot: this one, plus all earlier committed ones for an append table."""
    if _APPEND_EXCLUSIONS_KEY not in version.facts:
        return [version.number]
    return sorted(
        set(range(1, version.number + 1)) - set(version.facts[_APPEND_EXCLUSIONS_KEY])
    )
