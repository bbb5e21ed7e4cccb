"""Lineage tracking for a stored run and its tables, used to detect stale tables.

The run manifest records the *expected* settings and input files. A lineage file in each table's directory, published
together with its data files, records the ones it was *actually* built from, along with the build ids of its upstream
tables.
"""

import json
import logging
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from gridshare.session import sparing_disk
from gridshare.settings import StudySettings
from gridshare.sources.files import exists, read_text, write_text
from gridshare.sources.inputs import Inputs
from gridshare.sources.publishing import resolve_published_path, publishing
from gridshare.sources.tables import is_committed, read_committed_table, write_files

log = logging.getLogger(__name__)

# Parquet readers ignore files whose names start with an underscore.
MANIFEST = "_run.json"
TABLE_LINEAGE_FILE = "_built_from.json"
SOURCES_METADATA_FILE = "_sources.json"


class StoredRun:
    """A run's output directory. ``rebuilt`` lists the tables written by this instance."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self.rebuilt: list[str] = []
        self._manifest = read_metadata(spark, f"{folder}/{MANIFEST}")

    @property
    def settings(self) -> StudySettings | None:
        """The settings recorded in the manifest, or None if there is no manifest."""
        return StudySettings(**self._manifest["settings"]) if self._manifest else None

    def begin(
        self,
        inputs: Inputs,
        names: Iterable[str],
        settings: StudySettings,
        allow_changes: bool = False,
    ) -> None:
        """Record the settings and input fingerprints. Raise if they have changed, unless ``allow_changes`` is set."""
        manifest_json = json.dumps(
            {"settings": asdict(settings), "inputs": inputs.fingerprints(names)}
        )
        recorded = self._manifest
        requested = json.loads(manifest_json)
        if recorded and not allow_changes:
            hint = "Use a new folder, or rebuild_stale_tables."
            if recorded["settings"] != requested["settings"]:
                raise ValueError(
                    f"The run in {self.folder} was begun with other settings, {self.settings}. {hint}"
                )
            if recorded["inputs"] != requested["inputs"]:
                raise ValueError(
                    f"The input files have changed since the run in {self.folder} was begun. {hint}"
                )
        if recorded != requested:
            write_text(
                self.spark, f"{self.folder}/{MANIFEST}", manifest_json, overwrite=True
            )
            self._manifest = requested

    def table(
        self,
        name: str,
        build: Callable[[], DataFrame],
        inputs: Sequence[str] = (),
        tables: Sequence[str] = (),
        settings: Sequence[str] = (),
    ) -> DataFrame:
        """Read the table if up to date; otherwise build it and record the inputs, tables and settings it depends on."""
        path = f"{self.folder}/{name}"
        if self._current_build(name):
            log.info("Keeping %s", path)
            return read_committed_table(self.spark, path)
        log.info("Building %s", path)
        lineage = {
            "build": uuid.uuid4().hex,
            "inputs": {source: self._manifest["inputs"][source] for source in inputs},
            "tables": {table: self._current_build(table) for table in tables},
            "settings": {
                setting: self._manifest["settings"][setting] for setting in settings
            },
        }
        with sparing_disk(self.spark), publishing(self.spark, path) as staging_dir:
            schema = write_files(build(), staging_dir).schema
            write_text(
                self.spark, f"{staging_dir}/{TABLE_LINEAGE_FILE}", json.dumps(lineage)
            )
        self.rebuilt.append(name)
        return self.spark.read.schema(schema).parquet(path)

    def read(self, name: str) -> DataFrame:
        """Read a committed table. Raise if the run has a manifest and the table is stale."""
        path = f"{self.folder}/{name}"
        df = read_committed_table(self.spark, path)
        if exists(self.spark, f"{self.folder}/{MANIFEST}") and not self._current_build(
            name
        ):
            raise ValueError(
                f"The table at {path} is stale. Bring it up to date with rebuild_stale_tables."
            )
        return df

    def _current_build(self, name: str) -> str | None:
        """Return the table's build id if it is committed and its dependencies are unchanged, otherwise None."""
        path = f"{self.folder}/{name}"
        lineage = read_metadata(
            self.spark,
            f"{resolve_published_path(self.spark, path)}/{TABLE_LINEAGE_FILE}",
        )
        is_current = (
            lineage
            and self._manifest
            and is_committed(self.spark, path)
            and all(
                lineage[section].items() <= self._manifest[section].items()
                for section in ("inputs", "settings")
            )
            and all(
                self._current_build(table) == build_id
                for table, build_id in lineage["tables"].items()
            )
        )
        return lineage["build"] if is_current else None


def read_metadata(spark: SparkSession, path: str) -> dict:
    """Read a JSON metadata file, returning an empty dict if it is missing or malformed (e.g. truncated)."""
    try:
        return json.loads(read_text(spark, path)) if exists(spark, path) else {}
    except json.JSONDecodeError:
        return {}


def require_same_sources(
    spark: SparkSession, folder: str, sources: Mapping[str, object]
) -> None:
    """Record the sources of the tables in ``folder`` on first use, and raise on later calls if any have changed."""
    path = f"{folder}/{SOURCES_METADATA_FILE}"
    sources_json = json.dumps(sources)
    recorded = read_metadata(spark, path)
    if not recorded:
        write_text(spark, path, sources_json, overwrite=True)
    elif changed := [
        name
        for name, value in json.loads(sources_json).items()
        if recorded.get(name) != value
    ]:
        raise ValueError(
            f"The tables in {folder} are stale: {', '.join(changed)} changed since. Use a new folder."
        )
