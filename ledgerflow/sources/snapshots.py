"""Versioned table snapshots: a table that is updated by writing whole new versions.

Layout under ``root``::

    v00000000/            Parquet files of version 0
    v00000001/            Parquet files of version 1
    _manifests/v00000001.json   commit record of version 1

A version is committed once its manifest exists; the manifest is written only after Spark has
committed every data file of the version, and it appears atomically (write then rename).  A
run that stops before that leaves at most an uncommitted folder, which readers ignore and
which later runs never reuse, so the previous version stays current and intact.

Each manifest records the batch that produced the version.  Writing a batch that is already
committed returns the existing version instead of writing a new one, which makes reruns and
replays of a finished batch no-ops.  Versions are never overwritten: writing an existing
version number fails.  A batch that leaves the table unchanged can be committed as a version
that shares the files of the version before it (``commit_unchanged``), so no data is copied.

A store has one writer at a time (one job or one streaming query); readers may run at any
time.  Versions are never deleted by the store: how long old versions are kept is up to the
operator of the storage.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.sources import fs

_VERSION_DIR = re.compile(r"^v(\d{8})$")
_MANIFEST = re.compile(r"^v(\d{8})\.json$")


class SnapshotStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._manifests: dict[int, dict] | None = None

    def _version_path(self, version: int) -> str:
        return f"{self.root}/v{version:08d}"

    def _manifest_path(self, version: int) -> str:
        return f"{self.root}/_manifests/v{version:08d}.json"

    def manifests(self, refresh: bool = False) -> dict[int, dict]:
        """Commit records by version.  Read once per store object; versions committed by other
        writers appear after ``refresh=True``."""
        if self._manifests is None or refresh:
            out = {}
            for name in fs.list_names(self.spark, f"{self.root}/_manifests"):
                m = _MANIFEST.match(name)
                if m:
                    v = int(m.group(1))
                    out[v] = json.loads(fs.read_text(self.spark, self._manifest_path(v)))
            self._manifests = out
        return self._manifests

    def committed_versions(self) -> list[int]:
        return sorted(self.manifests())

    def current_version(self) -> int | None:
        versions = self.committed_versions()
        return versions[-1] if versions else None

    def version_of_batch(self, batch_id: str) -> int | None:
        for v, manifest in self.manifests().items():
            if manifest.get("batch_id") == batch_id:
                return v
        return None

    def _next_free_version(self) -> int:
        used = [int(m.group(1)) for n in fs.list_names(self.spark, self.root)
                if (m := _VERSION_DIR.match(n))]
        used += self.committed_versions()
        return max(used) + 1 if used else 0

    def read(self, version: int | None = None) -> DataFrame:
        """Rows of a committed version (the current one by default)."""
        if version is None:
            version = self.current_version()
            if version is None:
                raise FileNotFoundError(f"no committed version under {self.root}")
        elif version not in self.manifests() and version not in self.manifests(refresh=True):
            raise FileNotFoundError(f"version {version} of {self.root} is not committed")
        data = self.manifests()[version].get("data_version", version)
        return self.spark.read.parquet(self._version_path(data))

    def commit_unchanged(self, batch_id: str, properties: dict | None = None) -> int:
        """Commit ``batch_id`` as a new version that shares the files of the current one, and its
        properties unless others are given."""
        done = self.version_of_batch(batch_id)
        if done is not None:
            return done
        parent = self.current_version()
        if parent is None:
            raise FileNotFoundError(f"no committed version under {self.root}")
        version = self._next_free_version()
        manifest = {"version": version, "batch_id": batch_id, "parent": parent,
                    "data_version": self.manifests()[parent].get("data_version", parent),
                    "properties": self.properties(parent) if properties is None else properties}
        fs.write_text_atomically(self.spark, self._manifest_path(version), json.dumps(manifest))
        self.manifests()[version] = manifest
        return version

    def properties(self, version: int | None = None) -> dict:
        """Properties recorded with a committed version (for instance ``unique_on``)."""
        if version is None:
            version = self.current_version()
        return dict(self.manifests().get(version, {}).get("properties", {}))

    def write(self, df: DataFrame, batch_id: str, version: int | None = None,
              properties: dict | None = None) -> int:
        """Commit ``df`` as a new version produced by ``batch_id`` and return its number.

        If ``batch_id`` is already committed, nothing is written and its version is returned.
        An explicit ``version`` that already exists (committed or not) raises an error.
        ``properties`` are recorded with the version, e.g. ``{"unique_on": [...]}`` when the
        rows are known to be unique on those columns.
        """
        done = self.version_of_batch(batch_id)
        if done is not None:
            return done
        if version is None:
            version = self._next_free_version()
        # errorifexists: a version folder is written once and never replaced.
        df.write.mode("errorifexists").parquet(self._version_path(version))
        manifest = {"version": version, "batch_id": batch_id,
                    "parent": self.current_version(), "properties": properties or {}}
        fs.write_text_atomically(self.spark, self._manifest_path(version), json.dumps(manifest))
        self.manifests()[version] = manifest
        return version

    def initialize(self, df: DataFrame, batch_id: str = "initial") -> int:
        """Store ``df`` as version 0 unless the store already has committed versions."""
        current = self.current_version()
        if current is not None:
            return current
        return self.write(df, batch_id=batch_id, version=self._next_free_version())
