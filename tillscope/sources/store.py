"""Manifest-based store with atomic commits across multiple datasets.

Spark's writers are atomic for one directory at best, and ``overwrite`` deletes the old table before the new
one exists. Every write therefore goes to a new directory under ``data/``, and a small file in ``manifests/`` then
lists the directories that make up each dataset. Readers use the latest manifest, so a job that fails before
committing its manifest has no visible effect. Directories are never overwritten or deleted.

A plain directory of ``<table>.parquet`` is also a valid store: one that has no manifest yet.
"""

from __future__ import annotations

import copy
import json
import logging
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillscope.concurrency import run_concurrently
from tillscope.sources.files import Location
from tillscope.sources.schemas import TABLE_SCHEMAS
from tillscope.sources.scratch import create_local_dataframe, new_scratch_path

# A dataset's format is inferred from the extension in its name and defaults to Parquet.
FORMAT_OPTIONS = {
    "parquet": {"compression": "zstd"},
    "json": {"ignoreNullFields": False},
    "csv": {
        "header": True,
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
}
MAX_COMMIT_ATTEMPTS = 10

# A table, a JSON document, or a callable that returns one; callables run concurrently.
Content = DataFrame | dict | Callable[[], DataFrame | dict]

_log = logging.getLogger(__name__)


class ConcurrentModificationError(RuntimeError):
    """Another job modified a dataset after this job read it and before this job could replace it."""


class Store:
    """A snapshot of a location's datasets at one manifest version, isolated from concurrent writers."""

    def __init__(
        self, spark: SparkSession, location: object, skip_damaged: bool = False
    ) -> None:
        """Open the latest snapshot. With ``skip_damaged``, fall back to the previous manifest on invalid JSON."""
        self.spark = spark
        self.location = Location(spark, location)
        self._skip_damaged = skip_damaged
        self.version, self._datasets = self._newest(
            _latest_manifest_version(self.location / "manifests")
        )

    def reopened(self) -> Store:
        """Return a new snapshot of the same location at its latest manifest."""
        store = copy.copy(self)
        store.version, store._datasets = self._newest(self.version)
        return store

    def __contains__(self, name: str) -> bool:
        return name in self._datasets

    def labels(self, name: str) -> list[str | None]:
        """Return the label of each write that makes up a dataset, oldest first."""
        return [part["label"] for part in self._parts(name)]

    def paths(self, name: str, label: str | None = None) -> list[Location]:
        """Return a dataset's paths. With ``label``, include only writes that have that label or are unlabelled."""
        matching_parts = (
            part
            for part in self._parts(name)
            if label is None or part["label"] in (None, label)
        )
        return [self.location / part["path"] for part in matching_parts]

    def table(self, name: str, label: str | None = None) -> DataFrame:
        """Read a dataset with its declared schema. A standard table that was never written is empty."""
        schema = self._datasets[name]["schema"] if name in self else TABLE_SCHEMAS[name]
        paths = [str(path) for path in self.paths(name, label)]
        if not paths:
            return create_local_dataframe(self.spark, [], schema)
        reader = self.spark.read.option("mode", "FAILFAST")
        df = reader.load(
            paths, _infer_format(name), schema, **FORMAT_OPTIONS[_infer_format(name)]
        )
        superseded = self._datasets[name].get("superseded")
        return (
            df.filter(~df.metadataColumn("_metadata").file_name.isin(superseded))
            if superseded
            else df
        )

    def document(self, name: str) -> dict | None:
        """Read a JSON document, or return None if it does not exist."""
        return json.loads(self.paths(name)[0].read_text()) if name in self else None

    def publish(
        self,
        replace: Mapping[str, Content] | None = None,
        append: Mapping[str, DataFrame] | None = None,
        label: str | None = None,
        check: Callable[[Store], Mapping[str, dict] | None] | None = None,
        supersede: Mapping[str, Sequence[str]] | None = None,
    ) -> None:
        """Write tables and JSON documents, then commit them atomically.

        ``label`` tags the writes (e.g. with a run id or batch number) so that a retry can detect them.
        ``check`` validates the pending snapshot and aborts the commit by raising; any documents it returns are added.
        ``supersede`` lists, per table, the files that the appended rows replace, and allows those rows to add columns.
        """
        replace, append, supersede = replace or {}, append or {}, supersede or {}
        append_dfs = {
            name: df if name in supersede else self._conformed(name, df)
            for name, df in append.items()
        }
        contents = {**replace, **append_dfs}
        write_tasks = [
            partial(self._write, name, content, label)
            for name, content in contents.items()
        ]
        entries = dict(
            zip(contents, run_concurrently(self.spark, write_tasks), strict=True)
        )
        for name, files in supersede.items():
            entries[name]["superseded"] = list(files)
        replaced = {name: entries[name] for name in replace}
        appended = {name: entries[name] for name in append}
        if check:
            snapshot = copy.copy(self)
            snapshot._datasets = _apply_changes(self._datasets, replaced, appended)
            replaced |= {
                name: self._write(name, content, label)
                for name, content in (check(snapshot) or {}).items()
            }
        self._commit(replaced, appended, [*replaced, *supersede])

    def copy_missing(self, source: Store, tables: Iterable[str]) -> None:
        """Copy any of ``tables`` missing from this store from ``source``, dropping the merge metadata columns."""
        if missing := {
            name: source.table(name).drop("origin", "export_no")
            for name in tables
            if name not in self
        }:
            self.publish(missing)

    def _parts(self, name: str) -> list[dict]:
        return self._datasets[name]["parts"] if name in self else []

    def _newest(self, version: int) -> tuple[int, dict]:
        """Load the latest manifest by exponential search from ``version``; streaming jobs write too many to list."""
        manifest_dir = self.location / "manifests"
        step = 1
        while step:
            if (manifest_dir / _manifest_name(version + step)).exists():
                version, step = version + step, step * 2
            else:
                step //= 2
        for candidate_version in range(version, 0, -1):
            try:
                return version, json.loads(
                    (manifest_dir / _manifest_name(candidate_version)).read_text()
                )
            except ValueError:
                if not self._skip_damaged:
                    raise
        return version, {
            name: {
                "schema": schema,
                "parts": [{"path": f"{name}.parquet", "label": None}],
            }
            for name, schema in TABLE_SCHEMAS.items()
            if (self.location / f"{name}.parquet").exists()
        }

    def _conformed(self, name: str, df: DataFrame) -> DataFrame:
        """Conform ``df`` to the schema of the table it will be appended to."""
        schema = (
            self._datasets[name]["schema"] if name in self else TABLE_SCHEMAS.get(name)
        )
        return df.to(StructType.fromDDL(schema)) if schema else df

    def _write(self, name: str, content: Content, label: str | None) -> dict:
        content = content() if callable(content) else content
        path = f"data/{name.partition('.')[0]}/{uuid.uuid4().hex}"
        schema = None
        listing = {}
        if isinstance(content, DataFrame):
            schema = content.schema.toNullable().toDDL()
            content.write.save(
                str(self.location / path),
                _infer_format(name),
                **FORMAT_OPTIONS[_infer_format(name)],
            )
            if _infer_format(name) != "parquet":
                # Record export file names for clients that cannot list a directory, such as a static web page.
                listing = {"files": (self.location / path).names()}
        else:
            path += ".json"
            text = json.dumps(content, ensure_ascii=False, indent=2, default=str)
            if not (self.location / path).create(text):
                raise OSError(f"could not write {self.location / path}")
        return {"schema": schema, "parts": [{"path": path, "label": label, **listing}]}

    def _commit(
        self, replaced: dict, appended: dict, dependencies: Sequence[str]
    ) -> None:
        """Commit the next manifest on top of any concurrent commits, failing if they modified ``dependencies``."""
        for _ in range(MAX_COMMIT_ATTEMPTS):
            version, current = self._newest(self.version)
            stale = [
                name
                for name in dependencies
                if current.get(name) != self._datasets.get(name)
            ]
            if stale:
                raise ConcurrentModificationError(
                    f"{', '.join(stale)} changed in {self.location} during this job"
                )
            datasets = _apply_changes(current, replaced, appended)
            manifest_path = self.location / "manifests" / _manifest_name(version + 1)
            if manifest_path.create(json.dumps(datasets, indent=1)):
                self.version, self._datasets = version + 1, datasets
                return
        raise ConcurrentModificationError(
            f"could not add a manifest to {self.location}"
        )


Source = Store | str


def open_store(spark: SparkSession, source: Source) -> Store:
    """Open the existing store at a path. An open store is returned as is, so several queries can share it."""
    if isinstance(source, Store):
        return source
    store = Store(spark, source)
    if not store.location.exists():
        raise FileNotFoundError(f"no store at {store.location}")
    return store


def open_output_store(spark: SparkSession, location: object | None) -> Store:
    """Open a job's output store at ``location``, defaulting to a path from ``new_output_path``."""
    return Store(spark, location or new_output_path(spark))


def new_output_path(spark: SparkSession) -> Location:
    """Return a unique path in the session's warehouse, where results survive cleanup of intermediate tables.

    Spark's default warehouse is local to one machine, so shared scratch storage is used if none is configured.
    """
    warehouse = Location(spark, spark.conf.get("spark.sql.warehouse.dir"))
    is_default = str(warehouse).startswith("file:") and str(warehouse).endswith(
        "/spark-warehouse"
    )
    location = (
        new_scratch_path(spark, "output")
        if is_default
        else warehouse / f"tillscope-{uuid.uuid4().hex}"
    )
    _log.info("no output was named, so the results go to %s", location)
    return location


def _infer_format(name: str) -> str:
    return name.partition(".")[2] or "parquet"


def _manifest_name(version: int) -> str:
    return f"{version:010d}.json"


def _latest_manifest_version(manifest_dir: Location) -> int:
    return max(
        (int(name.removesuffix(".json")) for name in manifest_dir.names()), default=0
    )


def _apply_changes(datasets: dict, replaced: dict, appended: dict) -> dict:
    result = {**datasets, **replaced}
    for name, new_entry in appended.items():
        existing_entry = result.get(name, {"schema": new_entry["schema"], "parts": []})
        result[name] = {
            **existing_entry,
            "parts": existing_entry["parts"] + new_entry["parts"],
        }
        if "superseded" in new_entry:
            superseded = existing_entry.get("superseded", []) + new_entry["superseded"]
            result[name] |= {"schema": new_entry["schema"], "superseded": superseded}
    return result
