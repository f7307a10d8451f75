"""Hadoop file system utilities for operations that Spark's readers and writers don't provide."""

from __future__ import annotations

import contextlib
import functools
import json
import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextvars import ContextVar
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_scoped_scratch: ContextVar[list | None] = ContextVar("scoped_scratch", default=None)
# Run ID, embedded in generated folder names so this process can identify the folders it owns.
_RUN = uuid.uuid4().hex[:12]


def get_shared_folder(spark: SparkSession) -> str:
    """This library's part of the folder that ``spark.checkpoint.dir`` names.

    Only a local session may leave the setting out; it is then given a temporary folder, which is
    removed when the application ends.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        folder = _get_temp_folder(spark)
    return f"{folder.rstrip('/')}/scoped_retrieval"


def new_folder(parent: str) -> str:
    """Return a unique path under ``parent``. Generated paths sort by creation time."""
    return f"{parent}/{datetime.now(UTC):%Y%m%dT%H%M%S}-{_RUN}-{uuid.uuid4().hex[:12]}"


def remove_owned_folders(spark: SparkSession, folders: Iterable[str]) -> list[str]:
    """Delete the folders named by :func:`new_folder` in this run, and return those that remain.

    Folders from earlier runs or other writers are never deleted, regardless of stored metadata.
    """
    unowned_folders = []
    for folder in sorted(set(folders)):
        fs, hadoop_path = _resolve_hadoop_path(spark, folder)
        if f"-{_RUN}-" in hadoop_path.getName():
            fs.delete(hadoop_path, True)
        elif fs.exists(hadoop_path):
            unowned_folders.append(folder)
    return unowned_folders


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """The sorted names of what lies directly in a folder; none if there is no such folder."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return sorted(status.getPath().getName() for status in statuses)


def write_parquet(rows: DataFrame, folder: str) -> DataFrame:
    """Write rows as Parquet and read them back. The folder must not already exist."""
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def write_json_lines(
    rows: DataFrame, folder: str, schema: StructType | str
) -> DataFrame:
    """Write rows as JSON Lines and read them back with ``schema`` in FAILFAST mode."""
    rows.write.json(folder)
    return rows.sparkSession.read.schema(schema).option("mode", "FAILFAST").json(folder)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a regular file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def publish(spark: SparkSession, staged: str, target: str) -> None:
    """Rename a staged file or folder to ``target``, which must not already exist."""
    fs, target_path = _resolve_hadoop_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(f"{target} was written by another job.")
    fs.mkdirs(target_path.getParent())
    if not fs.rename(_resolve_hadoop_path(spark, staged)[1], target_path):
        raise OSError(f"Could not rename {staged} to {target}.")


def write_metadata(spark: SparkSession, path: str, note: dict) -> None:
    """Write a small JSON metadata document to a new file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(json.dumps(note).encode())
    finally:
        stream.close()


def read_metadata(spark: SparkSession, path: str) -> dict:
    """Read a JSON document written by :func:`write_metadata`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def new_scratch_folder(spark: SparkSession) -> str:
    """Create a dedicated scratch folder and return an unused path in it for intermediate data.

    The folder is deleted when the enclosing :func:`scratch_scope`, or else the application, exits.
    """
    folder = new_folder(f"{get_shared_folder(spark)}/scratch")
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    scoped_folders = _scoped_scratch.get()
    if scoped_folders is None:
        fs.deleteOnExit(hadoop_path)
    else:
        scoped_folders.append((fs, hadoop_path))
    return f"{folder}/rows"


@contextlib.contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch folders on exit, so streaming queries don't accumulate them."""
    scoped_folders = []
    token = _scoped_scratch.set(scoped_folders)
    try:
        yield
    finally:
        _scoped_scratch.reset(token)
        for fs, hadoop_path in scoped_folders:
            fs.delete(hadoop_path, True)


@functools.cache
def _get_temp_folder(spark: SparkSession) -> str:
    fs, hadoop_path = _resolve_hadoop_path(
        spark, f"file:{tempfile.mkdtemp(prefix='checkpoints-')}"
    )
    fs.deleteOnExit(hadoop_path)
    return hadoop_path.toString()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
