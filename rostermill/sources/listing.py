"""List the files in a folder in parallel on the executors.

Spark's built-in file sources silently skip empty files and names that start with an underscore or
a dot, and collect all paths on the driver. Ingesting a drop folder must account for every file.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import partial
from itertools import batched

import pyarrow as pa
from pyarrow.fs import FileSelector, FileType, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, substring_index
from pyspark.sql.pandas.types import from_arrow_schema

from rostermill.session import get_task_count
from rostermill.storage.paths import resolve_file_system
from rostermill.storage.scratch import materialize

# Metadata that jobs write alongside their data: empty marker files and hidden checksum files.
_JOB_MARKER_PATTERN = r"(^|/)(_SUCCESS|\.[^/]+\.output)\z"
_CHECKSUM_FILE_PATTERN = r"(^|/)\.[^/]+\.crc\z"

_LISTING_SCHEMA = pa.schema(
    [("path", pa.string()), ("size", pa.int64()), ("is_folder", pa.bool_())]
)
_FOLDERS_PER_TASK = 100


def list_files(spark: SparkSession, uri: str) -> DataFrame:
    """Recursively list the relative ``path``, ``file_name`` and ``size`` of every file under a folder.

    Folders at the same depth are listed in parallel. Only job markers and checksum files are excluded.
    """
    entries = folders = spark.range(0, 1, 1, 1).selectExpr(
        "'' AS path", "id AS size", "true AS is_folder"
    )
    while True:
        children = materialize(
            folders.mapInArrow(
                partial(_list_folders, uri), from_arrow_schema(_LISTING_SCHEMA)
            )
        )
        entries = entries.union(children)
        folders = children.where("is_folder")
        if not (num_folders := folders.count()):
            break
        folders = folders.repartition(
            get_task_count(spark, num_folders, _FOLDERS_PER_TASK), "path"
        )
    path = col("path")
    is_metadata = (path.rlike(_JOB_MARKER_PATTERN) & (col("size") == 0)) | path.rlike(
        _CHECKSUM_FILE_PATTERN
    )
    files = entries.where(~col("is_folder") & ~is_metadata)
    return files.select(
        "path", substring_index(path, "/", -1).alias("file_name"), "size"
    )


def _list_folders(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = resolve_file_system(uri)

    def list_entries(folder: str) -> Iterator[tuple[str, int | None, bool]]:
        # Arrow loads the full listing into memory; local and mounted folders can be streamed instead.
        if isinstance(fs, LocalFileSystem):
            return (
                (entry.path, entry.stat().st_size, entry.is_dir())
                for entry in os.scandir(folder)
            )
        file_infos = fs.get_file_info(FileSelector(folder))
        return (
            (info.path, info.size, info.type == FileType.Directory)
            for info in file_infos
        )

    folders = (
        f"{root}/{path}".rstrip("/")
        for batch in batches
        for path in batch["path"].to_pylist()
    )
    rows = (
        {"path": path.removeprefix(f"{root}/"), "size": size, "is_folder": is_folder}
        for folder in folders
        for path, size, is_folder in list_entries(folder)
    )
    for chunk in batched(rows, 10_000):
        yield pa.RecordBatch.from_pylist(chunk, _LISTING_SCHEMA)
