"""Helpers shared by the corpus operators."""

from __future__ import annotations

import re
import uuid

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.session import scratch_path
from ledgerlens.sources.tables import table_path

#: ASCII white space; a word is a longest run of other characters.
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def read_corpus(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """One corpus table (``documents``, ``labels``, ``pages``, ``embeddings``) of a data folder."""
    return spark.read.parquet(table_path(data_dir, table))


def words(text: Column) -> Column:
    """The words of a text as an array; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE), "")


def rewritten(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to the session's shared folder and read it back.

    For intermediate tables that several steps read: compressed on disk, column-pruned when read, and
    safe from lost executors.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread_files(files: DataFrame, count: int) -> DataFrame:
    """A list of ``count`` files, by path, dealt out so that each has a task of its own.

    The list itself is tiny, and without a fixed number adaptive execution would leave all files to one task.
    """
    return files.repartitionByRange(max(count, 1), "path")


def shared_file(path: str, write: bool = False) -> pa.NativeFile:
    """Open a file of the shared folder from a task. ``path`` is a plain path or any URI that Arrow knows."""
    uri = re.sub("^file:/+", "file:///", path)
    store, name = fs.FileSystem.from_uri(uri) if ":/" in uri else (fs.LocalFileSystem(), uri)
    if not write:
        return store.open_input_stream(name, compression=None)
    store.create_dir(name.rpartition("/")[0], recursive=True)
    return store.open_output_stream(name, compression=None)


def task_file(folder: str, suffix: str) -> str:
    """A file name for the current task attempt: a repeated or speculative attempt writes a file of its own."""
    return f"{folder}/part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex[:12]}{suffix}"
