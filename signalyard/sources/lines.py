"""The lines of datasets made of very many small files.

Spark's file sources keep the name, size and place of every file in the driver, which then bounds how
many files a dataset may have. Here the driver lists only the folders of the upper two levels.
Tasks list what these hold, the names are dealt out, and tasks read the files.
"""

from __future__ import annotations

import io
from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.operators.partitions import percent_decode
from signalyard.session import or_empty

FILES = "file string, start bigint, end bigint"
SCHEMA = "value string, file string"
RANGE_BYTES = 64 << 20
BATCH_BYTES = 4 << 20
PACKED = (".gz", ".bz2", ".lz4", ".zst")
TASKS_PER_CORE = 3


def _system(location: str) -> tuple[fs.FileSystem, str]:
    return (fs.LocalFileSystem(), location) if location.startswith("/") else fs.FileSystem.from_uri(location)


def _location(spark: SparkSession, path: str) -> str | None:
    """``path`` as Arrow takes it, or None where only Spark knows the file system."""
    hadoop = spark._jvm.org.apache.hadoop.fs.Path(path)
    uri = hadoop.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(hadoop).toUri()
    if uri.getScheme() == "file":
        return uri.getPath()
    try:
        _system(uri.toString())
    except (pa.ArrowException, OSError):
        return None
    return uri.toString()


def _hidden(path: str) -> bool:
    """Whether Spark's sources would pass over a file for its name or that of a folder above it."""
    return any(name[:1] == "." or (name[:1] == "_" and "=" not in name) for name in path.split("/"))


def _ranges(info: fs.FileInfo) -> Iterator[tuple[str, int, int]]:
    step = info.size if info.path.endswith(PACKED) else RANGE_BYTES
    return ((info.path, at, min(at + step, info.size)) for at in range(0, info.size, max(step, 1)))


def _list(batches: Iterable[pa.RecordBatch], location: str) -> Iterator[pa.RecordBatch]:
    """The files in and below each given folder, large ones in ranges."""
    system, _ = _system(location)
    names = ["file", "start", "end"]
    for folder in (folder for batch in batches for folder in batch["folder"].to_pylist()):
        found = system.get_file_info(fs.FileSelector(folder, recursive=True))
        ranges = [r for f in found if f.is_file and not _hidden(f.path[len(folder) + 1 :]) for r in _ranges(f)]
        for at in range(0, len(ranges), 10_000):
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*ranges[at : at + 10_000], strict=True)], names)


def _lines(system: fs.FileSystem, file: str, start: int, end: int) -> Iterator[bytes]:
    """The lines that begin in a range of a file."""
    if file.endswith(PACKED):
        with io.BufferedReader(system.open_input_stream(file), 1 << 20) as whole:
            yield from (line.removesuffix(b"\n") for line in whole)
        return
    if start == 0 and end < RANGE_BYTES:
        with system.open_input_stream(file) as whole:
            yield from whole.read().removesuffix(b"\n").split(b"\n")
        return
    with io.BufferedReader(system.open_input_file(file), 1 << 20) as part:
        part.seek(max(start - 1, 0))
        if start:
            part.readline()
        while part.tell() < end and (line := part.readline()):
            yield line.removesuffix(b"\n")


def _read(batches: Iterable[pa.RecordBatch], location: str) -> Iterator[pa.RecordBatch]:
    system, _ = _system(location)
    values, files, held = [], [], 0

    def packed() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(values, pa.binary()), pa.array(files, pa.string())], ["value", "file"])

    for batch in batches:
        for file, start, end in zip(*(batch[c].to_pylist() for c in ("file", "start", "end")), strict=True):
            for line in _lines(system, file, start, end):
                values.append(line)
                files.append(file)
                held += len(line) + len(file)
                if held > BATCH_BYTES:
                    yield packed()
                    values, files, held = [], [], 0
    if values:
        yield packed()


def list_files(spark: SparkSession, path: str) -> DataFrame | None:
    """The files under ``path``, large ones in ranges; None where only Spark can read."""
    location = _location(spark, path)
    if location is None:
        return None
    system, root = _system(location)
    folders, files = [root], []
    for _ in range(2):
        inside = [i for f in folders for i in system.get_file_info(fs.FileSelector(f, allow_not_found=True)) if not _hidden(i.base_name)]
        files += [r for i in inside if i.is_file for r in _ranges(i)]
        folders = [i.path for i in inside if not i.is_file]
    # Large folders often stand side by side, so each is dealt out by itself.
    tasks = max(1, min(len(folders), TASKS_PER_CORE * spark.sparkContext.defaultParallelism))
    dealt = spark.createDataFrame([(f,) for f in folders], "folder string").repartition(tasks)
    listed = dealt.mapInArrow(partial(_list, location=location), FILES)
    return listed.unionByName(spark.createDataFrame(files, FILES)) if files else listed


def read_files(files: DataFrame, path: str) -> DataFrame:
    """Every line of files listed by :func:`list_files` under ``path``, and the file it stands in."""
    spark = files.sparkSession
    tasks = TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    read = partial(_read, location=_location(spark, path))
    lines = files.repartition(tasks, "file", "start").mapInArrow(read, "value binary, file string")
    return lines.select(F.col("value").cast("string").alias("value"), "file")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the text files under ``path``, split at \\n only, and the file it stands in.

    A folder that was never written has no lines.
    """
    files = list_files(spark, path)
    if files is not None:
        return read_files(files, path)
    text = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true")
    named = lambda: text.text(path).select("value", percent_decode(F.col("_metadata.file_path")).alias("file"))
    return or_empty(spark, named, SCHEMA)
