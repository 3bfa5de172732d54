"""Directory-partitioned datasets: directory names and their values.

Spark escapes partition values with %XX for a fixed set of ASCII characters
and writes null or empty values as the default partition. File systems limit
one path component to 255 bytes, so a row whose escaped directory name would
be longer cannot be stored and is sent to a reject output instead.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
MAX_NAME_BYTES = 255
# Characters Spark writes as %XX in a partition directory name: the ASCII
# control characters 0x01-0x1F, " # % ' * / : = ? \ 0x7F { [ ] ^
ESCAPED_CHARS_CLASS = r"[\x{01}-\x{1F}\"#%'*/:=?\\\x{7F}{\[\]^]"


def escaped_name_bytes(column: str) -> Column:
    """Byte length of the directory name ``column=<escaped value>``."""
    v = F.col(column)
    n_escaped = F.length(v) - F.length(F.regexp_replace(v, ESCAPED_CHARS_CLASS, ""))
    value_bytes = F.when(v.isNull() | (v == F.lit("")), F.lit(len(DEFAULT_PARTITION))).otherwise(
        F.octet_length(v) + 2 * n_escaped
    )
    return F.lit(len(column) + 1) + value_bytes


def storable(columns: list[str]) -> Column:
    """True when every partition directory name of the row fits the limit."""
    ok = F.lit(True)
    for c in columns:
        ok = ok & (escaped_name_bytes(c) <= F.lit(MAX_NAME_BYTES))
    return ok


def partition_dir_names(column: str, value: str | None) -> list[str]:
    """Names that the directory of ``column=value`` may have.

    Spark escapes some ASCII characters and leaves all others; other writers also escape the UTF-8
    bytes of characters beyond ASCII.
    """
    if not value:
        return [f"{column}={DEFAULT_PARTITION}"]
    escape = lambda chars: "".join(f"%{b:02X}" for b in chars.encode())
    pattern = re.compile(ESCAPED_CHARS_CLASS.replace("x{01}", "x01").replace("x{1F}", "x1F").replace("x{7F}", "x7F"))
    spark_name = pattern.sub(lambda m: escape(m[0]), value)
    plain_ascii = re.sub(r"[^\x00-\x7F]+", lambda m: escape(m[0]), spark_name)
    return [f"{column}={name}" for name in dict.fromkeys([spark_name, plain_ascii])]


def percent_decode(text: Column) -> Column:
    """%XX escapes decoded as UTF-8 bytes; '+' kept literally; text with a
    malformed escape is kept as it is."""
    decoded = F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
    return F.coalesce(decoded, text)


def decode_dir_value(raw: Column) -> Column:
    """A directory value as written: %XX escapes decoded as UTF-8, default partition as null."""
    return F.when(raw != F.lit(DEFAULT_PARTITION), percent_decode(raw))


def file_partition_value(file_uri: Column, column: str) -> Column:
    """The value of ``column`` in the directory path of a file, from its URI.

    The URI (as in ``_metadata.file_path``) is decoded first, then the
    directory escapes; unlike partition discovery, multi-byte escapes decode
    as UTF-8.
    """
    return decode_dir_value(dir_value(percent_decode(file_uri), column))


def dir_value(path: Column, column: str) -> Column:
    """Raw value of the ``column=`` segment of a path."""
    return F.regexp_extract(path, f"/{column}=([^/]*)/", 1)


def count_rows_per_partition_dir(lines: DataFrame, columns: list[str]) -> DataFrame:
    """Per (dataset, partition values): distinct files and non-empty lines.

    ``lines`` holds ``file_path, line``; the dataset is the path before the
    first partition segment.
    """
    path = F.col("file_path")
    dataset = F.substring_index(path, f"/{columns[0]}=", 1)
    keyed = lines.select(
        dataset.alias("dataset"),
        *[decode_dir_value(dir_value(path, c)).alias(c) for c in columns],
        "file_path",
        "line",
    )
    return keyed.groupBy("dataset", *columns).agg(
        F.count_distinct("file_path").alias("n_files"),
        F.count_if(F.col("line") != F.lit("")).alias("n_rows"),
    )
