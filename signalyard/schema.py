"""Fixed schemas of the two record shapes, and the conforming projection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Canonical column order of a decoded signal row.
SIGNAL_COLUMNS = ["devID", "devType", "signal", "timestamp"]

SIGNAL_SCHEMA = T.StructType(
    [
        T.StructField("devID", T.StringType()),
        T.StructField("devType", T.StringType()),
        T.StructField("signal", T.StringType()),
        T.StructField("timestamp", T.LongType()),
    ]
)

# Columns stored inside files of a dataset partitioned by devType and signal.
FILE_COLUMNS_SCHEMA = T.StructType(
    [T.StructField("devID", T.StringType()), T.StructField("timestamp", T.LongType())]
)
PARTITION_COLUMNS = ["devType", "signal"]

# A partitioned signal dataset read back: file columns first, then the
# directory columns, all typed so nothing is inferred ("003" stays a string).
SAVED_SIGNAL_SCHEMA = T.StructType(
    FILE_COLUMNS_SCHEMA.fields
    + [T.StructField("devType", T.StringType()), T.StructField("signal", T.StringType())]
)

HEADER_TYPE = T.StructType(
    [T.StructField("key", T.StringType()), T.StructField("value", T.BinaryType())]
)

# A topic record as a Kafka source delivers it (with includeHeaders=true).
ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
        T.StructField("headers", T.ArrayType(HEADER_TYPE)),
    ]
)
ENVELOPE_COLUMNS = [f.name for f in ENVELOPE_SCHEMA.fields]


def conform_signals(df: DataFrame) -> DataFrame:
    """Select the four signal columns by name, cast, in canonical order.

    Extra columns are dropped; a missing column raises, because a structured
    write must never silently invent data.
    """
    missing = [c for c in SIGNAL_COLUMNS if c not in df.columns]
    if missing:
        raise ValueError(f"signal columns missing: {missing}")
    return df.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in SIGNAL_SCHEMA.fields]
    )
