"""The ingest job: topic records in, decoded signals out to several outputs.

One decoded stream feeds every output. For each output kind there is an
``all`` root (every decoded record) and a ``filtered`` root (records of one
chosen signal). Kinds:

* ``table``: unpartitioned catalog tables,
* ``json`` / ``parquet``: datasets partitioned by devType and signal, with a
  reject dataset for rows whose directory name is too long,
* ``text``: the dated text archive, one directory per non-empty batch,
* quarantine (optional): malformed records with position and reason.

Every output is a separate streaming query with its own checkpoint under the
run folder, so a restart resumes each exactly where it stopped. With many
outputs, the decoded stream can be landed once and feed them all from there,
the filtered ones through a landing of their own that holds their rows only;
otherwise each output reads and decodes the records for itself.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from signalyard.operators.decode import decode_signals, quarantine_records
from signalyard.operators.filter import decoded_signal_rows, filter_signal
from signalyard.schema import SIGNAL_COLUMNS
from signalyard.streaming import outputs as out

OUTPUT_KINDS = ("table", "json", "parquet", "text")
ROOTS = ("all", "filtered")


@dataclass
class IngestRun:
    """Where one ingest run writes, and its running queries."""

    folder: str
    tables: dict[str, str] = field(default_factory=dict)
    paths: dict[str, str] = field(default_factory=dict)
    queries: list[StreamingQuery] = field(default_factory=list)

    def drain(self, timeout_s: float | None = None) -> None:
        out.drain(self.queries, timeout_s)

    def stop(self) -> None:
        for q in self.queries:
            if q.isActive:
                q.stop()


def ingest_names(folder: str, tag: str) -> tuple[dict[str, str], dict[str, str]]:
    """Stable table names and paths of a run folder, so a restart finds the same outputs."""
    suffix = re.sub(r"[^0-9A-Za-z_]", "_", folder.rstrip("/").rsplit("/", 1)[-1])
    tables = {f"table:{root}": f"{tag}_{root}_{suffix}" for root in ROOTS}
    paths = {}
    for kind in OUTPUT_KINDS:
        for root in ROOTS:
            paths[f"{kind}:{root}"] = f"{folder}/{kind}/{root}"
            # JSON and Parquet reject the same rows, so they share one reject dataset.
            paths[f"{kind}-rejects:{root}"] = f"{folder}/rejects/{root}"
    paths["quarantine"] = f"{folder}/table/quarantine"
    tables["quarantine"] = f"{tag}_quarantine_{suffix}"
    return tables, paths


def land_stream(df: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> tuple[StreamingQuery, DataFrame]:
    """Write a stream to ``path`` as Parquet, and stream it from there.

    With a bounded trigger this waits until all available input is written,
    so that bounded readers find it.
    """
    spark = df.sparkSession
    query = out.stream_writer(df, f"landing-{path}", checkpoint, trigger).format("parquet").option("path", path).start()
    if trigger == out.BOUNDED_TRIGGER:
        out.drain([query])
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(folder)  # a stream can't start on a missing folder
    return query, spark.readStream.schema(df.schema).parquet(path)


def start_ingest(
    records: DataFrame,
    folder: str,
    signal: str = "SIGNAL3",
    kinds: tuple[str, ...] = ("table",),
    on_malformed: str = "fail",
    quarantine: bool = False,
    trigger: dict | None = None,
    zone: str = "UTC",
    database: str = "default",
    tag: str = "signals",
    land: bool = False,
) -> IngestRun:
    """Start the ingest outputs over a stream of records.

    ``on_malformed='fail'`` stops a query at the first malformed record, as
    the shipped job does; ``'drop'`` leaves such records out. With
    ``quarantine`` the malformed records are kept in a third table instead,
    nothing ever fails, and the signal tables carry each record's topic,
    partition and offset. With ``land`` the records are decoded once, into
    ``folder/decoded``, which then feeds the outputs, and the chosen signal's rows
    are picked from there once, into ``folder/chosen``, for the filtered outputs.
    Calling it again with the same ``folder`` resumes from the checkpoints.
    """
    for kind in kinds:
        if kind not in OUTPUT_KINDS:
            raise ValueError(f"unknown output kind {kind!r}")
    policy = "drop" if quarantine else on_malformed
    decoded = decode_signals(records, on_malformed=policy, with_position=quarantine)
    run = IngestRun(folder=folder)
    ck = f"{folder}/checkpoints"
    if land:
        landing, decoded = land_stream(decoded, f"{folder}/decoded", f"{ck}/decoded", trigger)
        picking, filtered = land_stream(filter_signal(decoded, signal), f"{folder}/chosen", f"{ck}/chosen", trigger)
        run.queries += [landing, picking]
    elif policy == "drop":
        # Dropping malformed records lets the filtered output test raw value bytes first.
        filtered = decoded_signal_rows(records, signal, with_position=quarantine)
    else:
        filtered = filter_signal(decoded, signal)
    streams = {"all": decoded, "filtered": filtered}
    tables, paths = ingest_names(folder, tag)
    rejecting: set[str] = set()
    for kind in kinds:
        for root in ROOTS:
            key = f"{kind}:{root}"
            df = streams[root]
            if kind == "table":
                table = f"{database}.{tables[key]}"
                run.tables[root] = table
                run.paths[key] = paths[key]
                run.queries.append(
                    out.to_table(df, table, f"{ck}/{kind}-{root}", path=paths[key], trigger=trigger,
                                 name=f"{tag}-{kind}-{root}-{tables[key]}", conform=not quarantine)
                )
            elif kind in ("json", "parquet"):
                run.paths[key] = paths[key]
                reject_path = paths[f"{kind}-rejects:{root}"]
                run.paths[f"{kind}-rejects:{root}"] = reject_path
                run.queries.extend(
                    out.to_partitioned_files(df, paths[key], kind, f"{ck}/{kind}-{root}", trigger=trigger,
                                             reject_path=None if root in rejecting else reject_path,
                                             reject_checkpoint=f"{ck}/rejects-{root}",
                                             name=f"{tag}-{kind}-{root}-{tables['table:' + root]}")
                )
                rejecting.add(root)
            else:
                run.paths[key] = paths[key]
                run.queries.append(
                    out.to_text_archive(df, paths[key], f"{ck}/{kind}-{root}", zone=zone, trigger=trigger,
                                        name=f"{tag}-{kind}-{root}-{tables['table:' + root]}")
                )
    if quarantine:
        table = f"{database}.{tables['quarantine']}"
        run.tables["quarantine"] = table
        run.queries.append(
            out.to_table(quarantine_records(records), table, f"{ck}/quarantine", path=paths["quarantine"],
                         trigger=trigger, name=f"{tag}-quarantine-{tables['quarantine']}", conform=False)
        )
    return run


def start_deduplicated_ingest(
    records: DataFrame, table: str, path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Append each signal of a record stream to ``table`` once, however often it is sent or replayed.

    Records carry the same signal if device, signal and time are equal. A
    negative time is no valid one; such records are the same only at the same
    topic, partition and offset. The state keeps every signal's columns, so a
    copy is recognised however late it comes: give it a RocksDB state store.
    """
    decoded = decode_signals(records, on_malformed="drop", with_position=True, header_time=True)
    untimed = F.when(F.col("timestamp") < 0, F.struct("topic", "partition", "offset"))
    once = decoded.withColumn("place", untimed).dropDuplicates([*SIGNAL_COLUMNS, "place"])
    return out.to_table(once, table, checkpoint, path=path, trigger=trigger)
