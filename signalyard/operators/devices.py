"""Per-device and per-signal statistics over decoded signal rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from signalyard.functions.time import epoch_millis
from signalyard.session import dealt

# Relative standard deviation asked of the distinct-count sketch. 1% keeps
# every estimate well inside a 5% error bound.
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch: rank error is about 1/accuracy of n.
QUANTILE_ACCURACY = 10000
DEFAULT_TOP = 10


def signal_counts_per_device(signals: DataFrame) -> DataFrame:
    """Rows per (devType, devID, signal)."""
    return signals.groupBy("devType", "devID", "signal").agg(F.count(F.lit(1)).alias("n_rows"))


def approx_distinct_devices_per_signal(signals: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct (devType, devID) pairs per signal (HyperLogLog++).

    The sketch is merged map-side, so a signal sent by every device costs one
    fixed-size register set per task, not a shuffle of all pairs.
    """
    device = F.struct("devType", "devID")
    return signals.groupBy("signal").agg(
        F.approx_count_distinct(device, rsd).cast("double").alias("n_devices")
    )


def top_devices_by_records(signals: DataFrame, n: int = DEFAULT_TOP) -> DataFrame:
    """The ``n`` devices with most rows, ranked 1..n; ties by devType, devID."""
    per_device = signals.groupBy("devType", "devID").agg(F.count(F.lit(1)).alias("n_records"))
    order = [F.col("n_records").desc(), F.col("devType").asc(), F.col("devID").asc()]
    top = per_device.orderBy(*order).limit(n)
    # The window sees only the n rows the limit kept.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "devType", "devID", "n_records")


def ingest_delay_quantiles(
    decoded: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Per topic: n, and p50/p95/p99 of record time minus header device time.

    ``decoded`` is the header-time decode with position; only rows whose time
    came from the header count. ``percentile_approx`` keeps a bounded sketch
    per task, so a large topic never gathers its delays into one place.
    """
    # A difference beyond the bigint range counts as its nearest bound, which keeps the ranks right.
    bound = F.when(F.col("timestamp") < 0, F.lit((1 << 63) - 1)).otherwise(F.lit(-(1 << 63)))
    delay = F.when(F.col("record_ms").isNotNull(), F.coalesce(F.try_subtract("record_ms", "timestamp"), bound))
    rows = decoded.where(F.col("time_source") == "header").select("topic", delay.alias("delay_ms"))
    q = F.percentile_approx("delay_ms", [0.5, 0.95, 0.99], accuracy)
    out = rows.groupBy("topic").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return out.select(
        "topic",
        "n",
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p95"),
        F.col("q")[2].cast("bigint").alias("p99"),
    )


def with_record_millis(records: DataFrame) -> DataFrame:
    """Adds ``record_ms``, the record time in epoch ms, ahead of decoding."""
    return records.withColumn("record_ms", epoch_millis(F.col("timestamp")))


def device_silences(signals: DataFrame, limit_ms: int, as_of_ms: int) -> DataFrame:
    """Stretches of more than ``limit_ms`` in which a device sent nothing.

    Each lies between ``last_ts`` and ``next_ts``; a device that is still silent at ``as_of_ms`` has
    a null ``next_ts``. Rows with a null device or time, or a negative time, are left out.

    Time is cut into slots of the limit's length. Within a slot no silence fits, so of each device and
    slot only the first and last time are compared. These are found before any row is shuffled,
    which leaves a hot device one row per slot.
    """
    sent = signals.where("devType is not null and devID is not null and timestamp >= 0")
    slots = sent.groupBy("devType", "devID", F.expr(f"timestamp div {limit_ms}").alias("slot")).agg(
        F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts")
    )
    following = F.lead("first_ts").over(Window.partitionBy("devType", "devID").orderBy("slot"))
    silent = F.coalesce("next_ts", F.lit(as_of_ms)) - F.col("last_ts")
    return (
        slots.withColumn("next_ts", following)
        .select("devType", "devID", "last_ts", "next_ts", silent.alias("silent_ms"))
        .where(F.col("silent_ms") > limit_ms)
    )


def signal_periods(signals: DataFrame, slot_ms: int = 86_400_000) -> DataFrame:
    """The periods during which a device kept sending the same signal.

    A device's distinct rows stand in order of time, those of one time in code point order of their
    signals. A period is a longest run of neighbours with one signal: ``from_ts`` and ``last_ts`` are
    the times of its first and last row, ``n_signals`` counts its rows and ``until_ts`` is the start of the
    next period (null for the last). Rows with a null or a negative time are left out.

    Runs are found within slots of time, so a hot device spreads over tasks. Only the first and last run
    of a slot can go on in another one; these alone are then put in order per device. Both steps sort
    their rows once and compare neighbours, so a task holds no more than one sort of its rows.
    """
    device = ["devType", "devID"]
    n_rows = signals.count()
    rows = signals.select(*device, "signal", "timestamp").dropna().where("timestamp >= 0")
    slotted = dealt(rows.withColumn("slot", F.expr(f"timestamp div {slot_ms}")), n_rows, *device, "slot")
    slot = Window.partitionBy(*device, "slot")
    in_slot = slot.orderBy("timestamp", "signal")
    lag, lead = (lambda c, w, f=f: f(c).over(w) for f in (F.lag, F.lead))
    distinct = slotted.withColumns({"before_ts": lag("timestamp", in_slot), "before": lag("signal", in_slot)}).where(
        "before is null or before_ts != timestamp or before != signal"
    )
    numbered = distinct.withColumns({
        "number": F.row_number().over(in_slot), "n_slot": F.count("*").over(slot), "slot_last_ts": F.max("timestamp").over(slot),
    })
    runs = numbered.where("before is null or before != signal").withColumns({
        "until_ts": lead("timestamp", in_slot),
        "last_ts": F.coalesce(lead("before_ts", in_slot), "slot_last_ts"),
        "n_signals": F.coalesce(lead("number", in_slot), F.col("n_slot") + 1) - F.col("number"),
    })
    placed = runs.select(*device, "slot", "number", "signal", F.col("timestamp").alias("from_ts"), "last_ts", "until_ts", "n_signals")
    edge = (F.col("number") == 1) | F.col("until_ts").isNull()
    columns = [*device, "signal", "from_ts", "last_ts", "until_ts", "n_signals"]

    whole = Window.partitionBy(*device)
    in_order = whole.orderBy("slot", "number")
    edges = dealt(placed.where(edge), n_rows, *device).withColumns({
        "before": lag("signal", in_order), "before_slot": lag("slot", in_order),
        "before_until_ts": lag("until_ts", in_order), "before_last_ts": lag("last_ts", in_order),
        "n_before": F.sum("n_signals").over(in_order) - F.col("n_signals"),
        "n_device": F.sum("n_signals").over(whole), "device_last_ts": F.max("last_ts").over(whole),
    })
    # A run goes on in the next slot if the last run there has the same signal.
    goes_on = "before_until_ts is null and before = signal and before_slot != slot"
    joined = edges.where(f"not coalesce({goes_on}, false)").withColumns({
        "until_ts": lead(F.coalesce("before_until_ts", "from_ts"), in_order),
        "last_ts": F.coalesce(lead("before_last_ts", in_order), "device_last_ts"),
        "n_signals": F.coalesce(lead("n_before", in_order), "n_device") - F.col("n_before"),
    })
    return placed.where(~edge).select(columns).unionByName(joined.select(columns))
