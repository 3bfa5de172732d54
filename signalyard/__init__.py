"""signalyard: device-signal ingest and inspection on Spark DataFrames.

Records arrive keyed ``devType#devID`` with a signal name as value. The package
decodes them into typed signal rows, filters them, writes them to catalog
tables, partitioned JSON or Parquet datasets and a dated text archive, and
reads saved data back. Every transformation is a Column expression or a
DataFrame plan, so the same code serves batch tables and Structured Streaming.
"""

from signalyard.schema import ENVELOPE_SCHEMA, SIGNAL_COLUMNS, SIGNAL_SCHEMA, conform_signals

__all__ = ["ENVELOPE_SCHEMA", "SIGNAL_COLUMNS", "SIGNAL_SCHEMA", "conform_signals"]
