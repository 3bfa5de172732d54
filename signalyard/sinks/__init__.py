"""Where signals go: catalog tables, partitioned JSON or Parquet datasets,
the dated text archive, and topics."""
