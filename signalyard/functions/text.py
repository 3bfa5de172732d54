"""The one-line text form of a signal used by the dated archive."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Archive line layout; a null string prints as null inside its quotes and a
# null timestamp as timestamp=null. Nothing is escaped.
ARCHIVE_LINE_FORMAT = "DeviceSignal{devType='%s', devID='%s', timestamp=%s, signal='%s'}"


def render_signal_text(
    dev_type: Column, dev_id: Column, timestamp: Column, signal: Column
) -> Column:
    """``DeviceSignal{devType='A', devID='B', timestamp=T, signal='C'}``."""
    return F.format_string(ARCHIVE_LINE_FORMAT, dev_type, dev_id, timestamp, signal)
