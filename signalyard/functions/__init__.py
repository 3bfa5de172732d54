"""Column expressions: key handling, text forms and time conversions."""

from signalyard.functions.keys import (
    build_device_key,
    device_id_of,
    device_type_of,
    has_extra_tokens,
    key_is_well_formed,
    malformed_reason,
    utf8_text,
)
from signalyard.functions.text import ARCHIVE_LINE_FORMAT, render_signal_text
from signalyard.functions.time import (
    batch_calendar_path,
    epoch_millis,
    header_device_millis,
    local_wall_time,
    millis_to_timestamp,
)

__all__ = [
    "ARCHIVE_LINE_FORMAT",
    "batch_calendar_path",
    "build_device_key",
    "device_id_of",
    "device_type_of",
    "epoch_millis",
    "has_extra_tokens",
    "header_device_millis",
    "key_is_well_formed",
    "local_wall_time",
    "malformed_reason",
    "millis_to_timestamp",
    "render_signal_text",
    "utf8_text",
]
