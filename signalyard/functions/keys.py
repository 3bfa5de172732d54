"""Wire keys: ``devType#devID`` built from and split into device columns.

A key is well formed when it holds a '#' directly followed by a character
other than '#'. The device type is the text before the first '#', the device
ID the text after it up to the next '#' (or the end); anything after a second
'#' is ignored. Nothing is trimmed or case-folded.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY_SEPARATOR = "#"


def utf8_text(raw: Column) -> Column:
    """Bytes read as UTF-8; each ill-formed byte run becomes one U+FFFD, null stays null."""
    return F.make_valid_utf8(raw.cast("string"))


def key_is_well_formed(key_text: Column) -> Column:
    """True when the key has a '#' followed by a non-'#' character; never null."""
    return F.coalesce(key_text.rlike("#[^#]"), F.lit(False))


def device_type_of(key_text: Column) -> Column:
    """Text before the first '#'."""
    return F.substring_index(key_text, KEY_SEPARATOR, 1)


def _after_first_separator(key_text: Column) -> Column:
    return F.substr(key_text, F.instr(key_text, KEY_SEPARATOR) + F.lit(1))


def device_id_of(key_text: Column) -> Column:
    """Text after the first '#' up to the next '#' or the end."""
    return F.substring_index(_after_first_separator(key_text), KEY_SEPARATOR, 1)


def has_extra_tokens(key_text: Column) -> Column:
    """True when the key holds more than one '#'."""
    return F.instr(_after_first_separator(key_text), KEY_SEPARATOR) > 0


def build_device_key(dev_type: Column, dev_id: Column) -> Column:
    """``devType + '#' + devID``; null when either part is null, '#' inside a part kept."""
    return F.concat(dev_type, F.lit(KEY_SEPARATOR), dev_id)


def malformed_reason(key_raw: Column, value_raw: Column) -> Column:
    """Why a record cannot decode, by precedence; null for a well-formed record."""
    return (
        F.when(key_raw.isNull(), F.lit("null_key"))
        .when(~key_is_well_formed(utf8_text(key_raw)), F.lit("bad_key"))
        .when(value_raw.isNull(), F.lit("null_value"))
    )
