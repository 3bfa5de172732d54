"""DuckDB text shared by the SQL statements of the jobs' results.

The statements restate what each job returns in a second engine, over the
same tables; these pieces express the record decoding once.
"""

from __future__ import annotations

_CONT = "[89AB][0-9A-F] "
# One well-formed UTF-8 character, as space-separated upper-case hex bytes.
_VALID_CHAR = "|".join(
    [
        "[0-7][0-9A-F] ",
        "(?:C[2-9A-F]|D[0-9A-F]) " + _CONT,
        "E0 [AB][0-9A-F] " + _CONT,
        "E[1-9A-CEF] " + _CONT + _CONT,
        "ED [89][0-9A-F] " + _CONT,
        "F0 (?:9[0-9A-F]|[AB][0-9A-F]) " + _CONT + _CONT,
        "F[1-3] " + _CONT + _CONT + _CONT,
        "F4 8[0-9A-F] " + _CONT + _CONT,
    ]
)
# A maximal ill-formed subsequence, tried only where no character starts.
_ILL_FORMED = "|".join(
    [
        "E0 (?:[AB][0-9A-F] )?",
        "E[1-9A-CEF] (?:" + _CONT + ")?",
        "ED (?:[89][0-9A-F] )?",
        "F0 (?:(?:9[0-9A-F]|[AB][0-9A-F]) (?:" + _CONT + ")?)?",
        "F[1-3] (?:" + _CONT + "(?:" + _CONT + ")?)?",
        "F4 (?:8[0-9A-F] (?:" + _CONT + ")?)?",
        "[0-9A-F][0-9A-F] ",
    ]
)


def utf8_text_sql(column: str) -> str:
    """DuckDB: bytes as UTF-8 text, each maximal ill-formed subsequence as one U+FFFD."""
    spaced = f"regexp_replace(hex({column}), '(..)', '\\1 ', 'g')"
    marked = f"regexp_replace({spaced}, '({_VALID_CHAR})|({_ILL_FORMED})', '\\1<\\2>', 'g')"
    fixed = f"regexp_replace(replace({marked}, '<>', ''), '<[^>]*>', 'EF BF BD ', 'g')"
    return f"decode(unhex(replace({fixed}, ' ', '')))"


def storable_sql(column: str, default_partition: str = "__HIVE_DEFAULT_PARTITION__") -> str:
    """DuckDB: the escaped directory name of ``column`` fits in 255 bytes."""
    escaped = r"""[\x01-\x1F"#%''*/:=?\\\x7F{\[\]^]"""
    n = len(column) + 1
    return (
        f"(CASE WHEN {column} IS NULL OR {column} = '' THEN {n + len(default_partition)} "
        f"ELSE {n} + strlen({column}) + 2 * (length({column}) - length(regexp_replace({column}, '{escaped}', '', 'g'))) END) <= 255"
    )


# Records with their text, validity, reason and header time; ``decoded`` keeps
# the well-formed ones as signal rows with their position.
DECODED_CTE = f"""
WITH r AS (
  SELECT *, {utf8_text_sql('key')} AS key_text, {utf8_text_sql('value')} AS value_text,
         epoch_us("timestamp") // 1000 AS ts_ms,
         list_filter(headers, lambda h: h.key = 'event_ts_ms')[1].value AS hv
  FROM signal_records),
k AS (
  SELECT *,
         CASE WHEN key IS NULL THEN 'null_key'
              WHEN NOT regexp_matches(key_text, '#[^#]') THEN 'bad_key'
              WHEN value IS NULL THEN 'null_value' END AS reason,
         CASE WHEN regexp_full_match(hex(hv), '(2D)?(3[0-9])+') THEN TRY_CAST(decode(hv) AS BIGINT) END AS header_ms
  FROM r),
decoded AS (
  SELECT topic, "partition", "offset", split_part(key_text, '#', 2) AS devID,
         split_part(key_text, '#', 1) AS devType, value_text AS signal, ts_ms AS "timestamp",
         header_ms, key_text
  FROM k WHERE reason IS NULL)
"""
