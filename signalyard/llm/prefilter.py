"""Leaving out most rows that an inner or semi join would drop, before they are shuffled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of the filter. It takes 16 MB at most, whatever the number of keys.
BITS = 1 << 27


def maybe_in(rows: DataFrame, key: str, others: DataFrame, maybe: bool = True) -> DataFrame:
    """``rows`` whose long column ``key`` may be in the column of that name in ``others``.

    No row with a match is lost. Others pass only where their key meets a match's in the filter,
    so the join that follows is still needed. With ``maybe`` false, the rows that surely have no
    match. Rows with a null key are in neither.
    """
    place: Column = F.pmod(F.col(key), F.lit(BITS)) + 1
    bitmap = others.groupBy(F.bitmap_bucket_number(place).alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("_bits")
    )
    at = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("_bits", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    found = rows.where(F.col(key).isNotNull()).join(
        F.broadcast(bitmap), F.bitmap_bucket_number(place) == F.col("_bucket"), "inner" if maybe else "left"
    )
    return found.where(F.coalesce(F.getbit(byte, at % 8), F.lit(0)) == int(maybe)).select(rows.columns)
