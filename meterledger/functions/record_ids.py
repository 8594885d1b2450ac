"""Compact binary encoding of record ids to reduce shuffle size.

The id makes up half of a shuffled reading, because the shuffle codec cannot compress random text. A
canonical lowercase UUID is packed into 16 bytes. Any other id keeps its raw bytes, with a one-byte
prefix if it is 16 bytes or longer, so distinct ids never collide.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterledger.functions.columns import built_once

_UUID_PATTERN = r"\A[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"
_UUID_BYTES = 16
_UUID_GROUPS = [(1, 4), (5, 2), (7, 2), (9, 2), (11, 6)]


def pack_record_ids(df: DataFrame) -> DataFrame:
    """Encode ``record_id`` as binary, safe for grouping and joining but not for sorting."""
    return df.withColumn("record_id", _pack_id("record_id"))


def unpack_record_ids(df: DataFrame) -> DataFrame:
    """Decode ``record_id``; the exact inverse of :func:`pack_record_ids`."""
    return df.withColumn("record_id", _unpack_id("record_id"))


@built_once
def _pack_id(col_name: str) -> Column:
    text = F.col(col_name)
    raw_bytes = F.col(col_name).cast("binary")
    return (
        F.when(text.rlike(_UUID_PATTERN), F.unhex(F.replace(text, F.lit("-"))))
        .when(F.octet_length(text) < _UUID_BYTES, raw_bytes)
        .otherwise(F.concat(F.lit(b"\0"), raw_bytes))
    )


@built_once
def _unpack_id(col_name: str) -> Column:
    n_bytes = F.octet_length(col_name)
    hex_groups = (
        F.hex(F.substring(col_name, start, length)) for start, length in _UUID_GROUPS
    )
    return (
        F.when(n_bytes == _UUID_BYTES, F.lower(F.concat_ws("-", *hex_groups)))
        .when(n_bytes < _UUID_BYTES, F.col(col_name).cast("string"))
        .otherwise(F.substring(col_name, 2, n_bytes).cast("string"))
    )
