"""Tests for packing and unpacking record IDs. All IDs are synthetic."""

from meterledger import schemas
from meterledger.functions.record_ids import pack_record_ids, unpack_record_ids
from tests.samples import make_df, collect_sorted_tuples

UUID = "61626364-6566-6768-696a-6b6c6d6e6f70"
UUID_BYTES_AS_TEXT = "abcdefghijklmnop"
UUID_LIKE_IDS = [
    UUID.upper(),
    f"{UUID}\n",
    f" {UUID}",
    UUID.replace("-", ""),
    f"\0{UUID_BYTES_AS_TEXT}",
]
RECORD_IDS = [
    UUID,
    UUID_BYTES_AS_TEXT,
    *UUID_LIKE_IDS,
    UUID_BYTES_AS_TEXT[1:],
    "é" * 8,
    "🙂",
    "x" * 5_000,
    "\0",
    "",
    None,
]


def test_packed_ids_are_unique_and_round_trip(spark):
    df = make_df(
        spark, [(record_id, record_id) for record_id in RECORD_IDS], schemas.RECORD
    )
    packed_ids = dict(
        collect_sorted_tuples(pack_record_ids(df), "meter_id", "record_id")
    )
    assert packed_ids[UUID] == UUID_BYTES_AS_TEXT.encode() and len(
        set(packed_ids.values())
    ) == len(RECORD_IDS)
    assert collect_sorted_tuples(
        unpack_record_ids(pack_record_ids(df).repartition(2))
    ) == collect_sorted_tuples(df)
