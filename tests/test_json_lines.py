"""Tests for JSON Lines parsing. All inputs, including the malformed ones, are synthetic."""

import pytest

from meterledger import schemas
from meterledger.operators import validation
from meterledger.sources.json_lines import parse_lines
from tests.plans import get_physical_plan
from tests.samples import make_timestamp, make_df, row, collect_sorted_tuples

RAW_JSON_FIELDS = {
    "record_id": '"r"',
    "meter_id": '"m"',
    "customer_id": '"c"',
    "recording_time": '"2026-03-02T06:15:00"',
    "usage_gallons": "1.5",
}
EXPECTED_RECORD = dict(
    zip(
        RAW_JSON_FIELDS,
        ("r", "m", "c", make_timestamp("03-02 06:15"), 1.5),
        strict=True,
    )
)


def build_json_line(**changed: str) -> str:
    return (
        "{"
        + ", ".join(
            f'"{name}": {text}' for name, text in (RAW_JSON_FIELDS | changed).items()
        )
        + "}"
    )


# (field name, raw JSON value, expected parsed value or None if invalid)
FIELD_PARSING_CASES = [
    ("record_id", r'" é\"\n"', ' é"\n'),
    ("record_id", '""', ""),
    ("record_id", "17", "17"),
    ("record_id", "1.50", "1.50"),
    ("record_id", '"1.50"', "1.50"),
    ("record_id", "12345678901234567890.1", "12345678901234567890.1"),
    ("record_id", "-0", "-0"),
    ("meter_id", "1e2", "1e2"),
    ("meter_id", "1e999", "1e999"),
    ("meter_id", '"true"', "true"),
    ("meter_id", '"[1]"', "[1]"),
    ("meter_id", "true", None),
    ("customer_id", "[1]", None),
    ("customer_id", '{"a": 1}', None),
    ("customer_id", "null", None),
    ("usage_gallons", "4", 4.0),
    ("usage_gallons", "-2.5e2", -250.0),
    ("usage_gallons", '"1.5"', None),
    ("usage_gallons", '"NaN"', None),
    ("usage_gallons", "true", None),
    ("usage_gallons", '{"value": [1]}', None),
    (
        "recording_time",
        '"2026-03-02T06:15:00.000001Z"',
        make_timestamp("03-02 06:15:00.000001"),
    ),
    ("recording_time", '"2026-03-01T23:15:00-05:00"', make_timestamp("03-02 04:15")),
    ("recording_time", '"2026-03-02T06:15+0530"', make_timestamp("03-02 00:45")),
    ("recording_time", '"2026-03-08T02:30:00"', make_timestamp("03-08 02:30")),
    ("recording_time", '"2026-02-30T06:15:00"', None),
    ("recording_time", '"06:15:00"', None),
    ("recording_time", '"now"', None),
    ("recording_time", "2026", None),
]
BLANK_LINES = ["", " \t "]
MALFORMED_LINES = [
    "link down",
    "null",
    "7",
    build_json_line()[:-1],
    build_json_line() + " x",
    build_json_line() + build_json_line(),
    build_json_line() + "," + build_json_line(),
    build_json_line() + "]",
    build_json_line() + ",{}]",
    f"[{build_json_line()}]",
    build_json_line().replace('"', "'"),
]
TOLERATED_LINES = [
    f"  {build_json_line()}\t",
    build_json_line(radio='{"hops": [1, {"record_id": 2}], "hops": 0}'),
    build_json_line(RECORD_ID='"other"', trace='"' + "x" * 20_000 + '"'),
]


@pytest.fixture(scope="module")
def parsed(spark) -> dict[str, tuple]:
    lines = (
        [build_json_line(**{name: text}) for name, text, _ in FIELD_PARSING_CASES]
        + BLANK_LINES
        + MALFORMED_LINES
        + TOLERATED_LINES
    )
    lines_df = make_df(
        spark, [{"line": line} for line in [*lines, "{}"]], schemas.USAGE_LINES
    )
    parsed_rows = collect_sorted_tuples(
        parse_lines(lines_df), "line", "status", *schemas.RECORD_FIELDS
    )
    return {line: tuple(values) for line, *values in parsed_rows}


@pytest.mark.parametrize(("name", "text", "value"), FIELD_PARSING_CASES)
def test_only_invalid_fields_are_null(parsed, name, text, value):
    status = "incomplete" if value is None else "ok"
    assert parsed[build_json_line(**{name: text})] == (
        status,
        *(EXPECTED_RECORD | {name: value}).values(),
    )


@pytest.mark.parametrize(
    ("status", "lines"),
    [("blank", BLANK_LINES), ("malformed", MALFORMED_LINES), ("incomplete", ["{}"])],
)
def test_blank_malformed_and_empty_records_have_all_null_fields(parsed, status, lines):
    assert {line: parsed[line] for line in lines} == dict.fromkeys(
        lines, (status, *[None] * 5)
    )


def test_ignores_whitespace_and_unknown_fields(parsed):
    assert {parsed[line] for line in TOLERATED_LINES} == {
        ("ok", *EXPECTED_RECORD.values())
    }


def test_filters_do_not_reparse_json(landing):
    landing.send(row("03-02 06:15"))
    assert (
        get_physical_plan(validation.accepted(landing.log.read())).count(
            "from_json(ArrayType"
        )
        == 1
    )
