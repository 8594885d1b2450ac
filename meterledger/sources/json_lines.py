"""Parse the JSON lines sent by meters into typed columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterledger.functions.columns import built_once
from meterledger.schemas import RECORD_FIELDS

_ID_FIELDS = ("record_id", "meter_id", "customer_id")
_END_SENTINEL = "_end_of_line"
_JSON_ARRAY_SCHEMA = (
    "array<struct<record_id: string, meter_id: string, customer_id: string,"
    f" recording_time: string, usage_gallons: double, {_END_SENTINEL}: string>>"
)
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Matches the string forms of a JSON number after a round trip through a double.
_ROUNDED_NUMBER = r'\A(-?\d+\.\d+(E-?\d+)?|"?-?Infinity"?|0)\z'
_STRING_OR_NUMBER = r'"((?:[^"\\]++|\\.)*+)"|(-?\d[\d.eE+-]*+)'

_ISO_LOCAL_TIME = r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d(:\d\d(\.\d+)?)?"
_ISO_OFFSET = r"(Z|[+-]\d\d(:?\d\d)?)"


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse the ``line`` column into the five record fields and a ``status``, keeping every row.

    The status is ``blank`` for empty or whitespace-only lines; ``malformed`` for anything other
    than exactly one complete JSON object; ``incomplete`` if a field is missing, null or of the
    wrong type (only that field is set to null); and ``ok`` otherwise.
    """
    parsed = F.col("_object")
    fields = {name: _parse_id(name) for name in _ID_FIELDS}
    fields |= {
        "recording_time": _parse_recording_time(),
        "usage_gallons": parsed["usage_gallons"],
    }
    has_null_field = F.greatest(*(F.isnull(name) for name in RECORD_FIELDS))
    unparsed_status = F.when(F.col("line").rlike(r"(?U)\S"), "malformed").otherwise(
        "blank"
    )
    status = (
        F.when(parsed.isNull(), unparsed_status)
        .when(has_null_field, "incomplete")
        .otherwise("ok")
    )
    return (
        _with_parsed_object(lines_df)
        .withColumns(fields)
        .withColumn("status", status)
        .drop("_object")
    )


def _with_parsed_object(lines_df: DataFrame) -> DataFrame:
    """Add an ``_object`` struct column, which is null unless the line is exactly one JSON object.

    Spark's parser ignores anything after the first value. To detect trailing content, the line is
    wrapped in an array with a sentinel appended, which must parse as the second and last element.
    """
    sentinel = F.xxhash64("line").cast("string")
    wrapped_json = F.concat(
        F.lit("["), "line", F.lit(f',{{"{_END_SENTINEL}":"'), sentinel, F.lit('"}]')
    )
    objects = F.col("_objects")
    is_single_object = (F.size(objects) == 2) & (
        F.get(objects, 1)[_END_SENTINEL] == sentinel
    )
    # Use a generator so that predicate pushdown cannot duplicate the parse into later filters.
    parsed_once = F.explode(
        F.array(F.from_json(wrapped_json, _JSON_ARRAY_SCHEMA, _STRICT_JSON_OPTIONS))
    )
    return (
        lines_df.withColumn("_objects", parsed_once)
        .withColumn("_object", F.when(is_single_object, F.get(objects, 0)))
        .drop("_objects")
    )


@built_once
def _parse_id(field_name: str) -> Column:
    """Parse an ID sent as a JSON string or number, returning null for other types.

    Spark also coerces booleans, objects and arrays to strings, so the rare ID that resembles one
    is reparsed to check its JSON type. Spark rounds non-integer numbers, so an ID that resembles
    one is reparsed with all numbers quoted to preserve the original digits.
    """
    id_string = F.col("_object")[field_name]
    id_variant = F.from_json("line", f"{field_name} variant", _STRICT_JSON_OPTIONS)[
        field_name
    ]
    is_ambiguous = (
        id_string.startswith("{")
        | id_string.startswith("[")
        | id_string.isin("true", "false")
    )
    quoted_line = F.regexp_replace("line", _STRING_OR_NUMBER, '"$1$2"')
    return (
        F.when(
            id_string.rlike(_ROUNDED_NUMBER),
            F.from_json(quoted_line, f"{field_name} string")[field_name],
        )
        .when(~is_ambiguous, id_string)
        .when(F.schema_of_variant(id_variant) == "STRING", id_string)
    )


@built_once
def _parse_recording_time() -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset. Other formats yield null."""
    raw_time = F.col("_object.recording_time")
    with_offset = F.when(
        raw_time.rlike(rf"\A{_ISO_LOCAL_TIME}\z"), F.concat(raw_time, F.lit("Z"))
    ).when(raw_time.rlike(rf"\A{_ISO_LOCAL_TIME}{_ISO_OFFSET}\z"), raw_time)
    # Spark only parses an offset if the timestamp includes seconds.
    has_seconds = F.substring(raw_time, 17, 1) == ":"
    normalized = F.when(has_seconds, with_offset).otherwise(
        F.overlay(with_offset, F.lit(":00"), 17, 0)
    )
    return normalized.try_cast("timestamp_ltz")
