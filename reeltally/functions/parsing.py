"""Parse API response text into typed values. Malformed input returns null or a documented default, never an error."""

from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_JSON_STRING = r'(?s)"((?:[^"\\]++|\\.)*+")'

# Random field name, so input data cannot collide with it or spoof it.
_SENTINEL = f"seal_{uuid4().hex}"

STRING_TAG = "$"

# ISO 8601 duration pattern and the seconds per unit, in capture group order.
_DURATION_PATTERN = r"\AP(?:(\d{1,9})W)?(?:(\d{1,9})D)?(?:T(?:(\d{1,9})H)?(?:(\d{1,9})M)?(?:(\d{1,9})S)?)?\z"
_UNIT_SECONDS = {
    "weeks": 604_800,
    "days": 86_400,
    "hours": 3_600,
    "minutes": 60,
    "seconds": 1,
}


def parse_json_object(text: Column, schema: str) -> Column:
    """Parse `text` with a struct or string map `schema`, returning null unless it is exactly one JSON object."""
    # from_json ignores anything after the first value, so wrap the input in an array and require the sentinel
    # to be the next element. Input that closes the array early cannot spoof the sentinel.
    is_struct = schema.startswith("struct<")
    schema_with_sentinel = (
        schema.replace("<", f"<{_SENTINEL}:string,", 1) if is_struct else schema
    )
    wrapped_json = F.concat(F.lit("["), text, F.lit(f',{{"{_SENTINEL}":"seal"}}]'))
    parsed = F.from_json(
        F.concat(F.lit(f'{{"{_SENTINEL}":'), wrapped_json, F.lit("}")),
        f"struct<{_SENTINEL}:array<{schema_with_sentinel}>,flawed:string>",
        {**_STRICT_JSON, "columnNameOfCorruptRecord": "flawed"},
    )

    def has_sentinel(elements: Column) -> Column:
        return (F.size(elements) == 2) & F.get(elements, 1)[_SENTINEL].isNotNull()

    # from_json also continues past both type mismatches and syntax errors. To distinguish them, parse only the
    # corrupt records a second time, using a schema without the data fields.
    is_well_formed = has_sentinel(
        parse_json_value(wrapped_json, f"array<struct<{_SENTINEL}:string>>")
    )
    valid_records = F.filter(
        F.array(parsed),
        lambda x: has_sentinel(x[_SENTINEL]) & (x.flawed.isNull() | is_well_formed),
    )
    objects = F.transform(
        valid_records,
        lambda x: (
            x[_SENTINEL][0].dropFields(_SENTINEL) if is_struct else x[_SENTINEL][0]
        ),
    )
    return F.get(objects, 0)


def parse_json_value(text: Column, schema: str) -> Column:
    """Parse text that is known to be valid JSON. Values that do not match `schema` become null."""
    return F.from_json(text, schema, _STRICT_JSON)


def tag_strings(json_text: Column) -> Column:
    """Prefix every JSON key and string with `STRING_TAG` to distinguish them from other types when read as text."""
    return F.regexp_replace(json_text, _JSON_STRING, f'"\\{STRING_TAG}$1')


def parse_counter(text: Column, if_absent: int | None = None) -> Column:
    """Parse a counter of 1 to 18 digits. Return `if_absent` if it is missing and null if it is malformed."""
    return F.when(text.isNull(), if_absent).when(
        text.rlike(r"\A\d{1,18}\z"), text.try_cast("bigint")
    )


def published_date(timestamp: Column) -> Column:
    """Parse the leading `YYYY-MM-DD` of a timestamp string, ignoring both its time zone and the session's."""
    return F.when(
        timestamp.rlike(r"\A(?!0000)\d{4}-\d\d-\d\d"),
        F.substring(timestamp, 1, 10).try_cast("date"),
    )


def parse_duration_seconds(duration: Column) -> Column:
    """Convert an ISO 8601 duration (weeks through seconds) to seconds, returning 0 if it is missing or malformed."""
    units = _extract_duration_units(duration)
    return F.coalesce(
        sum(units[unit] * seconds for unit, seconds in _UNIT_SECONDS.items()), F.lit(0)
    )


def parse_legacy_duration_seconds(duration: Column) -> Column:
    """Convert a duration to seconds as legacy extractions did, returning 0 unless it is a valid time of day."""
    units = _extract_duration_units(duration)
    is_valid_time = (
        duration.startswith("PT")
        & (units["hours"] < 24)
        & (units["minutes"] < 60)
        & (units["seconds"] < 60)
    )
    return F.when(is_valid_time, parse_duration_seconds(duration)).otherwise(0)


def _extract_duration_units(duration: Column) -> dict[str, Column]:
    return {
        unit: F.concat(
            F.lit("0"), F.regexp_extract(duration, _DURATION_PATTERN, group)
        ).cast("bigint")
        for group, unit in enumerate(_UNIT_SECONDS, start=1)
    }
