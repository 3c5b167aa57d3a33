"""Parsers for the API's JSON response bodies: ``{"observations": [{"date": ..., "value": ...}, ...]}``."""

import secrets
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unparsed",
}

JSON_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'

OBSERVATION_SCHEMA = "struct<date: string, value: string>"
JSON_OBJECT_SCHEMA = "map<string, string>"

# JSON type by a value's first character after _prefix_strings. Anything else is null or a number.
JSON_TYPES_BY_PREFIX = {
    "_": "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
}

# Randomly generated per process so it cannot collide with payload content. Never appears in output.
END_SENTINEL = secrets.token_hex(16)


def _quote_numbers(body: Column, field: str) -> Column:
    """Quote a field's JSON numbers to preserve their original digits, which Spark would otherwise reformat."""
    return F.regexp_replace(
        body,
        rf'"{field}"(\s*+:\s*+)({JSON_NUMBER_PATTERN})(?=\s*+[,}}])',
        f'"{field}"$1"$2"',
    )


def _prefix_strings(body: Column) -> Column:
    """Prefix every key and string with an underscore to distinguish strings from other types when read as text."""
    return F.regexp_replace(body, JSON_STRING_PATTERN, '"_$1"')


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, binding ``value`` through a single-element array so it is evaluated only once."""
    return F.transform(F.array(value), func)[0]


def _parse_json_strict(text: Column, data_type: str) -> Column:
    """Parse ``text`` as ``data_type``, returning null unless the entire input is one well-formed JSON value.

    ``from_json`` stops after the first value and returns partial results for malformed input. To detect this, the text
    is wrapped in an array between two random sentinels. Input that closes the array early or opens another one
    displaces a sentinel. ``data_type`` must support a ``seal`` field to hold the sentinel.
    """
    sentinel = f'{{"seal":"{END_SENTINEL}"}}'
    envelope = F.concat(
        F.lit(f'{{"content":[{sentinel},'), text, F.lit(f",{sentinel}]}}")
    )

    def unwrap_if_valid(parsed: Column) -> Column:
        before, value, after = (F.get(parsed["content"], index) for index in range(3))
        return F.when(
            parsed["unparsed"].isNull()
            & (before["seal"] == END_SENTINEL)
            & (after["seal"] == END_SENTINEL),
            value,
        )

    return _evaluate_once(
        F.from_json(
            envelope,
            f"content array<{data_type}>, unparsed string",
            STRICT_JSON_OPTIONS,
        ),
        unwrap_if_valid,
    )


def parse_payload_observations(
    body: Column, verbatim_fields: Sequence[str] = ("date", "value")
) -> Column:
    """Extract each observation's ``date`` and ``value`` as strings. Returns null if there is no observations array.

    JSON numbers in ``verbatim_fields`` keep their original formatting. Non-object elements become nulls at the
    same position; only bodies that contain them are reparsed element by element.
    """
    quoted = reduce(_quote_numbers, verbatim_fields, body)

    def parse_array(text: Column, field_name: str, element_type: str) -> Column:
        return _parse_json_strict(
            text, f"struct<seal: string, {field_name}: array<{element_type}>>"
        )[field_name]

    def parse_observation(element: Column, prefixed: Column) -> Column:
        return F.when(
            prefixed.startswith("{"), F.from_json(element, OBSERVATION_SCHEMA)
        )

    arrays = parse_array(quoted, "observations", "string"), parse_array(
        _prefix_strings(body), "_observations", "string"
    )
    return F.coalesce(
        parse_array(quoted, "observations", OBSERVATION_SCHEMA),
        F.zip_with(*arrays, parse_observation),
    )


def extract_payload_fields(body: Column) -> Column:
    """Return ``level``, ``field_name`` and ``json_type`` for each top-level field and each observation field.

    Duplicate keys within an object resolve to the last value. Returns null unless the body is a well-formed object.
    """

    def deduplicate_keys(json_map: Column) -> Column:
        keys = F.map_keys(json_map)
        entries = F.map_entries(json_map)
        count = F.size(keys)
        deduplicated = F.filter(
            entries,
            lambda entry, i: ~F.array_contains(
                F.slice(keys, i + 2, count), entry["key"]
            ),
        )
        return F.when(F.size(F.array_distinct(keys)) == count, entries).otherwise(
            deduplicated
        )

    def describe_fields(level: str, entries: Column) -> Column:
        def describe_field(entry: Column) -> Column:
            type_cases = [
                F.when(entry["value"].startswith(prefix), type_name)
                for prefix, type_name in JSON_TYPES_BY_PREFIX.items()
            ]
            json_type = F.coalesce(
                *type_cases, F.when(entry["value"].isNull(), "null"), F.lit("number")
            )
            name = F.substr(entry["key"], F.lit(2))
            return F.struct(
                F.lit(level).alias("level"),
                name.alias("field_name"),
                json_type.alias("json_type"),
            )

        return F.transform(entries, describe_field)

    def describe_payload(entries: Column) -> Column:
        observations = F.get(
            F.filter(entries, lambda entry: entry["key"] == "_observations"), 0
        )["value"]
        elements = F.from_json(
            F.when(observations.startswith("["), observations).otherwise("[]"),
            "array<string>",
        )
        objects = F.filter(elements, lambda element: element.startswith("{"))
        obs_entries = F.transform(
            F.transform(objects, lambda text: F.from_json(text, JSON_OBJECT_SCHEMA)),
            deduplicate_keys,
        )
        return F.concat(
            describe_fields("body", entries),
            describe_fields("observation", F.flatten(obs_entries)),
        )

    return _evaluate_once(
        _evaluate_once(
            _parse_json_strict(_prefix_strings(body), JSON_OBJECT_SCHEMA),
            deduplicate_keys,
        ),
        describe_payload,
    )


def payload_error_reason(body: Column) -> Column:
    """Classify why a body has no observations array: ``not_object``, ``missing_key`` or ``not_array``."""
    has_key = F.map_contains_key(
        _parse_json_strict(body, JSON_OBJECT_SCHEMA), "observations"
    )
    return (
        F.when(has_key, "not_array")
        .when(~has_key, "missing_key")
        .otherwise("not_object")
    )
