import math
from datetime import date
from decimal import Decimal
from fractions import Fraction

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from seriesflow.functions import dates, labels, numbers, parsing
from tests.builders import decimal

STORED_VALUES = st.decimals(
    Decimal("-99999999.9999"), Decimal("99999999.9999"), places=4
)
HYPOTHESIS_SETTINGS = settings(
    max_examples=8,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)


def evaluate(frames, function, data_type: str, inputs) -> list:
    """Apply the column function to each input, preserving order. Tuples are passed as multiple columns."""
    rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
    df = frames.of(", ".join(f"c{i} {data_type}" for i in range(len(rows[0]))), rows)
    return [row[0] for row in df.select(function(*map(F.col, df.columns))).collect()]


def assert_function_outputs(frames, function, data_type: str, cases: dict) -> None:
    assert dict(zip(cases, evaluate(frames, function, data_type, cases))) == cases


def round_half_away_from_zero(number: Fraction, places: int) -> Decimal:
    magnitude = math.floor(abs(number) * 10**places + Fraction(1, 2))
    return Decimal(magnitude if number >= 0 else -magnitude).scaleb(-places)


def test_parse_numeral_accepts_only_ascii_numbers(frames):
    valid = {
        " 1.5 ": 1.5,
        "1e3": 1000.0,
        "4.": 4.0,
        "+.5": 0.5,
        "-2E-1": -0.2,
        "1e999": math.inf,
    }
    invalid = [
        ".",
        "",
        "-",
        "1,204",
        "7d",
        "2.5f",
        "NaN",
        "Infinity",
        "0x1F",
        "１２",
        "1\n",
        "\t1",
        "1e",
        None,
    ]
    assert_function_outputs(
        frames, parsing.parse_numeral, "string", valid | dict.fromkeys(invalid)
    )


def test_parse_stored_decimal_rounds_from_original_string(frames):
    cases = {
        "1.23455": decimal("1.2346"),
        "-1.23455": decimal("-1.2346"),
        "1.2345499999999999999999999": decimal("1.2345"),
        "0.00005": decimal("0.0001"),
        "99999999.99994": decimal("99999999.9999"),
        "99999999.99995": None,
        "1e999999999": None,
        "1e-999999999": decimal(0),
        "0e999": decimal(0),
        "7d": None,
    }
    assert_function_outputs(
        frames,
        lambda text: parsing.parse_stored_decimal(text, parsing.parse_numeral(text)),
        "string",
        cases,
    )


def test_parse_date_accepts_only_valid_iso_dates(frames):
    invalid = [
        "",
        "2020-02-30",
        "2021-02-29",
        "2020-1-1",
        "2020",
        " 2020-01-01",
        "2020-01-01\n",
        "0000-01-01",
        None,
    ]
    assert_function_outputs(
        frames,
        parsing.parse_date,
        "string",
        {"2020-02-29": date(2020, 2, 29)} | dict.fromkeys(invalid),
    )


def test_csv_fields_respect_quotes(frames):
    cases = {
        "a,,b,": ["a", "", "b", ""],
        '"a","4,5",6,""': ["a", "4,5", "6", ""],
        '"a","cut': ["a", '"cut'],
    }
    cases |= {'x"y",1"': ['x"y"', '1"'], '"1"2,"",3': ['"1"2', "", "3"]}
    assert_function_outputs(frames, parsing.csv_fields, "string", cases)


def test_redacts_all_api_keys(frames):
    # The API keys are dummy values.
    cases = {
        "?api_key=k1&a=1 and api_key=k2\tend api_key=": "?api_key=***&a=1 and api_key=***\tend api_key=***"
    }
    assert_function_outputs(frames, parsing.redact_api_key, "string", cases)


def test_stored_value_rounds_doubles_from_shortest_representation(frames):
    cases = {
        1.00005: decimal("1.0001"),
        -2.5e-4: decimal("-0.0003"),
        99999999.99995: None,
        math.inf: None,
    }
    assert_function_outputs(frames, numbers.stored_value, "double", cases)


def test_overflow_threshold_matches_decimal_cast_limit(frames):
    boundaries = [
        math.nextafter(numbers.OVERFLOW_THRESHOLD, 0),
        numbers.OVERFLOW_THRESHOLD,
        -numbers.OVERFLOW_THRESHOLD,
    ]
    assert evaluate(frames, numbers.overflows, "double", [*boundaries, math.nan]) == [
        False,
        True,
        True,
        None,
    ]
    assert evaluate(frames, numbers.stored_value, "double", boundaries) == [
        decimal("99999999.9999"),
        None,
        None,
    ]


def test_flags_round_half_away_from_zero(frames):
    flags = map(decimal, [0.4999, 0.5, 1.5, -0.5, 32767.4, 32767.5])
    assert evaluate(frames, numbers.whole_flag, "decimal(12,4)", flags) == [
        0,
        1,
        2,
        -1,
        32767,
        None,
    ]


def test_decimal_and_float_percent_change_round_ties_differently(frames):
    pairs = [
        tuple(map(decimal, pair))
        for pair in [(33, 32), (31, 32), (151.8, 147.2), (1, 0), (None, 1)]
    ]
    exact_changes = evaluate(frames, numbers.percent_change, "decimal(12,4)", pairs)
    assert exact_changes == list(map(decimal, [3.13, -3.13, 3.13, None, None]))
    assert evaluate(frames, numbers.float_percent_change, "decimal(12,4)", pairs) == [
        3.12,
        -3.12,
        3.13,
        None,
        None,
    ]


def test_float_percent_change_is_never_negative_zero(frames):
    (change,) = evaluate(
        frames, numbers.float_percent_change, "double", [(99.9999, 100.0)]
    )
    assert math.copysign(1, change) == 1


@HYPOTHESIS_SETTINGS
@given(st.lists(st.tuples(STORED_VALUES, STORED_VALUES.filter(bool)), min_size=100))
def test_percent_change_is_exact(frames, pairs):
    expected = [
        round_half_away_from_zero((Fraction(value) / Fraction(base) - 1) * 100, 2)
        for value, base in pairs
    ]
    assert evaluate(frames, numbers.percent_change, "decimal(12,4)", pairs) == expected


@HYPOTHESIS_SETTINGS
@given(
    st.lists(st.decimals(-2000, 2000, places=3), min_size=100), st.sampled_from([1, 2])
)
def test_format_percent_matches_python_formatting(frames, values, places):
    formatted = evaluate(
        frames,
        lambda value: labels.format_percent(value, places),
        "decimal(12,4)",
        values,
    )
    assert formatted == [f"{float(value) + 0.0:.{places}f}%" for value in values]


def test_labels(frames):
    cases = {
        decimal(4.25): "4.2%",
        decimal(-0.04): "-0.0%",
        decimal(1234.56): "1234.6%",
        None: None,
    }
    assert_function_outputs(
        frames, lambda value: labels.format_percent(value, 1), "decimal(12,4)", cases
    )
    assert_function_outputs(
        frames, labels.month_label, "date", {date(1955, 9, 1): "September 1955"}
    )
    assert_function_outputs(
        frames, labels.short_month_label, "date", {date(1955, 9, 1): "Sep 1955"}
    )


def test_calendar_helpers(frames):
    assert_function_outputs(
        frames, dates.decade, "date", {date(1969, 12, 31): 1960, date(1970, 1, 1): 1970}
    )
    cases = {1953: [], 1954: [1954], 1973: [1954, 1964]}
    assert_function_outputs(
        frames, lambda year: dates.decade_marks(1954, year), "int", cases
    )
