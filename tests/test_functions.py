"""Test column expressions against plain Python on synthetic edge cases and generated strings."""

import re
from datetime import datetime
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from courselake.functions.measures import percentage
from courselake.functions.parsing import to_date, to_id, to_measure
from courselake.functions.text import WHITESPACE, missing_to_null, strip, title_case
from courselake.operators.coercion import normalize_dates
from tests.support import make_df, batch_settings, collect_sorted

ASCII_SPACE = " \t\n\v\f\r"
EDGE_CASE_NUMBERS = [
    "12",
    "012",
    "+12",
    "12.0",
    "1.2e1",
    "12.5",
    "12.",
    ".5",
    ".",
    "1.2.3",
    "",
    " 12\t",
    "\v12\f",
    "12\x01",
    "\xa012",
    "1 2",
    "١٢",
    "NaN",
    "inf",
    "12d",
    "$5",
    "1,200.00",
    "0x10",
    "1e",
    "e1",
    "-0",
    "0.005",
    "-0.005",
    "0.00499999999999999999999999999999999999999999",
    "1e-400",
    "0e99",
    "9223372036854775807",
    "9223372036854775808",
    "-9223372036854775808",
    "9007199254740993.0",
    "9999999999999999.994",
    "9999999999999999.995",
    "12." + "0" * 60 + "1",
    "0" * 80 + "7",
    "0." + "0" * 50 + "12e52",
    "1" + "0" * 70 + "e-69",
    "1e0000000000002",
    "9" * 5000,
]
EDGE_CASE_DATES = [
    "2024-02-29",
    "2023-02-29",
    "2024-02-30",
    "2024-1-5",
    "2024-01",
    " 2024-01-05\n",
    "1970-01-01",
    "2024-01-05 23:59:59",
    "2024-01-05 24:00:00",
    "2024-01-05 10:00",
    "2024-01-05T10:00:00",
    "2024-09-29 02:30:00",
    "1/2/2024",
    "12/31/2024 ",
    "31/12/2024",
    "1/2/24",
    "0/1/2024",
    "0000-01-01",
    "0001-01-01",
    "1582-10-10",
    "9999-12-31",
    "12024-01-01",
    "today",
    "",
]
DATE_LIKE_PATTERN = r"202[34]-[01][0-3]-[0-3][019]|[01]?2/[0-3]?9/202[34]"
EDGE_CASE_NAMES = [
    "o'dral",
    "McDral",
    "2nd",
    "anne-marie",
    "a  b ",
    " a\tb\nc",
    "ÉCOLE élémentaire",
    "ßig straße",
    "ǆungla",
    "ΟΔΟΣ ΣΟΦΙΑΣ",
    "İSTANBUL ALİ  x",
    "иван ПЕТРОВ",
    "アイ・ウa",
    "d’arc",
    "😀smile",
    "$1 \\",
]


def apply(spark, column_fn, texts):
    df = make_df(spark, "place int, text string", enumerate(texts))
    return [
        value
        for _, value in sorted(df.select("place", column_fn(F.col("text"))).collect())
    ]


def parse_decimal(text):
    text = text.strip(ASCII_SPACE)
    numeric_match = re.fullmatch(
        r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text, re.ASCII
    )
    return Decimal(text) if numeric_match else None


def expected_id(text):
    value = parse_decimal(text)
    is_int64 = value is not None and -(2**63) <= value < 2**63 and value == int(value)
    return int(value) if is_int64 else None


def expected_measure(text):
    value = parse_decimal(text)
    if value is None or value.copy_abs() >= Decimal("9999999999999999.995"):
        return None
    return value.quantize(Decimal("0.01"), ROUND_HALF_UP, Context(prec=30))


def expected_date(text):
    text = text.strip(ASCII_SPACE)
    formats_by_pattern = {
        r"\d{4}-\d\d-\d\d": "%Y-%m-%d",
        r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d": "%Y-%m-%d %H:%M:%S",
        r"\d\d?/\d\d?/\d{4}": "%m/%d/%Y",
    }
    for pattern, date_format in formats_by_pattern.items():
        if re.fullmatch(pattern, text):
            try:
                return datetime.strptime(text, date_format).date()
            except ValueError:
                return None
    return None


def batch_strategy(elements):
    return st.lists(elements, min_size=100, max_size=100)


@batch_settings
@given(
    batch_strategy(
        st.from_regex(
            r" ?[+-]?[0159]{0,20}\.?[059]{0,4}(e-?[0-9]{1,2})?", fullmatch=True
        )
    )
)
@example(EDGE_CASE_NUMBERS)
def test_numeric_parsing_matches_python_decimal(spark, texts):
    assert apply(spark, to_id, texts) == [expected_id(text) for text in texts]
    assert apply(spark, to_measure, texts) == [expected_measure(text) for text in texts]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_extreme_exponents_do_not_fail_or_hang(spark, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    texts = ["1e2147483647", "1e-999999999", "0e99999999999999999999", None]
    assert apply(session, to_id, texts) == [None, None, 0, None]
    assert apply(session, to_measure, texts) == [None, 0, 0, None]


@batch_settings
@given(batch_strategy(st.from_regex(DATE_LIKE_PATTERN, fullmatch=True)))
@example(EDGE_CASE_DATES)
def test_to_date_parses_only_supported_formats(spark, texts):
    assert apply(spark, to_date, texts) == [expected_date(text) for text in texts]


def test_normalize_dates_accepts_only_valid_calendar_dates(spark):
    years = ("0000", "0001", "1582", "1900", "2023", "2024", "9999")
    dates = [
        f"{y}-{month:02}-{day:02}"
        for y in years
        for month in range(14)
        for day in range(33)
    ]
    texts = [*dates, *EDGE_CASE_DATES, "2024-01-05\n"]
    result = normalize_dates(make_df(spark, "place int, date string", enumerate(texts)))
    expected = [parsed and parsed.isoformat() for parsed in map(expected_date, texts)]
    assert collect_sorted(result) == list(enumerate(expected))


def test_custom_formats_apply_to_iso_like_strings(spark):
    df = make_df(spark, "date string", [("2024-01-05",)])
    assert collect_sorted(normalize_dates(df, formats=["yyyy-dd-MM"])) == [
        ("2024-05-01",)
    ]


def test_date_columns_and_formats_are_configurable(spark):
    df = make_df(spark, "candidate string, Due_Date string", [("Ann", "31.12.2024")])
    assert collect_sorted(normalize_dates(df)) == [(None, None)]
    assert collect_sorted(normalize_dates(df, ["Due_Date"], ["d.M.yyyy"])) == [
        ("Ann", "2024-12-31")
    ]


@batch_settings
@given(batch_strategy(st.text("abZY éÉßǅяЯア'’-2\t\xa0", max_size=12)))
@example(EDGE_CASE_NAMES)
def test_title_case_and_strip_match_python(spark, texts):
    assert apply(spark, title_case, texts) == [text.title() for text in texts]
    assert apply(spark, strip, texts) == [text.strip() for text in texts]


def test_strip_trims_all_whitespace_characters_and_preserves_others(spark):
    zero_width = "\N{ZERO WIDTH SPACE}"
    texts = [f"{WHITESPACE}a b{WHITESPACE}", WHITESPACE, zero_width, None]
    assert apply(spark, strip, texts) == ["a b", "", zero_width, None]


def test_missing_to_null_requires_exact_token_match(spark):
    texts = ["", "NA", "#N/A N/A", " NA", "none", "Na"]
    assert apply(spark, missing_to_null, texts) == [
        None,
        None,
        None,
        " NA",
        "none",
        "Na",
    ]


def test_percentage_rounds_half_up(spark):
    pairs = [(0, 0), (2, 3), (23, 160), (201, 20000), (2**60, 2**61)]
    df = make_df(spark, "a long, b long", pairs)
    result = df.select("a", percentage(F.col("a"), F.col("b")))
    assert [pct for _, pct in collect_sorted(result)] == [
        None,
        66.67,
        14.38,
        1.01,
        50.0,
    ]
