"""Unit tests for the column expression helpers."""

import math
import sys
from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from roadledger.functions import dates, geo, numbers, text
from tests.builders import make_df


@pytest.fixture
def check(spark):
    def assert_outputs(column_fn, cases: dict, data_type: str = "string") -> None:
        df = make_df(spark, f"value {data_type}", [(value,) for value in cases])
        assert [row[0] for row in df.select(column_fn("value")).collect()] == list(
            cases.values()
        )

    return assert_outputs


def test_strip_whitespace_matches_python_isspace(spark):
    chars = [chr(code_point) for code_point in range(0xD800)]
    df = make_df(spark, "symbol string", [(char,) for char in chars])
    whitespace_rows = df.filter(text.strip_whitespace("symbol") == "").collect()
    assert sorted(row.symbol for row in whitespace_rows) == [
        char for char in chars if char.isspace()
    ]


def test_strips_only_leading_and_trailing_whitespace(check):
    padding = "".join(filter(str.isspace, map(chr, range(sys.maxunicode + 1))))
    check(
        text.strip_whitespace,
        {
            f"{padding}A \n\tB{padding}": "A \n\tB",
            " 😠 ": "😠",
            padding: "",
            None: None,
        },
    )
    check(
        text.distinct_pieces, {f"{padding}A \nB{padding},{padding},C": ["A \nB", "C"]}
    )


def test_split_delimited_keeps_empty_and_duplicate_tokens(check):
    check(
        text.split_delimited,
        {"A, B": ["A", " B"], "A,,A,": ["A", "", "A", ""], "": [""], None: None},
    )
    check(lambda col_name: text.split_delimited(col_name, "|"), {"A|B": ["A", "B"]})


def test_splits_into_distinct_trimmed_non_empty_tokens(check):
    check(
        text.distinct_pieces, {"B, A,\tB ,,b": ["B", "A", "b"], " , ": [], None: None}
    )


def test_url_host(check):
    cases = {
        "https://guest@a.example:80/x/y": "guest@a.example:80",
        "https:///x": "",
        "a.example/b": None,
        None: None,
    }
    check(text.url_host, cases)


def test_adds_www_prefix_to_hosts(check):
    cases = {
        "https://example.com/a": "www.example.com",
        "http://example.org:8080/": "www.example.org:8080",
        "https://awww.example.net": "awww.example.net",
        "HTTPS://WWW.example.net": "www.WWW.example.net",
        "example.com": "N/D",
        "example.com/a/b": "www.b",
        None: "N/D",
    }
    check(
        lambda col_name: text.add_www_prefix(
            text.fill_missing_text(text.url_host(col_name))
        ),
        cases,
    )


def test_format_phone(check):
    cases = {
        "(212) 555-0142": "212-555-0142",
        "1-800-555-0199": "180-055-5019",
        "800-555-PLUG": "800-555-PLUG",
        "12345": "123-45-",
        "é٣": "--",
        "": "--",
        None: "000-000-0000",
    }
    check(text.format_phone, cases)


@pytest.mark.parametrize("policy", ["CORRECTED", "EXCEPTION", "LEGACY"])
def test_date_parsing_requires_exact_format_under_every_parser_policy(
    check, configure, policy
):
    configure("spark.sql.legacy.timeParserPolicy", policy)
    bad_iso = [
        "2021-02-29",
        "2020-2-3",
        "2020-02-03 ",
        "2020-02-03\n",
        "2020-02-03T00:00:00",
        "0000-01-01",
        "2020",
        "",
    ]
    check(
        dates.parse_iso_date,
        {"2020-02-29": date(2020, 2, 29), None: None, **dict.fromkeys(bad_iso)},
    )
    bad_us = [
        "02/30/2021",
        "13/05/2020",
        "4/9/21",
        "001/5/2021",
        "1/5/20211",
        "1/5/0000",
        "2021-01-05",
        "١/5/2021",
        "",
    ]
    check(
        dates.parse_us_date,
        {
            "01/05/2021": date(2021, 1, 5),
            "1/5/2021": date(2021, 1, 5),
            **dict.fromkeys(bad_us),
        },
    )


def test_parse_wall_clock_ignores_utc_offset_and_session_time_zone(check, configure):
    configure("spark.sql.session.timeZone", "America/New_York")
    dst_gap_time = datetime(2023, 3, 12, 2, 30, 5)
    cases = {
        f"2023-03-12T02:30:05{offset}": dst_gap_time
        for offset in ("", "Z", "-05:00", "+05:30")
    }
    malformed = [
        "2023-03-12T24:00:00",
        "2023-03-12T02:30",
        "2023-03-12 02:30:05",
        "2023-03-12T02:30:05+5",
    ]
    check(
        dates.parse_wall_clock,
        {**cases, "2023-03-12": datetime(2023, 3, 12), **dict.fromkeys(malformed)},
    )


def test_strict_parsing_fails_on_malformed_text_but_not_on_null(check):
    check(
        lambda col_name: dates.parse_us_date(col_name, strict=True),
        {None: None, "1/2/2003": date(2003, 1, 2)},
    )
    with pytest.raises(PySparkException, match="Malformed date: 02/30/2021"):
        check(
            lambda col_name: dates.parse_us_date(col_name, strict=True),
            {"02/30/2021": None},
        )


def test_month_index_round_trips_to_month_start(check):
    cases = {date(2020, 12, 31): date(2020, 12, 1), date(2021, 1, 1): date(2021, 1, 1)}
    check(
        lambda col_name: dates.month_start(dates.month_index(col_name)), cases, "date"
    )


def test_to_integer_truncates_and_never_fails(check):
    cases = {
        10.0: 10,
        2.05: 2,
        -1.9: -1,
        math.nan: 0,
        -math.inf: 0,
        None: 0,
        1e300: 2**63 - 1,
        -1e300: -(2**63),
    }
    check(numbers.to_integer, cases, "double")
    check(numbers.to_integer, {"2.0": 2, "many": 0})


def test_to_boolean(check):
    check(numbers.to_boolean, {True: True, False: False, None: False}, "boolean")


def test_numeric_parsers_accept_only_plain_decimal_strings(check):
    check(
        numbers.parse_integer,
        {"4": 4, "-04": -4, **dict.fromkeys(["4.0", " 4", "99999999999", "n/a", ""])},
    )
    check(
        numbers.parse_decimal,
        {
            "4": 4.0,
            "-.5": -0.5,
            **dict.fromkeys(["NaN", "Infinity", "1d", "1e999", ""]),
        },
    )


def test_haversine_distance_handles_antimeridian_and_antipodes(spark):
    point_type = "struct<latitude: double, longitude: double>"
    pairs_df = make_df(
        spark,
        f"a {point_type}, b {point_type}",
        [((0, 179.5), (0, -179.5)), ((10, 20), (-10, -160))],
    )
    distances_m = [
        row[0] for row in pairs_df.select(geo.distance_m(col("a"), col("b"))).collect()
    ]
    assert distances_m == pytest.approx(
        [math.radians(degrees) * geo.EARTH_RADIUS_M for degrees in (1, 180)]
    )
