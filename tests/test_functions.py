import random
import sys
from datetime import date

import pytest
from pyspark.sql import functions as F

from raceform.functions import dates, racing, text


@pytest.fixture
def check(spark):
    """Assert that an expression of the column ``x`` maps each input to its expected value."""

    def assert_cases(expression, data_type, cases):
        df = spark.createDataFrame(
            [(value,) for value in cases], f"x {data_type}"
        ).coalesce(1)
        assert [row[0] for row in df.select(expression).collect()] == list(
            cases.values()
        )

    return assert_cases


def test_driver_slug_changes_only_case_and_spaces(check):
    cases = {
        "Ann Lee": "ann_lee",
        " A.J.  O'X\t": "_a.j.__o'x\t",
        "\xc9": "\xe9",
        None: None,
    }
    check(text.driver_slug("x"), "string", cases)


def test_whitespace_constant_matches_unicode_whitespace():
    separators = set("\x1c\x1d\x1e\x1f")
    spaces = {chr(code) for code in range(sys.maxunicode) if chr(code).isspace()}
    assert set(text.WHITESPACE) == spaces - separators


def test_name_normalization_trims_or_removes_whitespace(check):
    check(
        text.canonical_name("x"),
        "string",
        {"\xa0 a  B\t": "a  B", " \u3000": None, "": None},
    )
    check(text.name_key("x"), "string", {"\xa0 a  B\t": "ab", " ": None})


def test_to_number_parses_only_decimal_numbers(check):
    valid = {"5": 5.0, "+3": 3.0, "-1.5e2": -150.0, ".5": 0.5, "7.": 7.0, "007": 7.0}
    invalid = [
        "NaN",
        "Infinity",
        "5d",
        "5f",
        "1,024",
        "0x10",
        "1e",
        ".",
        "",
        "5\n",
        "\u0663",
        None,
    ]
    check(text.to_number(F.col("x")), "string", valid | dict.fromkeys(invalid))


def test_to_race_date_parses_only_valid_iso_dates(check):
    valid = {"2024-02-29": date(2024, 2, 29), "1500-01-01": date(1500, 1, 1)}
    invalid = [
        "2023-02-29",
        "2024-01-32",
        "2024-1-05",
        "2024-01-05 ",
        "2024-01-05\n",
        "2024",
        "",
        None,
    ]
    check(dates.to_race_date("x"), "string", valid | dict.fromkeys(invalid))


def test_serial_ids_are_zero_padded_without_truncation(check):
    check(text.serial_id("team", "x"), "long", {7: "team_0007", 12345: "team_12345"})


def test_decode_utf8_drops_invalid_bytes_like_python(check):
    # Synthetic test data with deliberately malformed UTF-8.
    rng = random.Random(0)
    fragments = [
        bytes([n]) for n in b"a\r\x00\x80\xa0\xbf\xc0\xc3\xe0\xed\xef\xf0\xf4\x90\xff"
    ]
    fragments += [char.encode() for char in "\xe9\ufffd\ufeff\U0001f3c1"]
    samples = [b"".join(rng.choices(fragments, k=8)) for _ in range(500)] + [
        b"",
        b"plain",
    ]
    check(
        text.decode_utf8(F.col("x")),
        "binary",
        {s: s.decode(errors="ignore") for s in samples},
    )


def test_dnf_flag_detects_retirement_statuses(check):
    cases = {
        "Engine": 1,
        "big ACCIDENT": 1,
        "dnf": 1,
        "Brakes": 0,
        "Running": 0,
        None: 0,
    }
    check(racing.dnf_flag("x"), "string", cases)


def test_classify_track_boundary_values(check):
    cases = {
        0.99: "short_flat",
        1.0: "flat_1mile",
        1.04: "flat_1mile",
        2.0: "superspeedway",
    }
    cases |= dict.fromkeys([1.05, 1.99, None], "intermediate_1p5")
    check(racing.classify_track(F.col("x")), "double", cases)


def test_start_bucket_upper_bounds_are_inclusive(check):
    cases = {
        0.5: "front",
        5.0: "front",
        6.0: "upper_mid",
        12.0: "upper_mid",
        24.0: "mid",
    }
    cases |= {40.0: "back"} | dict.fromkeys([0.0, -1.0, 41.0, None])
    check(racing.start_bucket(F.col("x")), "double", cases)
