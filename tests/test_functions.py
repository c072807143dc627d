"""Test column expressions on individual values. All mojibake and malformed text is synthetic test data."""

import sys
import unicodedata
from datetime import date

import pytest
from pyspark.sql.functions import col, concat_ws, lit

from carefold import codes
from carefold.functions import clinical, dates, text
from carefold.operators.rows import create_literal_df
from tests.support import day, parse_datetime


@pytest.fixture
def check(spark):
    def assert_cases(column_fn, data_type, cases):
        df = create_literal_df(
            spark, [(value,) for value in cases], f"value {data_type}"
        )
        results = [result for (result,) in df.select(column_fn(col("value"))).collect()]
        assert dict(zip(cases, results, strict=True)) == cases

    return assert_cases


def test_decodes_utf8_with_latin1_fallback(check):
    cases = {
        b"Jo\xe3o": "João",
        b"Jo\xc3\xa3o": "João",
        b"\xc3\xa3\xe3": "Ã£ã",
        b"\xc0\xaf": "À¯",
        b"": "",
        None: None,
    }
    check(text.decode_mixed, "binary", cases)


def test_mojibake_is_repaired_once_and_only_for_whole_name(check):
    unchanged = {name: name for name in ("João", "JoÃ£o é", "JoÃ£o €", "", None)}
    cases = {"JoÃ£o": "João", "JoÃ\x83Â£o": "JoÃ£o", **unchanged}
    check(text.ungarble, "string", cases)


def test_only_spaces_count_as_blank(check):
    check(
        text.has_text,
        "string",
        {"84": True, " 8 ": True, "\t": True, "   ": False, "": False, None: None},
    )


def test_ascii_folding_matches_nfd_across_unicode(check):
    all_chars = map(chr, range(sys.maxunicode))
    test_chars = "".join(
        char for char in all_chars if char < "ɐ" or unicodedata.decomposition(char)
    )
    letters = [
        char
        for char in unicodedata.normalize("NFD", test_chars)
        if char.isascii() and char.isalpha()
    ]
    check(
        text.fold_letters,
        "string",
        {test_chars: "".join(letters).lower(), " Zé-Maria ": "zemaria", None: None},
    )


def test_numbers_are_formatted_as_plain_decimals(check):
    cases = {
        40.0: "40",
        40.5: "40.5",
        1e7: "10000000",
        -1.0: "-1",
        -0.0: "0",
        -4e-7: "0",
        5e-7: "0.000001",
        2.3456785: "2.345679",
        999.9999996: "1000",
        1e40: "1" + "0" * 40,
        None: None,
    }
    check(text.plain_number, "double", cases)


def test_age_is_rounded_to_nearest_year(check):
    cases = {
        day("2021-10-01"): 0,
        day("2021-09-30"): 1,
        day("1990-08-01"): 32,
        day("2023-01-01"): -1,
        None: None,
    }
    check(
        lambda birthdate: dates.age_years(birthdate, lit(date(2022, 4, 1))),
        "date",
        cases,
    )


def test_patient_is_active_through_last_day_of_grace_period(check):
    active_cases = dict.fromkeys([day("2022-03-04"), day("2040-01-01")], codes.ACTIVE)
    cases = {
        **active_cases,
        day("2022-03-03"): codes.LOST_TO_FOLLOW_UP,
        None: codes.LOST_TO_FOLLOW_UP,
    }
    check(
        lambda due_date: clinical.retention_label(due_date, lit(date(2022, 4, 1))),
        "date",
        cases,
    )


def test_parse_day_first_returns_null_for_invalid_dates(check):
    valid_cases = dict.fromkeys(["09/03/2021", "9/3/2021"], date(2021, 3, 9))
    invalid_cases = dict.fromkeys(
        ["30/02/2021", "00/00/0000", "2021/03/09", "9/3/2021 x", "", None]
    )
    check(dates.parse_day_first, "string", {**valid_cases, **invalid_cases})


def test_next_midnight_rounds_up_unless_exactly_midnight(check):
    cases = {
        parse_datetime("2022-04-01"): day("2022-04-01"),
        parse_datetime("2022-04-01 00:00:00.000001"): day("2022-04-02"),
    }
    check(dates.next_midnight, "timestamp_ntz", cases)


def test_add_months_clamps_to_month_end():
    assert dates.add_months(day("2019-08-31"), 6) == day("2020-02-29")
    assert dates.add_months(day("2022-01-15"), -13) == day("2020-12-15")


def test_result_value_prefers_numeric_and_result_type_prefers_coded(check):
    def format_result(obs):
        return concat_ws(
            "|",
            clinical.result_value(obs.numeric, obs.coded),
            clinical.result_type(obs.coded),
        )

    cases = {
        (40.0, None): "40|Numerico",
        (None, 23814): "Indectetavel|Qualitativa",
        (None, 1): "|Qualitativa",
        (40.5, 1306): "40.5|Qualitativa",
        (None, None): "|Numerico",
    }
    check(format_result, "struct<numeric: double, coded: int>", cases)
