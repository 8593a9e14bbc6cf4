import re
import unicodedata
from datetime import date, datetime

import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from refundery.functions import dates, ids, text
from tests.compare import evaluate_column_function

text_property_settings = settings(max_examples=10, deadline=None, database=None)


def assert_column_results(
    spark, function, expected: dict, data_type: str = "string"
) -> None:
    assert (
        dict(
            zip(
                expected,
                evaluate_column_function(spark, function, list(expected), data_type),
            )
        )
        == expected
    )


def test_ids_are_zero_padded_but_never_truncated(spark):
    expected = {
        "12345678000199": "12345678000199",
        "01.234.567/0001-99": "01234567000199",
        " 123 ": "00000000000123",
        "123456789012345678": "123456789012345678",
        "": "00000000000000",
        "abc": "00000000000000",
        None: None,
    }
    assert_column_results(spark, ids.normalize_id, expected)


@text_property_settings
@given(
    values=st.lists(
        st.text("0123456789.-/ a\N{ARABIC-INDIC DIGIT ONE}", max_size=25), min_size=30
    )
)
def test_normalized_ids_keep_only_ascii_digits(spark, values):
    expected = [
        "".join(char for char in value if char in "0123456789").rjust(14, "0")
        for value in values
    ]
    assert evaluate_column_function(spark, ids.normalize_id, values) == expected


def test_parses_only_plain_integers(spark):
    expected = {
        " 77\t": 77,
        "+007": 7,
        "-9223372036854775808": -(2**63),
        "0" * 30 + "1": 1,
    }
    invalid = [
        "9223372036854775808",
        "12.3",
        "12.",
        "1e3",
        "1 2",
        "",
        "-",
        "\x0177",
        None,
    ]
    assert_column_results(spark, ids.plain_integer, expected | dict.fromkeys(invalid))


def test_classifies_valid_and_invalid_ids(spark):
    expected = {
        "11222333000181": "valid",
        "00000000000191": "valid",
        "11222333000182": "bad_check_digits",
        "11222333000171": "bad_check_digits",
        "00000000000000": "placeholder",
        "77777777777777": "placeholder",
        "777777777777777": "too_long",
    }
    assert_column_results(spark, ids.id_verdict, expected)


def test_parses_only_valid_year_first_dates(spark):
    same_day = [
        "2024-01-02",
        "2024-1-2",
        " 2024-01-02\n",
        "2024-01-02T23:59:59-03:00",
        "2024-01-02 any\nthing",
    ]
    invalid = [
        "02/01/2024",
        "2024-13-01",
        "2023-02-29",
        "2024-01T10",
        "20240102",
        "0000-01-01",
        "",
        None,
    ]
    partial_dates = {"2024": date(2024, 1, 1), "2024-3": date(2024, 3, 1)}
    assert_column_results(
        spark,
        dates.year_first_date,
        dict.fromkeys(same_day, date(2024, 1, 2))
        | dict.fromkeys(invalid)
        | partial_dates,
    )


def test_batches_are_due_on_odd_days(spark):
    expected = {
        date(2024, 1, 28): date(2024, 1, 29),
        date(2024, 1, 29): date(2024, 1, 31),
        date(2024, 1, 31): date(2024, 2, 1),
        date(2024, 4, 29): date(2024, 5, 1),
    }
    assert_column_results(spark, dates.next_due_day, expected, "date")


def test_batch_window_has_two_day_lookback(spark):
    expected = {date(2024, 3, 1): [date(2024, 2, 28), date(2024, 3, 1)]}
    assert_column_results(
        spark, lambda day: F.array(*dates.batch_window(day)), expected, "date"
    )


def test_timestamps_round_trip_in_session_time_zone_dst_gap(spark):
    timestamps = [
        datetime(2025, 3, 9, 2, 30, 0, 1),
        datetime(1969, 12, 31, 23, 59, 59, 999999),
    ]
    assert (
        evaluate_column_function(
            spark,
            lambda ts: dates.from_micros(dates.to_micros(ts)),
            timestamps,
            "timestamp_ntz",
        )
        == timestamps
    )


def test_floor_division_is_exact(spark):
    values = [-11, -10, -1, 0, 9, 2**62 + 5]
    assert_column_results(
        spark,
        lambda value: dates.floor_div(value, 10),
        {value: value // 10 for value in values},
        "bigint",
    )


def test_whitespace_matches_unicode_property():
    assert set(text.WHITE_SPACE) == set(
        regex.findall(r"\p{White_Space}", "".join(map(chr, range(0xD800))))
    )


def test_converts_names_to_snake_case(spark):
    expected = {
        "numeroPerdcomp": "numero_perdcomp",
        "numeroPERDCOMP": "numero_perdcomp",
        "HTTPResponseCode2": "http_response_code2",
        "possuiPDFAnexo": "possui_pdf_anexo",
        "a1B": "a1_b",
        "x_y": "x_y",
        "contribuinte_Nome": "contribuinte__nome",
    }
    assert {name: text.snake_case(name) for name in expected} == expected
    assert_column_results(spark, text.snake_case_value, expected)


def test_truncates_long_text_by_code_points(spark):
    emoji = "\N{GRINNING FACE}"
    assert_column_results(
        spark,
        lambda value: text.truncate_text(value, 5),
        {emoji * 5: emoji * 5, emoji * 6: emoji * 2 + "...", None: None},
    )
    with pytest.raises(ValueError):
        text.truncate_text(F.lit("x"), 3)


def test_name_folding_matches_unicode_decomposition_for_every_character(spark):
    def reference_fold_name(name: str) -> str:
        unaccented = "".join(
            c
            for c in unicodedata.normalize("NFD", name)
            if not unicodedata.category(c).startswith("M")
        )
        return re.sub("[^A-Z0-9]+", " ", unaccented.upper()).strip()

    # Use only Unicode 3.2 characters, since Python and the JVM may support different Unicode versions.
    characters = [
        chr(code)
        for code in range(1, 0x10000)
        if unicodedata.ucd_3_2_0.category(chr(code))[0] != "C"
    ]
    names = [f" a{character}b-" for character in characters]
    assert evaluate_column_function(spark, text.fold_name, names) == [
        reference_fold_name(name) for name in names
    ]


def test_trigrams_overlap_and_are_distinct(spark):
    assert_column_results(
        spark, text.trigrams, {"AB": [], "A B": ["A B"], "ABABAB": ["ABA", "BAB"]}
    )
