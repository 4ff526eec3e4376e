import csv
from datetime import UTC, date, datetime
from io import StringIO

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfrank.functions import numbers, shop, text, times
from shelfrank.sources.tables import create_local_dataframe
from tests.support import from_epoch_ms, rows


def evaluate_column_function(spark, function, values, data_type="string"):
    df = create_local_dataframe(
        spark, enumerate(values), f"position int, value {data_type}"
    )
    return [result for _, result in rows(df, "position", function(F.col("value")))]


def assert_function_results(spark, function, cases, data_type="string"):
    assert (
        dict(zip(cases, evaluate_column_function(spark, function, cases, data_type)))
        == cases
    )


def test_to_integer_accepts_only_signed_ascii_digits_in_bigint_range(spark):
    valid_cases = {"7": 7, " -7 ": -7, "+007": 7, "-9223372036854775808": -(2**63)}
    invalid_inputs = [
        "9223372036854775808",
        "7.0",
        "7L",
        "\t7",
        "7\n",
        "٧",
        "-",
        "",
        None,
    ]
    assert_function_results(
        spark, text.to_integer, valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_to_number_accepts_only_finite_decimals(spark):
    valid_cases = {"1.2e2": 120.0, " -3 ": -3.0, ".5": 0.5, "7.": 7.0}
    invalid_inputs = ["NaN", "Infinity", "1e999", "12,50", "1d", "0x1p3", ".", "", None]
    assert_function_results(
        spark, text.to_number, valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_to_exact_id_accepts_only_canonical_form(spark):
    assert_function_results(
        spark,
        text.to_exact_id,
        {"7": 7, "-7": -7, "0": 0} | dict.fromkeys(["07", "+7", " 7", "-0", ""]),
    )


def test_to_instant_applies_offset_and_defaults_to_utc(spark):
    valid_cases = {
        "2025-05-30": datetime(2025, 5, 30, tzinfo=UTC),
        "2025-05-30 01:02:03.5": datetime(2025, 5, 30, 1, 2, 3, 500_000, tzinfo=UTC),
        "2025-05-30T01:00:00+02:00": datetime(2025, 5, 29, 23, tzinfo=UTC),
        "2025-05-30T01:00:00-23:30": datetime(2025, 5, 31, 0, 30, tzinfo=UTC),
        "2024-02-29T00:00:00.000001Z": datetime(2024, 2, 29, 0, 0, 0, 1, tzinfo=UTC),
    }
    invalid_inputs = [
        "2025-02-29",
        "2025-05",
        "2025-05-30T25:10:00",
        "2025-05-30T10:15",
        "0000-01-01",
        "now",
        None,
    ]
    assert_function_results(
        spark, text.to_instant, valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_is_json_object_requires_single_well_formed_object(spark):
    # Synthetic inputs that are not valid JSON objects.
    invalid_inputs = [
        '{"a": 1',
        '{"a": 1} x',
        "{}{}",
        "{},{}",
        "{'a': 1}",
        "[{}]",
        "null",
        "",
        None,
    ]
    assert_function_results(
        spark,
        text.is_json_object,
        {"{}": True, ' {"a": [{"b": 1}]}\n': True}
        | dict.fromkeys(invalid_inputs, False),
    )


def test_csv_fields_returns_null_for_malformed_quoting(spark):
    assert_function_results(
        spark,
        text.csv_fields,
        dict.fromkeys(['"open,1', 'mid"dle', '"a"b,1', ' "a"', '"""']),
    )


@settings(max_examples=5, deadline=None, database=None)
@given(
    records=st.lists(
        st.lists(st.text('a ,"\\é🧦', max_size=6), min_size=1, max_size=5), min_size=30
    )
)
def test_csv_fields_round_trips_csv_writer_output(spark, records):
    buffer = StringIO()
    csv.writer(buffer).writerows(records)
    assert evaluate_column_function(
        spark, text.csv_fields, buffer.getvalue().splitlines()
    ) == list(map(tuple, records))


def test_price_range_upper_bounds_are_inclusive(spark):
    cases = {
        0.0: None,
        -1.0: None,
        None: None,
        10.0: "very_low",
        10.01: "low",
        100.0: "medium",
        500.0: "high",
    }
    assert_function_results(
        spark, shop.price_range, cases | {501.0: "very_high"}, "double"
    )


def test_dates_and_formatted_timestamps_use_utc_before_and_after_epoch(spark):
    timestamps = [
        from_epoch_ms(-1),
        from_epoch_ms(0),
        datetime(2025, 5, 29, 23, 59, 51, 631_000, tzinfo=UTC),
    ]
    assert evaluate_column_function(spark, times.utc_date, timestamps, "timestamp") == [
        date(1969, 12, 31),
        date(1970, 1, 1),
        date(2025, 5, 29),
    ]
    assert (
        evaluate_column_function(spark, times.second_stamp, timestamps, "timestamp")[2]
        == "20250529_235951"
    )
    assert (
        evaluate_column_function(
            spark,
            lambda ts: text.to_instant(times.format_iso_timestamp(ts)),
            timestamps,
            "timestamp",
        )
        == timestamps
    )


def test_constant_column_has_exactly_zero_stddev_across_partitions(spark):
    df = spark.range(0, 1000, numPartitions=7).select(F.lit(0.1).alias("x"))
    assert rows(df.agg(numbers.mean("x"), numbers.sample_std("x"))) == [(0.1, 0.0)]


def test_kolmogorov_p_value_matches_tabulated_critical_values(spark):
    def compute_p_value(scaled_statistic):
        return numbers.kolmogorov_p_value(scaled_statistic / 10, F.lit(200), F.lit(200))

    actual = evaluate_column_function(
        spark, compute_p_value, [0.0, 1.3581, 1.6276, 30.0], "double"
    )
    assert actual == [
        1.0,
        pytest.approx(0.05, abs=1e-4),
        pytest.approx(0.01, abs=1e-4),
        0.0,
    ]
