from decimal import Decimal

from pyspark.sql import functions as F

from dayloom.functions import numbers
from tests.support import evaluate


def test_parse_double_accepts_only_decimal_literals(spark):
    valid = {" 64\xa0": 64.0, "-3": -3.0, "5e-02": 0.05, "+.5": 0.5, "7.": 7.0}
    assert evaluate(spark, numbers.parse_double, valid) == list(valid.values())
    invalid = ["NaN", "Infinity", "1d", "12,5", "", "--", "0x10", "1\n2", None]
    assert set(evaluate(spark, numbers.parse_double, invalid)) == {None}


def test_parse_integer_rejects_float_literals_and_overflow(spark):
    texts = [" 4 ", "4.0", "9" * 19, "1e3"]
    assert evaluate(spark, numbers.parse_integer, texts) == [4, None, None, None]


def test_totals_round_half_even_on_decimal_representation(spark):
    values = [0.125, 0.375, 1.015, 2.675, -0.125, 5e12, -1e300, None]
    rounded = evaluate(
        spark,
        lambda v: numbers.total_to_decimal(numbers.to_exact_total(v)),
        values,
        "double",
    )
    expected = ["0.12", "0.38", "1.02", "2.68", "-0.12", "5e12", "-" + "9" * 22 + ".99"]
    assert rounded == [*map(Decimal, expected), None]


def test_exact_sum_keeps_precision_when_large_values_cancel(spark):
    df = spark.sql("SELECT explode(array(1e300D, 0.015D, -1e300D, 0.01D)) AS value")
    total = numbers.total_to_decimal(numbers.exact_sum(df.value))
    assert df.agg(total).first()[0] == Decimal("0.02")


def test_measures_are_divided_before_rounding(spark):
    texts = ["90.3", "90.9", "6e30", "true", "NaN"]
    minutes = evaluate(
        spark, lambda text: numbers.parse_rounded_measure(text, 60), texts
    )
    assert minutes == [1.5, 1.52, 6e30 / 60, None, None]


def test_parse_double_skips_trimming_unpadded_input(spark, monkeypatch):
    monkeypatch.setattr(numbers, "strip", lambda text: F.lit("0"))
    assert evaluate(spark, numbers.parse_double, ["64", "-1e2", " 64"]) == [
        64.0,
        -100.0,
        0.0,
    ]
