"""Column expressions on literal inputs, including the awkward ones."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from ledgerflow.functions import (
    amount_or_zero,
    day_of_week,
    growth_pct,
    month_index,
    month_start,
    normalize_email,
    parse_day_first_date,
    parse_event_timestamp,
    product_id_or_zero,
    round_ratio,
    strip_text,
    whole_years,
)


def one_col(spark, values, typ="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {typ}")


def test_strip_text_removes_any_white_space(spark):
    df = one_col(spark, [" Coral Coast ", "\tX ", " a b　", None, "inner  kept"])
    got = [r[0] for r in df.select(strip_text("v")).collect()]
    assert got == ["Coral Coast", "X", "a b", None, "inner  kept"]


def test_strip_text_trims_without_searching_the_text(spark):
    spaces = [chr(i) for i in range(0x3001) if chr(i).isspace() and not 0x1C <= i <= 0x1F]
    df = one_col(spark, [f"{c}a{c}b{c}{c}" for c in [*spaces, "\u200b"]]).select(strip_text("v"))
    assert [r[0] for r in df.collect()] == [*[f"a{c}b" for c in spaces], "\u200ba\u200bb\u200b\u200b"]
    assert "regexp" not in df._jdf.queryExecution().optimizedPlan().toString()


def test_normalize_email(spark):
    df = one_col(spark, ["  A@Example.COM\t", None])
    assert [r[0] for r in df.select(normalize_email("v")).collect()] == ["a@example.com", None]


def test_amounts_round_half_away_and_fall_back_to_zero(spark):
    df = one_col(spark, ["abc", None, "1.005", "1e3", "-0.005", " 12.50 ", " 7.5", "1,250.00",
                         "USD 40.00", "+7.5", "2.5E2", "41.", ".5", "--"])
    got = [r[0] for r in df.select(amount_or_zero("v")).collect()]
    assert got == [Decimal(x) for x in ["0.00", "0.00", "1.01", "1000.00", "-0.01", "12.50", "7.50",
                                        "0.00", "0.00", "7.50", "250.00", "41.00", "0.50", "0.00"]]


def test_amount_too_large_fails_the_job(spark):
    df = one_col(spark, ["1e14"])
    with pytest.raises(PySparkException):
        df.select(amount_or_zero("v")).collect()


def test_product_ids(spark):
    df = one_col(spark, ["abc", None, "1001.0", " 1010", "-1", "N/A", "0"])
    assert [r[0] for r in df.select(product_id_or_zero("v")).collect()] == [0, 0, 1001, 1010, -1, 0, 0]


def test_usual_numbers_are_cast_without_stripping(spark):
    padded = one_col(spark, ["12\n", "12\u2028", "\u00a012", "12", "123456789012345678"])
    assert [r[0] for r in padded.select(product_id_or_zero("v")).collect()] == [12] * 4 + [123456789012345678]
    padded = one_col(spark, ["-1.5\n", "-1.5\u2028", "\u00a0-1.5", "-1.50"])
    assert [r[0] for r in padded.select(amount_or_zero("v")).collect()] == [Decimal("-1.50")] * 4
    for parsed in (product_id_or_zero("v"), amount_or_zero("v")):
        expression = padded.select(parsed)._jdf.queryExecution().analyzed().toString()
        assert "trim" not in expression.split(" THEN ")[0]


def test_day_first_dates(spark):
    df = one_col(spark, ["03/08/2023", "3/8/2023", "2024-10-03", "31/02/2020", "junk", "2021/07/15",
                         "00/00/0000", "2024-02-30", None])
    got = [r[0] for r in df.select(parse_day_first_date("v")).collect()]
    assert got == [dt.date(2023, 8, 3), dt.date(2023, 8, 3), dt.date(2024, 10, 3), None, None, None,
                   None, None, None]


def test_event_timestamps_in_utc(spark):
    df = one_col(spark, ["3/8/2023 10:11", "2024-10-03", "2024-10-03 10:11:12+02:00",
                         "2024-10-03T10:11:12Z", "31/02/2024 10:00", "pending", "0000-00-00 00:00:00",
                         "15/06/2021 08:18:07", "01/01/2021"])
    got = [r[0] for r in df.select(parse_event_timestamp("v")).collect()]
    assert got == [dt.datetime(2023, 8, 3, 10, 11), dt.datetime(2024, 10, 3),
                   dt.datetime(2024, 10, 3, 8, 11, 12), dt.datetime(2024, 10, 3, 10, 11, 12), None, None,
                   None, dt.datetime(2021, 6, 15, 8, 18, 7), dt.datetime(2021, 1, 1)]


def test_calendar_parts(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 7, 23, 59), dt.date(2024, 2, 29))], "ts timestamp, d date")
    row = df.select(day_of_week("ts"), month_start("ts"),
                    whole_years("d", dt.date(2025, 2, 28)), whole_years("d", dt.date(2025, 3, 1)),
                    whole_years(F.lit(dt.date(2026, 1, 1)), dt.date(2025, 7, 31)),
                    month_index(F.lit(dt.date(2024, 3, 1)), F.lit(dt.date(2024, 2, 1)))).first()
    assert list(row) == [0, dt.date(2024, 1, 1), 0, 1, 0, -1]


def test_exact_ratio_rounding(spark):
    df = spark.createDataFrame([(23, 80), (-23, 80), (1, 0), (2, 3), (None, 3)], "n long, d long")
    got = [r[0] for r in df.select(round_ratio("n", "d", 1, multiplier=100)).collect()]
    assert got == [Decimal("28.8"), Decimal("-28.8"), None, Decimal("66.7"), None]


def test_growth_flips_sign_on_negative_previous(spark):
    df = spark.createDataFrame([(Decimal("0.00"), Decimal("200.00")), (Decimal("30.01"), Decimal("0.00")),
                                (Decimal("103.00"), Decimal("80.00")), (Decimal("10.00"), Decimal("-20.00")),
                                (Decimal("10.00"), None)], "c decimal(25,2), p decimal(25,2)")
    got = [r[0] for r in df.select(growth_pct("c", "p")).collect()]
    assert got == [Decimal("-100.00"), None, Decimal("28.75"), Decimal("-150.00"), None]


def test_product_ids_are_truncated_and_never_silently_lost(spark):
    texts = ["1005.9999999", "-7.99999999999999999999", "1.5e3", ".5", "junk", None]
    frame = spark.createDataFrame([(t,) for t in texts], "v string")
    assert [r[0] for r in frame.select(product_id_or_zero("v")).collect()] == [1005, -7, 1500, 0, 0, 0]
    for large in ("1e40", "9223372036854775808"):
        with pytest.raises(Exception, match="product id out of range"):
            spark.createDataFrame([(large,)], "v string").select(product_id_or_zero("v")).collect()
