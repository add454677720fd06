"""Numbers, ids and dates parse exactly as documented."""

import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from kiln.functions import coerce


def parse(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(fn(F.col("s"))).collect()]


def test_decimals(spark):
    values = ["12", " 12.50 ", "-1", ".5", "1e2", "+3", "1,200", "$99", "NaN", "Infinity", "free", "12d", "", None, "٣"]
    expected = [
        Decimal("12"),
        Decimal("12.5"),
        Decimal("-1"),
        Decimal("0.5"),
        Decimal("100"),
        Decimal("3"),
        None,
        None,
        None,
        None,
        None,
        None,
        None,
        None,
        None,
    ]
    assert parse(spark, values, coerce.parse_decimal) == expected


def test_rounding_and_overflow(spark):
    got = parse(spark, ["0.00000000005", "0.00000000004", "1" * 19], coerce.parse_decimal)
    assert got == [Decimal("0.0000000001"), Decimal("0"), None]


def test_ids_must_be_whole(spark):
    values = ["7", "7.0", " 7 ", "7.5", "x7", "1e3", "-2", None]
    assert parse(spark, values, coerce.parse_id) == [7, 7, 7, None, None, 1000, -2, None]


def test_dates(spark):
    d = datetime.date
    values = [
        "2024-02-29",
        "2024-02-30",
        "2023-02-29",
        "2024-03-05 10:11:12",
        "2024-03-05T23:59:59",
        "2024-03-05 24:00:00",
        "3/5/2024",
        "12/31/2024",
        "13/45/2024",
        "5.3.2024",
        "2024-3-5",
        "0000-00-00",
        " 2024-01-01 ",
        "soon",
        None,
    ]
    expected = [
        d(2024, 2, 29),
        None,
        None,
        d(2024, 3, 5),
        d(2024, 3, 5),
        None,
        d(2024, 3, 5),
        d(2024, 12, 31),
        None,
        None,
        None,
        None,
        d(2024, 1, 1),
        None,
        None,
    ]
    assert parse(spark, values, coerce.parse_date) == expected
