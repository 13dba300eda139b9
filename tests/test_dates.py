"""Test dates built from manually entered year, month and day values against `datetime.date`."""

from datetime import date
from itertools import product

from forecourt.functions.dates import sale_date
from tests.support import make_df, collect_rows

YEARS = [
    None,
    -(2**31),
    0,
    1899,
    1900,
    2000,
    2023,
    2024,
    2100,
    2400,
    2999,
    3000,
    2**31 - 1,
]
MONTHS = [None, *range(-1, 14)]
DAYS = [None, -(2**31), 0, 1, *range(27, 33), 2**31 - 1]


def expected_date(year, month, day):
    try:
        return date(year, month, day) if 1900 <= year <= 2999 else None
    except (TypeError, ValueError):
        return None


def test_sale_date_accepts_only_valid_dates_in_supported_year_range(spark):
    expected = {parts: expected_date(*parts) for parts in product(YEARS, MONTHS, DAYS)}
    date_parts_df = make_df(
        spark, "sale_year int, sale_month int, sale_day int", expected
    )
    assert {
        row[:3]: row[3] for row in collect_rows(date_parts_df.select("*", sale_date()))
    } == expected
