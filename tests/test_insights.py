"""Money and student reports against the clean tables they follow from."""
from decimal import Decimal

from datasets import data_dir

from kiln import queries as jobs


def test_marts_are_numbered_in_their_stated_order(spark):
    found = jobs.mart_reader(spark, data_dir("sf0.001")).where("mart_name = 'monthly_revenue_summary'").orderBy("row_no").collect()
    assert [r.row_no for r in found] == list(range(1, len(found) + 1))
    months = [r.row_key[0] for r in found]
    assert months == sorted(months, key=lambda m: (m is None, m))
