"""Rereading held landing rows, releasing them once, and loading sales file by file."""

import datetime as dt
from collections import Counter

import pytest

from ledgerflow.plans import landing_release as release
from ledgerflow.sources.schemas import PRODUCT_CATALOG, SALE_LANDING_RAW

LANDED = dt.datetime(2024, 5, 1, 10)


def sale(sale_id="s1", quantity="2", date="2024-04-30 08:00:00", amount="9.5", product="P000001", vendor="v", hour=0):
    return (sale_id, product, quantity, vendor, date, amount, " eur", f"f{hour}", LANDED + dt.timedelta(hours=hour))


@pytest.mark.parametrize("text, value", [
    ("3.0", 3), ("1e2", 100), (" 12 ", 12), ("-0.5e1", -5), ("2147483647.0", 2147483647), ("2147483648.0", None),
    ("1200e-2", 12), ("1.5", None), ("0.00000000000000000000001", None), ("0e999999999999999999999", 0), ("1e99", None),
    ("000.000", 0), ("1,0", None), ("two", None), ("", None), (None, None), ("-2147483648.00", -2147483648)])
def test_quantities(spark, text, value):
    row = release.reread_landing(spark.createDataFrame([sale(quantity=text)], SALE_LANDING_RAW)).first()
    assert row.Quantity_Sold == value


@pytest.mark.parametrize("text, value", [
    ("2024-02-29T10:11:12", dt.datetime(2024, 2, 29, 10, 11, 12)), (" 31/12/2023 23:59", dt.datetime(2023, 12, 31, 23, 59)),
    ("31/02/2024 10:00", None), ("2024-02-29T10:11", None), ("29/02/2024 24:00", None), ("not a date", None)])
def test_dates(spark, text, value):
    row = release.reread_landing(spark.createDataFrame([sale(date=text)], SALE_LANDING_RAW)).first()
    assert row.Sale_Date == value


@pytest.mark.parametrize("text, value", [("12,5", 12.5), ("1.234,5", None), ("1,2,3", None), (" 7 ", 7.0), ("N/A", None)])
def test_amounts(spark, text, value):
    row = release.reread_landing(spark.createDataFrame([sale(amount=text)], SALE_LANDING_RAW)).first()
    assert row.Sale_Amount == value


def test_rows_are_released_once(spark, tmp_path):
    out = str(tmp_path / "release")
    first = [sale("a", "3.0")] * 3 + [sale("b", "many")] * 2 + [sale("c")]
    release.release_held(spark, spark.createDataFrame(first, SALE_LANDING_RAW), out)
    once = Counter(map(tuple, release.read_worked_off(spark, out).collect()))
    assert sorted((r[0], r[7], n) for r, n in once.items()) == [("a", None, 3), ("b", "missing_quantity", 2)]
    release.release_held(spark, spark.createDataFrame(first, SALE_LANDING_RAW), out)
    assert Counter(map(tuple, release.read_worked_off(spark, out).collect())) == once
    more = spark.createDataFrame([*first, sale("a", "3.0"), sale("d", "1e1")], SALE_LANDING_RAW)
    release.release_held(spark, more, out)
    assert Counter(r.Sale_ID for r in release.read_worked_off(spark, out).collect()) == {"a": 4, "b": 2, "d": 1}


def test_sales_table_is_the_same_however_files_are_loaded(spark, tmp_path):
    catalog = spark.createDataFrame([(5, "P000001", "n", "Toys", 1.0, False)], PRODUCT_CATALOG)
    files = [
        [sale("a", "1"), sale("b", "3.0", product=" p000001 "), sale("x", "none")],
        [sale("a", "2", date="2024-05-01 07:00:00", hour=1), sale("c", product="P9", hour=1)],
        [sale("b", "4", date="01/05/2024 09:30", hour=2), sale("c", "bad", hour=2)],
    ]

    def load(name, *parts):
        root = str(tmp_path / name)
        for i, part in enumerate(parts):
            release.load_sales(spark, f"{root}/sales", f"{root}/held", spark.createDataFrame(part, SALE_LANDING_RAW), catalog, f"b{i}")
        return sorted(map(tuple, release.read_sales(spark, f"{root}/sales").collect()))

    whole = load("whole", sum(files, []))
    assert [(r[0], r[1], r[2], r[4], r[8]) for r in whole] == [
        ("a", "P000001", 5, 2, "EUR"), ("b", "P000001", 5, 4, "EUR"), ("c", "P9", None, 2, "EUR")]
    assert load("in_order", *files) == load("backwards", *files[::-1], files[1], files[0]) == whole
