"""Test dataset variants. All added rows, credentials and malformed records are synthetic."""

from datetime import date
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from regulars.sources.schemas import SCHEMAS

FIRST_ADDED_ROW_NO = 10**12


def _listing(
    r_id, city="Zoraquil", rating="4.2", cost="₹ 250", cuisine="Asian", address="1 Lane"
):
    name = 'The "Q", \\ Inn\r\n'
    return (r_id, name, city, rating, "1K+ ratings", cost, cuisine, "", "", address, "")


def _order(user_id, r_id, day=date(2019, 3, 4), qty=2.0, amount=500.0, currency="INR"):
    return (day, qty, amount, currency, user_id, r_id)


def _account(user_id, email, gender="Female", occupation="Studying"):
    pii_values = ("Made Up", email, "made-up-secret")
    return (user_id, *pii_values, 30, gender, "", occupation, " a,b ", None, 3)


EDGE_CASE_ROWS = {
    "restaurants": [
        _listing(1, city="a, b,\u2003old-TOWN\u00a0", cuisine=",Asian, ASIAN\t,Crème,"),
        _listing(1, city="Elsewhere", rating="1.0"),
        _listing(2, city="area,", rating="--", cuisine="Unknown"),
        _listing(3, city="d'ÉRA 2nd", rating=" 3.5 ", cost="Rs. 2,7 ५5"),
        _listing(4, rating="0.0", cuisine="made-up advert"),
        _listing(5, cost="1" * 19),
        _listing(6, cost="free"),
        _listing(7, address=None),
        _listing(8, city=None),
        _listing(9, rating="4,1", cost="Rs. 1,200.50"),
        _listing(
            10, rating="0", cuisine="Western,Seafood,Dessert,Healthy,Indian,Meat/Grill"
        ),
        _listing(None),
    ],
    "food_orders": [
        *[_order(9001, r_id) for r_id in range(1, 12)],
        *[_order(9002, 2, amount=amount) for amount in (-1.0, 9e9, 480.25, 480.25)],
        _order(9003, 1, qty=nan),
        _order(9003, 1, amount=inf),
        _order(9003, 1, qty=-inf, amount=nan),
        *[
            _order(9004, 3, date(2018, 1, n), qty)
            for n, qty in enumerate((0, -1, -0.5, 4), 1)
        ],
        *[
            _order(9005, 3, currency=text)
            for text in ("\u00a0USD\r\n", "usd", "", "USDT", None)
        ],
        *[_order(9006, None, amount=0.0)] * 2,
        _order(9007, 10, day=None),
        _order(9007, 10, qty=4.0, amount=500.5),
        *[_order(9008, 10, date(2018, 1, 1))] * 2,
        _order(9008, 10, date(2018, 7, 20)),
        _order(9008, 10, date(2019, 2, 6)),
        _order(None, 1, date(2020, 10, 15)),
    ],
    "app_users": [
        _account(9001, " one@example.org ", gender=None),
        _account(9001, "two@example.org"),
        _account(9002, "a@b@example.org", occupation='says "hi",\nthen leaves'),
        _account(9004, None, occupation="\U0001f35b"),
        _account(9008, "", occupation="Ａ"),
        _account(None, "nobody@example.org"),
    ],
    "order_feed": [
        ("late.csv", line)
        for line in (
            None,
            "",
            '"order_no",,,,,,',
            f"{FIRST_ADDED_ROW_NO},2019-03-05,1,10,INR,9002,1",
            f'{FIRST_ADDED_ROW_NO}.0,"2019-03-06",,-0.5," I""N,R\n",9007.0,""',
            f"{FIRST_ADDED_ROW_NO + 27},,,,,,",
            f"{FIRST_ADDED_ROW_NO + 35},2018-05-05,1,10,INR,,1",
            "7,2020-02-30,1,1,INR,1,1",
            "7,2020-2-3,1,1,INR,1,1",
            "7,2020-02-03,NaN,1,INR,1,1",
            "7,2020-02-03,1.,1,INR,1,1",
            "7.5,2020-02-03,1,1,INR,1,1",
            '"7\n",2020-02-03,1,1,INR,1,1',
            "७,2020-02-03,1,1,INR,1,1",
            ",2020-02-03,1,1,INR,1,1",
            '7,2020-02-03,1,1,I"R,1,1',
            "7,2020-02-03,1,1,INR,1,1\n",
            "7,2020-02-03,1,1,INR,1,1,",
        )
    ],
    "restaurant_feed": [
        ("late.csv", line)
        for line in (
            'x,1,"a\\",,"",,,"b,""c""",,,"line\r\nbreak",',
            "1,12, padded ,,,,,,,,,",
            "1,1.0,,,,,,,,,,",
            '1,1,"unclosed,,,,,,,,,',
            '1,1,"a"b,,,,,,,,,',
        )
    ],
    "city_regions": [
        ("Old-Town", "West", 3),
        ("Old-Town", "East", 3),
        ("Old-Town", "North", 1),
    ],
    "cuisine_categories": [("made-up advert", None)],
}


def copy_with_edge_cases(source: Path, target: Path) -> str:
    """Copy a dataset and append `EDGE_CASE_ROWS`, numbering them where a table has row numbers."""

    def append_edge_cases(name, table):
        rows = EDGE_CASE_ROWS.get(name, [])
        if table.column_names[0].endswith("_no"):
            rows = [
                (row_no, *row) for row_no, row in enumerate(rows, FIRST_ADDED_ROW_NO)
            ]
        records = [dict(zip(table.column_names, row, strict=True)) for row in rows]
        return pa.concat_tables([table, pa.Table.from_pylist(records, table.schema)])

    return _copy_dataset(source, target, append_edge_cases)


def copy_with_hot_keys(source: Path, target: Path) -> str:
    """Copy a dataset with a third of the orders reassigned to one user and one restaurant."""

    def skew_orders(name, table):
        if name != "food_orders":
            return table
        rows = table.to_pylist()
        for row in rows[::3]:
            row.update(user_id=9001, r_id=1)
        return pa.Table.from_pylist(rows, table.schema)

    return _copy_dataset(source, target, skew_orders)


def copy_without_orders(source: Path, target: Path) -> str:
    """Copy a dataset with empty order and feed tables."""
    empty_tables = ("food_orders", "order_feed", "restaurant_feed")
    return _copy_dataset(
        source, target, lambda name, table: table[:0] if name in empty_tables else table
    )


def _copy_dataset(source, target, transform):
    for name in SCHEMAS:
        table = pq.read_table(f"{source}/{name}.parquet")
        pq.write_table(transform(name, table), f"{target}/{name}.parquet")
    return str(target)
