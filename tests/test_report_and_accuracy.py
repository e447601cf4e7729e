"""The dashboard report from files that may lack columns, and the accuracy of cleaning."""

from __future__ import annotations

import pytest

from souqlens.operators.accuracy import cleaning_accuracy


def write_files(folder, sales: str, inventory: str, products: str) -> str:
    for name, text in (("sales", sales), ("inventory", inventory), ("products", products)):
        (folder / f"{name}.csv").write_text(text, encoding="utf-8")
    return str(folder)


SALES = """sale_id,sale_date,product_id,quantity,price,channel
1,2025-12-01 10:00:00,P1,2,5.0,App
1,2025-12-01 11:00:00,P2,1,7.5,Web
2,not a date,P1,1,5.0,App
3,2025-12-03,P9,3,1.0,App
"""
PRODUCTS = 'product_id,category,product,price_aed\nP1,Home,"NA, ""big""\nLamp",5.0\nP2,Grocery,007,7.5\n'


ORDER = "order_id string, order_time string, product_id string, store_id string, qty int, selling_price_aed double, discount_pct double, payment_status string, return_flag int, city_raw string"


def test_accuracy_of_single_orders(spark):
    # Made-up orders: each is damaged in its own way, and the last not at all.
    products = spark.createDataFrame([("P1", "Home", "b", 100.0, 60.0, 0.05, "New")], "product_id string, category string, brand string, base_price_aed double, unit_cost_aed double, tax_rate double, launch_flag string")
    true = [(f"O{i}", "2025-12-01 10:00:00", "P1", "S1", 12 if i < 2 else 3, 90.0, 10.0, "Paid", 0, "Dubai") for i in range(8)]
    late, lost = "2025-12-01 12:00:00", "not_a_time"

    def damaged(i, **values):
        return tuple(values.get(name.split()[0], old) for name, old in zip(ORDER.split(", "), true[i]))

    rows = [
        damaged(0, qty=25), damaged(1, qty=25, selling_price_aed=400.0), damaged(2, qty=25), damaged(3, discount_pct=None),
        damaged(4, selling_price_aed=333.333, discount_pct=None), damaged(5, order_time=lost), damaged(5, order_time=late, payment_status="PAID"),
        damaged(6, payment_status="unknown"), damaged(7), damaged(7, order_time=late, qty=30),
    ]
    found = cleaning_accuracy(spark.createDataFrame(true, ORDER), spark.createDataFrame(rows, ORDER), products)
    assert {r.column_name: tuple(r)[1:] for r in found.collect()} == {
        "order_time": (8, 1, 0, 0), "qty": (8, 3, 2, 0), "selling_price_aed": (8, 2, 1, 0), "discount_pct": (8, 2, 1, 0), "payment_status": (8, 2, 1, 0),
    }
