"""How well cleaning restores orders whose true values are known."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souqlens.functions.columns import parse_order_time, round_half_up
from souqlens.operators import cleaning


def cleaning_accuracy(true_orders: DataFrame, damaged_orders: DataFrame, products: DataFrame) -> DataFrame:
    """Compares cleaned orders with the truth, one row per column.

    Both inputs have the columns of the raw feed, and `true_orders` one row per order id.
    `orders` counts the clean orders with a true one. `damaged` are those whose kept raw row
    differs from the truth, `restored` the damaged ones whose clean value is true again, and
    `spoiled` the undamaged ones that cleaning made wrong. NULL differs from any value;
    times are compared as times and prices to the cent.
    """
    audited = cleaning.audited_sales(damaged_orders, products)
    truth = true_orders.select("order_id", F.struct(*true_orders.columns).alias("true"))
    cents = lambda c: round_half_up(F.col(c), 2)
    true_time = parse_order_time("true.order_time")
    # For each column: the kept raw value, the clean one and the true one.
    columns = {
        "order_time": (F.col("_ts"), F.col("_ts"), true_time),
        "qty": (F.col("qty"), F.col("new_qty"), F.col("true.qty")),
        "selling_price_aed": (cents("selling_price_aed"), cents("new_price"), cents("true.selling_price_aed")),
        "discount_pct": (F.col("discount_pct"), F.col("new_discount"), F.col("true.discount_pct")),
        "payment_status": (F.col("payment_status"), F.col("new_payment"), F.col("true.payment_status")),
    }
    rows = []
    for name, (raw, clean, true) in columns.items():
        damaged, right = ~raw.eqNullSafe(true), clean.eqNullSafe(true)
        rows.append(F.struct(
            F.lit(name).alias("column_name"), F.count(F.lit(1)).alias("orders"), F.count_if(damaged).alias("damaged"),
            F.count_if(damaged & right).alias("restored"), F.count_if(~damaged & ~right).alias("spoiled"),
        ))
    return audited.join(truth, "order_id").agg(F.array(*rows).alias("rows")).select(F.inline("rows"))
