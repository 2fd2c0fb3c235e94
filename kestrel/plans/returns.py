"""Which sales the customers' returns undo."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions.text import clean_label
from kestrel.operators.dedup import unique_lines
from kestrel.sources.tables import read_table

KEY = ["user_id", "product_id"]


def match_returns(moves: DataFrame) -> DataFrame:
    """Match returned units to the units that the customer bought before.

    ``moves`` has user_id, product_id, moved_at, order_id, line_no and
    quantity, which is negative for a return.  Each returned unit belongs to
    the earliest unit of the product that the customer still had; of moves at
    one time, those of lower order_id and line_no come first.  Units returned
    without a purchase before have no sale, nor do those of unknown customers
    or products.  Rows without a quantity or time, or with a quantity of 0,
    are left out.

    Returns one row per return and sale that share units: user_id, product_id,
    order_id, line_no and moved_at of the return, sale_order_id, sale_line_no,
    sold_at and units.
    """
    moves = (moves.filter("quantity <> 0 and moved_at is not null")
             .withColumns({"quantity": F.col("quantity").cast("bigint"), "line": F.struct("moved_at", "order_id", "line_no")}))
    known = moves.filter("user_id is not null and product_id is not null")
    # Sold and returned units are numbered from 0 per customer and product.  A
    # return that finds too few units left takes no numbers for the others:
    # their sum is the most that returns have ever been ahead of sales.
    so_far = Window.partitionBy(*KEY).orderBy("line").rowsBetween(Window.unboundedPreceding, 0)
    back = F.greatest(-F.col("quantity"), F.lit(0))
    numbered = (known.withColumns({"sold": F.sum(F.greatest("quantity", F.lit(0))).over(so_far), "back": F.sum(back).over(so_far)})
                .withColumn("missing", F.greatest(F.max(F.col("back") - F.col("sold")).over(so_far), F.lit(0)))
                .withColumn("taken", F.col("back") - F.col("missing"))
                .withColumn("before", F.coalesce(F.lag("taken").over(Window.partitionBy(*KEY).orderBy("line")), F.lit(0))))
    is_sale = F.col("quantity") > 0
    units_taken = F.when(~is_sale, F.col("taken") - F.col("before"))
    # Where a sale's or return's numbers start, a new stretch of units with one
    # sale and one return begins, so no return is compared with every sale.
    starts = numbered.filter(is_sale | (F.col("taken") > F.col("before"))).select(
        *KEY, F.when(is_sale, F.col("sold") - F.col("quantity")).otherwise(F.col("before")).alias("start"),
        F.when(is_sale, F.col("line")).alias("sale"),
        F.when(~is_sale, F.struct("line", F.col("taken").alias("end"))).alias("return"))
    merged = starts.groupBy(*KEY, "start").agg(F.max("sale").alias("sale"), F.max("return").alias("return"))
    by_start = Window.partitionBy(*KEY).orderBy("start")
    up_to = by_start.rowsBetween(Window.unboundedPreceding, 0)
    stretches = (merged.withColumns({"sale": F.last("sale", ignorenulls=True).over(up_to), "return": F.last("return", ignorenulls=True).over(up_to),
                                     "next": F.lead("start").over(by_start)})
                 .withColumn("units", F.least("next", "return.end") - F.col("start")).filter("return is not null and units > 0")
                 .select(*KEY, F.col("return.line").alias("line"), "sale", "units"))
    no_sale = F.lit(None).cast(stretches.schema["sale"].dataType)
    unmatched = (numbered.filter(~is_sale).select(*KEY, "line", no_sale.alias("sale"), (back - units_taken).alias("units"))
                 .unionByName(moves.filter("(user_id is null or product_id is null) and quantity < 0")
                              .select(*KEY, "line", no_sale.alias("sale"), back.alias("units"))).filter("units > 0"))
    return stretches.unionByName(unmatched).select(
        *KEY, "line.order_id", "line.line_no", "line.moved_at", F.col("sale.order_id").alias("sale_order_id"),
        F.col("sale.line_no").alias("sale_line_no"), F.col("sale.moved_at").alias("sold_at"), "units")


def returns_matched_to_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines with negative quantities, read as returns, and the earlier
    purchases that they undo, first in, first out.  Cancelled orders do not count."""
    orders = (read_table(spark, folder, "purchases").filter(F.coalesce(clean_label("status") != "cancelled", F.lit(True)))
              .select("order_id", "user_id", F.col("order_ts").alias("moved_at")))
    return match_returns(unique_lines(read_table(spark, folder, "purchase_lines")).join(orders, "order_id"))
