import datetime as dt
import random
from collections import Counter, defaultdict, deque

from pyspark.sql import functions as F

from kestrel.plans import returns
from kestrel.sources.tables import read_table

SCHEMA = "user_id bigint, product_id bigint, moved_at timestamp_ntz, order_id bigint, line_no int, quantity int"


def replayed(rows):
    """Returned units taken one by one from each customer's earliest units."""
    held, found = defaultdict(deque), Counter()
    for user, product, at, order, line, quantity in sorted((r for r in rows if r[2] and r[5]), key=lambda r: r[2:5]):
        for _ in range(abs(quantity)):
            units = held[user, product]
            if quantity > 0:
                units.append((order, line, at))
            else:
                known = user is not None and product is not None
                found[(user, product, order, line, at, *(units.popleft() if known and units else (None,) * 3))] += 1
    return found


def test_returns_equal_a_replay(spark):
    # Made-up moves: few customers and products, so that returns span sales,
    # come before any or ask for more than there is; some values are missing.
    draw = random.Random(5)
    start = dt.datetime(2025, 1, 1)
    rows = [(draw.choice([1, 2, 3, None]), draw.choice([7, 8, None]) if i % 9 == 0 else 7, start + dt.timedelta(hours=draw.randrange(300)),
             i // 2, i % 2, draw.choice([-4, -2, -1, 0, 1, 2, 3])) for i in range(600)]
    rows += [(1, 7, None, 900, 1, -1), (1, 7, start, 901, 1, None)]
    got = returns.match_returns(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert Counter({tuple(r)[:8]: r.units for r in got}) == replayed(rows)
    assert len({tuple(r)[:8] for r in got}) == len(got)
    assert returns.match_returns(spark.createDataFrame([], SCHEMA)).count() == 0


def test_every_returned_unit_of_the_shop_is_listed(spark, sf01):
    lines = read_table(spark, sf01, "purchase_lines").dropDuplicates(["order_id", "line_no"])
    kept = read_table(spark, sf01, "purchases").filter("coalesce(lower(trim(status)), '') <> 'cancelled'")
    want = lines.join(kept, "order_id").filter("quantity < 0").agg(F.sum(-F.col("quantity"))).first()[0]
    got = returns.returns_matched_to_sales(spark, sf01)
    assert got.agg(F.sum("units")).first()[0] == want
    assert got.filter("sold_at > moved_at").count() == 0 < got.filter("sold_at is not null").count()
