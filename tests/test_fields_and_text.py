import os

import pytest
from pyspark.sql import functions as F

from kestrel.plans import catalog, clickstream as cs, star
from kestrel.sources.tables import read_table
from tests.helpers import assert_same_rows, duck

SQL_CASES = [
    (cs.event_props_fields, cs.EVENT_PROPS_FIELDS_SQL),
    (cs.order_lifecycle_latest, cs.ORDER_LIFECYCLE_LATEST_SQL),
    (star.document_word_counts, star.DOCUMENT_WORD_COUNTS_SQL),
    (star.embedding_stats, star.EMBEDDING_STATS_SQL),
    (catalog.review_word_counts, catalog.REVIEW_WORD_COUNTS_SQL),
    (catalog.product_attrs_flat, catalog.PRODUCT_ATTRS_FLAT_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, job, sql, scale):
    folder = os.path.join(data_root, scale)
    assert_same_rows(job(spark, folder), duck(folder), sql)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_tag_sets_match_sql(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    got = catalog.product_tag_sets(spark, folder)
    assert_same_rows(got, duck(folder), catalog.PRODUCT_TAG_SETS_SQL)


def _events(spark, rows):
    return spark.createDataFrame(
        [(i + 1, None, None, None, "view", None, None, "https://x", None, None, p) for i, p in enumerate(rows)],
        "event_id bigint, event_ts timestamp, ingest_ts timestamp, user_id bigint, event_type string, "
        "product_id bigint, store_id int, page_url string, referrer string, device string, props string")


def test_props_typed_fields(spark):
    # made-up event properties for the test, some deliberately broken
    props = ['{"order_id": 12, "value": "152.38", "currency": "EUR", "qty": 2, "q": "mug", "code": 500}',
             '{"order_id": "12", "value": 152.38, "qty": 2.5, "code": "x"}',
             '{"pos": 13, "list": "sea', '[1, 2]', '{"a": 1} trailing', None, '{}',
             '{"qty": 3000000000, "Order_id": 5}']
    got = {r.event_id: r for r in cs.event_props_fields_from(_events(spark, props)).collect()}
    assert got[1].valid_json and got[1].order_id == 12 and str(got[1].order_value) == "152.38"
    assert (got[1].currency, got[1].qty, got[1].query, got[1].error_code) == ("EUR", 2, "mug", 500)
    assert got[2].valid_json and got[2].order_id is None and got[2].order_value is None
    assert got[2].qty is None and got[2].error_code is None
    assert [got[i].valid_json for i in (3, 4, 5, 6, 7)] == [False, False, False, None, True]
    assert got[8].qty is None and got[8].order_id is None


def test_props_explode(spark):
    # made-up event properties for the test
    props = ['{"s": "a b", "n": 7, "b": true, "z": null, "o": {"x": [1, 2]}, "l": [1]}', '{}', 'nope', None]
    got = {(r.event_id, r.prop_key): (r.value_type, r.value_text)
           for r in cs.props_key_values_from(_events(spark, props)).collect()}
    assert got == {(1, "s"): ("string", "a b"), (1, "n"): ("number", "7"), (1, "b"): ("boolean", "true"),
                   (1, "z"): ("null", None), (1, "o"): ("object", '{"x": [1, 2]}'), (1, "l"): ("array", "[1]")}


def test_values_keep_the_text_as_written(spark):
    # made-up event properties for the test
    props = ['  {"p": 1.50 ,"e":1e3, "o": { "b" : 1,  "a": [ ] },"q":"\\u00e9\\n\\"", "":-0.0}\n']
    got = {r.prop_key: (r.value_type, r.value_text) for r in cs.props_key_values_from(_events(spark, props)).collect()}
    assert got == {"p": ("number", "1.50"), "e": ("number", "1e3"), "o": ("object", '{ "b" : 1,  "a": [ ] }'),
                   "q": ("string", 'é\n"'), "": ("number", "-0.0")}


def test_only_one_whole_object_is_valid(spark):
    # made-up event properties for the test, most deliberately broken
    props = ['{"a":1}}', '{"a":1} {"b":2}', '{"a":1},{"b":2}', '{"a":1}\n', '\t{} ', '{"a":1},"v":{}', '1', '"{}"', '', ' ', '[{}]', '{"a":1}]']
    got = {r.event_id: r.valid_json for r in cs.event_props_fields_from(_events(spark, props)).collect()}
    assert [i for i, valid in sorted(got.items()) if valid] == [4, 5]


def test_all_white_space_around_a_sku_goes(spark):
    df = spark.createDataFrame([(1, "\t ab-c-1\u00a0\r\n", " A\tb ")], "product_id bigint, sku string, title string")
    row = catalog.normalize_product_text_from(df).first()
    assert (row.sku_clean, row.sku_family, row.title_clean) == ("AB-C-1", "C", "a b")


def test_empty_and_null_vectors(spark):
    df = spark.createDataFrame([(1, 0, []), (2, 1, None), (3, 2, [0.5, 2.0, 2.0])],
                               "vec_id bigint, label int, embedding array<float>")
    got = {r.vec_id: r for r in star.embedding_stats_from(df).collect()}
    assert got[1].dim == 0 and got[1].l2_norm is None and got[1].argmax is None
    assert got[2].dim is None and got[2].mean_value is None
    assert got[3].argmax == 2 and got[3].max_value == 2.0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_user_sketch_within_five_percent(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    got = cs.approx_distinct_users_daily(spark, folder)
    e = read_table(spark, folder, "web_events").filter(F.col("event_ts").isNotNull() & F.col("user_id").isNotNull())
    exact = (e.groupBy(F.to_date("event_ts").alias("event_day"), "store_id")
             .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("user_id").alias("users")))
    exact = exact.withColumnRenamed("event_day", "d").withColumnRenamed("store_id", "s")
    cond = (F.col("event_day") == F.col("d")) & F.col("store_id").eqNullSafe(F.col("s"))
    rows = got.join(exact, cond, "full_outer").collect()
    assert all(r.n_rows == r.rows and abs(r.approx_users - r.users) <= 0.05 * r.users for r in rows)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_heavy_hitter_guarantees(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    views = read_table(spark, folder, "web_events").filter(
        (F.lower(F.trim("event_type")) == "view") & F.col("product_id").isNotNull())
    n = views.count()
    exact = {r.product_id: r["count"] for r in views.groupBy("product_id").count().collect()}
    got = {r.product_id: r.approx_views for r in cs.heavy_hitter_products(spark, folder).collect()}
    for pid, c in exact.items():
        if c >= 0.005 * n:
            assert pid in got
    for pid, est in got.items():
        assert exact[pid] >= 0.0025 * n
        assert abs(est - exact[pid]) <= 0.0025 * n


def test_misra_gries_on_skewed_partitions(spark):
    from kestrel.operators.sketches import heavy_hitters
    # one hot value holding a third of the rows, spread over several partitions
    df = spark.range(0, 30000, numPartitions=6).select(
        F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id") % 997 + 100).alias("k"))
    got = {r.k: r["count"] for r in heavy_hitters(df, "k", 0.0025).collect()}
    assert 10000 - 0.0025 * 30000 <= got[7] <= 10000
