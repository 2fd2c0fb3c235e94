"""Connected components of links between keys."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.common import stored


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Join the groups of each pair of positions, in place.  ``labels`` gives
    each position the least position of its group, before and after."""
    while True:
        a, b = labels[left], labels[right]
        if (a == b).all():
            return
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while not (labels[labels] == labels).all():
            labels[:] = labels[labels]


def connected_components(links: DataFrame) -> DataFrame:
    """The least key reachable from every linked key.

    ``links`` has columns a and b, of one ordered type.  In turn, all larger
    neighbours of each key are linked to the least of its neighbours, and so
    are all smaller ones, until each key is linked to its group's least key
    alone.  Rounds are stored, and none gathers the neighbours of a key in a
    task: they are joined to one least neighbour per key.

    Returns key and root for every key that has a link to another.
    """
    def least(edges):
        return edges.groupBy("a").agg(F.min("b").alias("least"))

    def state(edges):
        return edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    edges = stored(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "components")
    before, now = None, state(edges)
    while now != before:
        # Larger neighbours of each key go to the least key among it and its neighbours.
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = (both.join(least(both), "a").filter("b > a")
                  .select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct())
        # Smaller neighbours, and the key itself, go to the least of them.
        smaller = larger.join(least(larger), "a")
        edges = stored(smaller.filter("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
                       .unionByName(smaller.select("a", F.col("least").alias("b"))).distinct(), "components")
        before, now = now, state(edges)
    return edges.select(F.col("a").alias("key"), F.col("b").alias("root")).unionByName(
        edges.select(F.col("b").alias("key"), F.col("b").alias("root")).distinct())
