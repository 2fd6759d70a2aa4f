"""Connected components of link tables that may be larger than any one machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinepulse.sources.workspace import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is linked to over any number of links.

    ``links`` has long columns ``a`` and ``b``; nodes that are their own root
    are left out.  Every pass first ties each node's larger neighbours to its
    smallest one, then each node and its smaller neighbours, until all links
    lead to roots.  Passes are few (logarithmic in practice) and each is stored,
    so lineage stays short.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a <> b").distinct(), "links")
    state = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = larger.where("a <> b").distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = (larger.join(least, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                   .union(least.select("a", "low")))
        links = stored(smaller.distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now


def merge_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give linked positions ``a[i]`` and ``b[i]``, and all they were linked to before, one label.

    ``labels`` holds for every position the smallest position of its group.
    """
    while True:
        la, lb = labels[a], labels[b]
        apart = la != lb
        if not apart.any():
            return
        a, b, low = a[apart], b[apart], np.minimum(la, lb)[apart]
        np.minimum.at(labels, la[apart], low)
        np.minimum.at(labels, lb[apart], low)
        while True:
            jumped = labels[labels]
            if np.array_equal(jumped, labels):
                break
            labels[:] = jumped
