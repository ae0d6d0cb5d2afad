"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.session import materialize

#: The links of one node are dealt to this many tasks when joined with its smallest neighbour.
SALTS = 16


def _to_smallest(links: DataFrame) -> DataFrame:
    """Each row ``(u, v)`` with ``m``, the smallest of ``u`` and its neighbours."""
    dealt = links.withColumn("salt", F.pmod(F.xxhash64("v"), F.lit(SALTS)).cast("int"))
    # A node is copied only for the parts that its links are in: once for most nodes.
    parts = dealt.groupBy("u", "salt").agg(F.min("v").alias("m"))
    smallest = parts.groupBy("u").agg(F.least("u", F.min("m")).alias("m"), F.collect_set("salt").alias("salts"))
    return dealt.join(smallest.select("u", "m", F.explode("salts").alias("salt")), ["u", "salt"])


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (columns ``a, b``, either
    order, repeats allowed); a component is named after its smallest node.

    Alternates two steps until nothing changes: every node links its larger
    neighbours, then its smaller ones, to the smallest node it sees. Each
    round's links are written to the shared folder; only their count and a
    checksum reach the driver. Links with a null end are left out.
    """

    def ordered(rows: DataFrame) -> DataFrame:
        return rows.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()

    links = materialize(ordered(links.select(F.col("a").alias("u"), F.col("b").alias("v"))), "links")
    state = None
    while True:
        found = tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())
        if found == state or not found[0]:
            break
        state = found
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = ordered(_to_smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")))
        small = _to_smallest(large)
        links = materialize(ordered(small.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(small.select("u", F.col("m").alias("v")))), "links")
    roots = links.select(F.col("v").alias("node")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots.select("node", F.col("node").alias("component")))
