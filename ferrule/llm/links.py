"""Links between rows that share keys, without forming all pairs of a common key."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

from ferrule.operators.components import connected

#: Nodes of one key that are compared in pairs; those of larger keys go to the caller's block comparison, if it has one.
CROWD = 12


def sharing(members: DataFrame) -> DataFrame:
    """The rows (key, node) whose key has more than one node."""
    shared = members.groupBy("key").agg(F.min("node").alias("x"), F.max("node").alias("y")).where("x < y").select("key")
    return members.join(shared, "key").select("key", "node").distinct()


def links_within(
    members: DataFrame, confirmed: Callable[[DataFrame, bool], DataFrame], traits: Callable[[DataFrame], DataFrame], possible: Callable[[Column, Column], Column],
    in_blocks: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Confirmed links that join the same nodes into groups as all confirmed links would.

    members has columns key and node (long): two nodes may be linked only if they share
    a key. confirmed takes distinct pairs (a < b) and returns those that are linked; where its
    second argument is true, it may leave out links that a cheap test finds unlikely.

    First each key's nodes are compared with its smallest node alone. The nodes that then
    still share a key with another group go to traits, which returns node, odd and trait for
    those that can be linked with any other node among them; the smaller odd is, the likelier.
    They are compared with their key's least odd node. Of what is apart even then, only pairs
    whose traits are possible together are compared. So a key with thousands of like nodes
    never forms all their pairs.

    in_blocks, if given, does this last step for keys with more than CROWD such nodes. It takes
    their rows (key, node, component, trait) and returns a link for any two components that have one.
    """
    led = confirmed(_led(members.withColumn("odd", F.lit(0))), True).checkpoint()
    still = _apart(members, led)
    known = traits(still.select("node").distinct()).checkpoint()
    still = still.join(known, "node").select("key", "node", "odd").checkpoint()
    led = led.unionByName(confirmed(_led(still), True)).checkpoint()
    placed = _apart(still, led).join(known.select("node", "trait"), "node").checkpoint()
    found = led
    if in_blocks is not None:
        sizes = placed.groupBy("key").agg(F.count("*").alias("nodes"))
        sized = placed.join(sizes, "key")
        found = led.unionByName(in_blocks(sized.where(F.col("nodes") > CROWD).drop("nodes")))
        placed = sized.where(F.col("nodes") <= CROWD).drop("nodes")
    others = placed.select("key", F.col("node").alias("b"), F.col("component").alias("other"), F.col("trait").alias("other_trait"))
    crossing = placed.join(others, "key").where(
        (F.col("node") < F.col("b")) & (F.col("component") != F.col("other")) & possible(F.col("trait"), F.col("other_trait"))
    )
    return found.unionByName(confirmed(crossing.select(F.col("node").alias("a"), "b").distinct(), False))


def _led(members: DataFrame) -> DataFrame:
    """Pairs of each key's least odd node with the key's other nodes."""
    first = members.groupBy("key").agg(F.min(F.struct("odd", "node"))["node"].alias("first"))
    pairs = members.join(first, "key").where("node <> first")
    return pairs.select(F.least("node", "first").alias("a"), F.greatest("node", "first").alias("b")).distinct()


def _apart(members: DataFrame, links: DataFrame) -> DataFrame:
    """key, node and component of the keys whose nodes the links leave in several groups."""
    placed = members.join(connected(links), "node", "left").select("key", "node", F.coalesce("component", "node").alias("component"))
    several = placed.groupBy("key").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x < y").select("key")
    return placed.join(several, "key")
