"""Graph operators on DataFrames: co-occurrence counts, connected components and PageRank.

Iterative algorithms run one Spark job per round over node and edge DataFrames and cut
lineage every round with ``checkpoint()`` into the session's shared checkpoint folder, so a
lost executor recomputes at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.session import shared_dir


def cooccurrence_counts(
    df: DataFrame, group_col: str, item_col: str, count_name: str = "groups", block_items: int = 1000
) -> DataFrame:
    """For every ordered pair of different items: in how many groups both occur.

    Output: ``item``, ``other_item``, ``count_name``. Each unordered pair is generated
    once per shared group (``item < other_item``), counted with a partial aggregate, then
    mirrored, so the join emits half the pairs. The items of a large group are dealt into
    blocks of about ``block_items``, and each pair of blocks is joined on its own, so the
    pairs of one group are made by many tasks.
    """
    members = df.select(F.col(group_col).alias("_g"), F.col(item_col).alias("_i")).distinct()
    blocks = members.groupBy("_g").agg(F.ceil(F.count(F.lit(1)) / F.lit(block_items)).alias("_blocks"))
    dealt = members.join(blocks, "_g").select(
        "_g", "_i", F.pmod(F.xxhash64("_i"), "_blocks").alias("_block"),
        F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)).alias("_other"),
    )
    cells = dealt.select(
        "_g", F.least("_block", "_other").alias("_low"), F.greatest("_block", "_other").alias("_high"), "_i", "_block"
    )
    left = cells.withColumnsRenamed({"_i": "item", "_block": "_left"})
    right = cells.withColumnsRenamed({"_i": "other_item", "_block": "_right"})
    half = (
        left.join(right, ["_g", "_low", "_high"])
        .where((F.col("item") < F.col("other_item")) & ((F.col("_low") == F.col("_high")) | (F.col("_left") != F.col("_right"))))
        .groupBy("item", "other_item")
        .agg(F.count(F.lit(1)).alias(count_name))
    )
    mirrored = half.select(F.col("other_item").alias("item"), F.col("item").alias("other_item"), count_name)
    return half.unionByName(mirrored)


def linking_pairs(df: DataFrame, group_col: str, item_col: str, least: int, hubs: int = 64) -> DataFrame:
    """Pairs of items (``src``, ``dst``) that occur together in at least ``least`` groups: not all of
    them, but enough to connect whatever all of them connect.

    Every item is first compared with the ``hubs`` items of most groups, which mostly joins nearly all
    into one component. Pairs inside it add nothing, so only items outside are compared with every other
    item. Two items with ``least`` common groups also meet outside the ``least - 1`` largest groups of
    either, so those are only looked at for pairs that met already.
    """
    members = _checkpointed(df.select(F.col(group_col).alias("_g"), F.col(item_col).alias("_i")).distinct())
    sizes = members.groupBy("_i").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= least)
    members = _checkpointed(members.join(sizes, "_i"))
    top = members.select("_i", "_n").distinct().orderBy(F.col("_n").desc(), "_i").limit(hubs).select("_i")
    with_hubs = members.join(F.broadcast(top), "_i").groupBy("_g").agg(F.collect_list("_i").alias("_hubs"))
    near = (
        members.join(with_hubs, "_g")
        .select(F.col("_i").alias("src"), F.explode("_hubs").alias("dst"))
        .where("src != dst")
        .groupBy("src", "dst")
        .agg(F.count(F.lit(1)).alias("_common"))
    )
    near = _checkpointed(near.where(F.col("_common") >= least).select("src", "dst"))

    labels = _checkpointed(connected_components(members.select(F.col("_i").alias("id")), near))
    largest = labels.groupBy("component").agg(F.count(F.lit(1)).alias("_n")).orderBy(F.col("_n").desc(), "component").limit(1)
    outside = labels.join(F.broadcast(largest), "component", "left_anti").select(F.col("id").alias("_i"))
    spread = members.groupBy("_g").agg(F.count(F.lit(1)).alias("_size"))
    by_size = Window.partitionBy("_i").orderBy(F.col("_size").desc(), "_g")
    theirs = _checkpointed(members.join(outside, "_i", "left_semi").join(spread, "_g").select(
        "_g", F.col("_i").alias("src"), (F.row_number().over(by_size) < least).alias("_large")
    ))
    others = members.select("_g", F.col("_i").alias("dst"))
    met = theirs.where("NOT _large").join(others, "_g").where("src != dst").groupBy("src", "dst").agg(F.count(F.lit(1)).alias("_common"))
    large = met.join(theirs.where("_large").select("src", "_g"), "src").join(others, ["_g", "dst"], "left_semi")
    far = (
        met.unionByName(large.select("src", "dst", F.lit(1).cast("bigint").alias("_common")))
        .groupBy("src", "dst")
        .agg(F.sum("_common").alias("_common"))
    )
    return near.unionByName(far.where(F.col("_common") >= least).select("src", "dst"))


def _checkpointed(df: DataFrame) -> DataFrame:
    shared_dir(df.sparkSession)  # makes sure a checkpoint folder is set
    return df.checkpoint(eager=True)


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node id of its connected component.

    ``nodes``: column ``id``. ``edges``: columns ``src``, ``dst`` (undirected). Edges are
    rewired until every node points at its component's smallest node: in turn, each node's
    larger neighbours and then its smaller ones are linked to the smallest node it sees.
    Long chains shrink by a factor per round, so few rounds are needed, and the loop ends
    only when the edges no longer change.
    """
    links = _checkpointed(
        edges.where(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("node"), F.least("src", "dst").alias("to"))
        .distinct()
    )
    state = _edge_state(links)
    while True:
        both = links.unionByName(links.select(F.col("to").alias("node"), F.col("node").alias("to")))
        links = _checkpointed(_link_to_smallest(both, both.where(F.col("to") > F.col("node"))))
        links = _checkpointed(_link_to_smallest(links, links))
        before, state = state, _edge_state(links)
        if state == before:
            break
    labels = links.select(F.col("node").alias("id"), F.col("to").alias("component"))
    return (
        nodes.select("id")
        .distinct()
        .join(labels, "id", "left")
        .select("id", F.coalesce("component", "id").alias("component"))
    )


def _link_to_smallest(seen: DataFrame, moved: DataFrame) -> DataFrame:
    """Link each node, and the ``to`` ends of its ``moved`` edges, to the smallest node it sees."""
    smallest = seen.groupBy("node").agg(F.min("to").alias("low")).withColumn("low", F.least("low", "node"))
    rewired = moved.join(smallest, "node").select(F.col("to").alias("node"), F.col("low").alias("to"))
    own = smallest.select("node", F.col("low").alias("to"))
    return rewired.unionByName(own).where(F.col("node") != F.col("to")).distinct()


def _edge_state(links: DataFrame) -> tuple:
    """Number of edges and a checksum of them, to tell whether a round changed anything."""
    bits = F.xxhash64("node", "to")
    return tuple(links.agg(F.count(F.lit(1)), F.sum(bits.cast("decimal(38,0)")), F.bit_xor(bits)).first())


class SharedGroups:
    """The graph whose edges :func:`cooccurrence_counts` would list, kept as the groups' members.

    ``members``: columns ``group`` and ``id``, both whole numbers. Two different ids are linked with the
    number of groups that hold both. What an id passes on is summed per group and handed to the group's
    other members, so work and data grow with the members, not with the pairs among them.
    """

    def __init__(self, members: DataFrame):
        members = _checkpointed(members.select("group", "id").distinct())
        sizes = members.groupBy("group").agg((F.count(F.lit(1)) - 1).alias("others")).where("others > 0")
        linked = members.join(sizes, "group")
        self.out_weights = linked.groupBy("id").agg(F.sum("others").alias("out_weight"), F.count(F.lit(1)).alias("n_groups"))
        # Laid out once by either column, so that a step moves sums only.
        parts = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        self._by_id, self._by_group = (linked.select("group", "id").repartition(parts, c).persist() for c in ("id", "group"))
        self._by_id.count(), self._by_group.count()

    def incoming(self, sent: DataFrame) -> DataFrame:
        """What each id gets (``incoming``) when each passes on ``share`` per unit of edge weight."""
        sums = self._by_id.join(sent.select("id", "share").hint("merge"), "id").groupBy("group").agg(F.sum("share").alias("total"))
        handed = self._by_group.join(sums.hint("merge"), "group").groupBy("id").agg(F.sum("total").alias("total"))
        return handed.join(sent, "id").select("id", (F.col("total") - F.col("n_groups") * F.col("share")).alias("incoming"))

    def release(self) -> None:
        self._by_id.unpersist()
        self._by_group.unpersist()


class WeightedEdges:
    """A graph given by its edges: ``src``, ``dst``, ``weight``."""

    def __init__(self, edges: DataFrame):
        self._edges = _checkpointed(edges.select("src", "dst", "weight"))
        self.out_weights = self._edges.groupBy(F.col("src").alias("id")).agg(F.sum("weight").alias("out_weight"))

    def incoming(self, sent: DataFrame) -> DataFrame:
        """What each id gets (``incoming``) when each passes on ``share`` per unit of edge weight."""
        moved = self._edges.join(sent.select(F.col("id").alias("src"), "share"), "src")
        return moved.groupBy(F.col("dst").alias("id")).agg(F.sum(F.col("share") * F.col("weight")).alias("incoming"))

    def release(self) -> None:
        """Nothing is held in memory."""


def pagerank(
    nodes: DataFrame,
    edges: DataFrame | SharedGroups,
    damping: float = 0.85,
    tol: float = 1e-12,
    max_rounds: int = 200,
) -> DataFrame:
    """Weighted PageRank: ``rank(b) = (1-d)/N + d * sum_a rank(a) * w(a,b) / sum_x w(a,x)``.

    ``nodes``: column ``id``. ``edges``: ``src``, ``dst``, ``weight`` (directed; pass both
    directions for an undirected graph), or the groups that link their members. Nodes without
    out-edges spread their rank evenly over all N nodes. Ranks sum to 1. Iterates until the L1
    change is below ``tol``.
    """
    node_ids = _checkpointed(nodes.select("id").distinct())
    n = node_ids.count()
    if n == 0:
        return node_ids.withColumn("rank", F.lit(0.0))
    graph = edges if isinstance(edges, SharedGroups) else WeightedEdges(edges)
    ranks = _checkpointed(node_ids.join(graph.out_weights, "id", "left").withColumn("rank", F.lit(1.0 / n)))
    kept = ranks.columns
    dangling = ranks.where("out_weight IS NULL").agg(F.sum("rank")).first()[0] or 0.0
    for _ in range(max_rounds):
        sent = ranks.where("out_weight IS NOT NULL").withColumn("share", F.col("rank") / F.col("out_weight"))
        base = (1.0 - damping) / n + damping * dangling / n
        new = _checkpointed(
            ranks.withColumnRenamed("rank", "old_rank")
            .join(graph.incoming(sent), "id", "left")
            .withColumn("rank", F.lit(base) + F.lit(damping) * F.coalesce("incoming", F.lit(0.0)))
        )
        delta, dangling = new.agg(
            F.sum(F.abs(F.col("rank") - F.col("old_rank"))), F.coalesce(F.sum(F.expr("CASE WHEN out_weight IS NULL THEN rank END")), F.lit(0.0))
        ).first()
        ranks = new.select(*kept)
        if delta < tol:
            graph.release()
            return ranks.select("id", "rank")
    graph.release()
    raise RuntimeError(f"ranks still changed by {delta} after {max_rounds} rounds; allow more rounds or a larger tol")
