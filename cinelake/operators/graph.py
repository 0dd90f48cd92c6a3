"""Iterative graph algorithms as DataFrame jobs.

Graphs here are given as a membership table (node, group): two nodes are
linked when they share a group. Working on the memberships keeps the
algorithms linear in the number of memberships; only PageRank, whose
definition needs each node's distinct neighbour count, builds the pair list.

Every iteration ends with ``checkpoint()`` so lineage stays short and a lost
executor recomputes one step, not the whole history. The checkpoint folder
comes from the session (``spark.checkpoint.dir`` / ``setCheckpointDir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def ensure_checkpoint_dir(spark) -> str:
    """The session's checkpoint folder, taken from the SparkContext or from the
    ``spark.checkpoint.dir`` setting. Iterative jobs cut lineage there, so it
    must be on storage every executor shares."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    named = spark.conf.get("spark.checkpoint.dir", None)
    if not named:
        raise ValueError("set spark.checkpoint.dir (a folder on shared storage) before running graph jobs")
    sc.setCheckpointDir(named)
    return sc.getCheckpointDir()


def _cut(df: DataFrame) -> DataFrame:
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _round(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cache one round's result and mark it for a reliable checkpoint.

    Returns ``(cached, leaf)``. The next action on ``leaf`` computes the
    round once into the cache and writes the checkpoint from it; plans built
    on ``leaf`` start from the checkpoint, so they do not grow with the
    number of rounds (a round that reads the previous result twice would
    otherwise double the plan every round).
    """
    cached = df.persist()
    return cached, cached.checkpoint(eager=False)


def index_nodes(memberships: DataFrame, node: str = "node", group: str = "group") -> tuple[DataFrame, DataFrame]:
    """Replace node and group names by 64-bit ids: ``(edges(n, g), names(node, n))``.

    Node ids follow the names' order (a range-partitioned sort numbered with
    ``monotonically_increasing_id``), so the smallest id is the smallest
    name. Both tables are checkpointed, which fixes the ids for every later
    use. The algorithms then shuffle longs instead of strings.
    """
    m = memberships.select(F.col(node).alias("node"), F.col(group).alias("grp")).distinct()
    names = _cut(m.select("node").distinct().orderBy("node").withColumn("n", F.monotonically_increasing_id()))
    groups = _cut(m.select("grp").distinct().withColumn("g", F.monotonically_increasing_id()))
    edges = _cut(m.join(names, "node").join(groups, "grp").select("n", "g"))
    return edges, names


def connected_components(
    memberships: DataFrame, node: str = "node", group: str = "group", max_iter: int = 1000
) -> DataFrame:
    """``(node, component)``: each node's component labelled by its smallest node.

    Min-label propagation over the bipartite node-group graph: a group takes
    the smallest label of its nodes, a node the smallest label of its groups.
    Converges in O(diameter) rounds; each round is two aggregations, both
    combined map-side, so a hub node or a huge group never lands whole in
    one task. Each round is one Spark job (a count of changed labels), cached
    and checkpointed from the cache (see :func:`_round`).
    """
    m = memberships.select(F.col(node).alias("n"), F.col(group).alias("g")).distinct()
    labels = _cut(m.select("n").distinct().withColumn("label", F.col("n")))
    cached = None
    for _ in range(max_iter):
        g_min = m.join(labels, "n").groupBy("g").agg(F.min("label").alias("gl"))
        n_min = m.join(g_min, "g").groupBy("n").agg(F.min("gl").alias("nl"))
        new = labels.join(n_min, "n", "left").select(
            "n",
            F.least(F.col("label"), F.coalesce(F.col("nl"), F.col("label"))).alias("label"),
            F.col("label").alias("old"),
        )
        new_cached, new = _round(new)
        changed = new.where(F.col("label") != F.col("old")).count()
        if cached is not None:
            cached.unpersist()
        cached = new_cached
        labels = new.select("n", "label")
        if changed == 0:
            break
    else:
        raise RuntimeError(f"components still change after {max_iter} rounds")
    return labels.select(F.col("n").alias(node), F.col("label").alias("component"))


def bfs_hops(
    memberships: DataFrame, source, node: str = "node", group: str = "group", max_iter: int = 100000
) -> DataFrame:
    """``(node, hops)`` for every node reachable from ``source``: the fewest
    node-to-node links on a path, 0 for the source. Each round expands the
    frontier through its not yet used groups to not yet visited nodes; each
    round's sets are cached and checkpointed (see :func:`_round`)."""
    m = memberships.select(F.col(node).alias("n"), F.col(group).alias("g")).distinct()
    visited = _cut(m.where(F.col("n") == F.lit(source)).select("n").distinct().withColumn("hops", F.lit(0)))
    frontier = visited
    used = m.limit(0).select("g")
    d = 0
    while d < max_iter:
        _, groups = _round(m.join(frontier.select("n"), "n").select("g").distinct().join(used, "g", "left_anti"))
        d += 1
        _, nxt = _round(
            m.join(groups, "g")
            .select("n")
            .distinct()
            .join(visited.select("n"), "n", "left_anti")
            .withColumn("hops", F.lit(d))
        )
        if nxt.count() == 0:
            break
        _, used = _round(used.unionByName(groups))
        _, visited = _round(visited.unionByName(nxt))
        frontier = nxt
    else:
        raise RuntimeError(f"new nodes are still found after {max_iter} hops")
    return visited.select(F.col("n").alias(node), F.col("hops").cast("int").alias("hops"))


def neighbour_pairs(memberships: DataFrame, node: str = "node", group: str = "group") -> DataFrame:
    """Distinct unordered pairs ``(a, b)``, ``a < b``, of nodes sharing a group."""
    m = memberships.select(F.col(node).alias("n"), F.col(group).alias("g")).distinct()
    a = m.select(F.col("g"), F.col("n").alias("a"))
    b = m.select(F.col("g"), F.col("n").alias("b"))
    return a.join(b, "g").where(F.col("a") < F.col("b")).select("a", "b").distinct()


def pagerank(
    nodes: DataFrame,
    pairs: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-5,
    max_iter: int = 300,
) -> DataFrame:
    """PageRank of an undirected, unweighted graph: ``(node, degree, rank)``.

    Solves rank(v) = (1-d)/N + d * (sum over neighbours u of rank(u)/deg(u)
    + S/N), with S the total rank of nodes without neighbours, by power
    iteration from a degree-proportional start (close to the answer on an
    undirected graph). It stops when no rank changes by more than ``tol``
    relative to itself, which bounds the remaining relative error by about
    ``tol * d / (1 - d)``.

    The directed edge list is hash-partitioned by source once and
    checkpointed, so each round shuffles only per-node contributions. Each
    round is one Spark job: the new ranks are cached while one aggregate
    reads the largest change and the next dangling mass, and the round is
    checkpointed from the cache (see :func:`_round`).
    """
    spark = nodes.sparkSession
    directed = pairs.select(F.col("a").alias("src"), F.col("b").alias("dst")).unionByName(
        pairs.select(F.col("b").alias("src"), F.col("a").alias("dst"))
    )
    parts = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    # Built once; already partitioned by source, so the degree count and every
    # round's join with the per-source shares need no shuffle of the edges.
    edges = _cut(directed.repartition(parts, "src"))
    degree = edges.groupBy("src").agg(F.count(F.lit(1)).alias("degree"))
    info = _cut(
        nodes.select("node")
        .join(degree.withColumnRenamed("src", "node"), "node", "left")
        .select("node", F.coalesce("degree", F.lit(0)).cast("bigint").alias("degree"))
        .repartition(parts, "node")
    )
    totals = info.agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("degree") + 1).alias("w")).first()
    n_nodes = totals.n
    if n_nodes == 0:
        return info.withColumn("rank", F.lit(0.0))
    base = (1.0 - damping) / n_nodes
    cached = info.withColumn("rank", (F.col("degree") + 1) / F.lit(float(totals.w))).persist()
    rank = cached
    dangling = rank.where(F.col("degree") == 0).agg(F.sum("rank")).first()[0] or 0.0
    for _ in range(max_iter):
        share = rank.where(F.col("degree") > 0).select(
            F.col("node").alias("src"), (F.col("rank") / F.col("degree")).alias("w")
        )
        contrib = edges.join(share, "src").groupBy("dst").agg(F.sum("w").alias("c"))
        new = rank.join(contrib.withColumnRenamed("dst", "node"), "node", "left").select(
            "node",
            "degree",
            (F.lit(base) + F.lit(damping) * (F.coalesce("c", F.lit(0.0)) + F.lit(dangling / n_nodes))).alias("rank"),
            F.col("rank").alias("old"),
        )
        new_cached, new = _round(new)
        stats = new.agg(
            F.max(F.abs(F.col("rank") - F.col("old")) / F.col("rank")).alias("delta"),
            F.sum(F.when(F.col("degree") == 0, F.col("rank"))).alias("dangling"),
        ).first()
        cached.unpersist()
        cached = new_cached
        rank = new.select("node", "degree", "rank")
        dangling = stats.dangling or 0.0
        if stats.delta is not None and stats.delta < tol:
            break
    else:
        raise RuntimeError(f"ranks still change after {max_iter} rounds")
    return rank
