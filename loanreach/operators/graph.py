"""Connected components and shortest paths in a bipartite graph of nodes and shared hubs.

The input is always distinct ``(node, hub)`` links, such as people and their e-mail addresses. Hubs are
never expanded into node pairs, so the cost of a hub stays linear in its links, even with millions of nodes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    posexplode,
    shiftright,
    struct,
    when,
)

from loanreach.operators.frames import union_by_name
from loanreach.operators.skew import join_lookup
from loanreach.sources.scratch import materialize


def find_shared_links(links: DataFrame) -> DataFrame:
    """Return the links whose hub has multiple nodes, adding the hub's minimum node as ``anchor``."""
    hubs = links.groupBy("hub").agg(
        F.min("node").alias("anchor"), count("*").alias("n_nodes")
    )
    return join_lookup(
        links, hubs.where(col("n_nodes") > 1).drop("n_nodes"), "hub", "inner"
    )


def find_connected_components(links: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every node except each component's minimum, which is the component ID.

    Uses the alternating large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). The number of iterations is logarithmic in the length of the longest chain.
    """
    non_anchor_links = find_shared_links(links).where(col("node") != col("anchor"))
    edges = materialize(
        non_anchor_links.select(
            col("node").alias("high"), col("anchor").alias("low")
        ).distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.select(col("high").alias("node"), col("low").alias("component"))


def with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's ``node``, given the result of ``find_connected_components``."""
    return join_lookup(df, components, "node").withColumn(
        "component", coalesce("component", "node")
    )


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    edges_with_min = join_lookup(
        edges, _get_min_neighbours(edges).withColumnRenamed("high", "low"), "low"
    )
    return edges_with_min.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to its minimum neighbour."""
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    edges_with_min = join_lookup(edges, _get_min_neighbours(edges), "high")
    return edges_with_min.select(
        new_high.alias("high"), col("lowest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    nodes = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("degree")
    )
    return nodes.where((col("is_high") == 1) & (col("degree") > 1)).isEmpty()


def find_nearest_seeds(links: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return ``(node, hops, origin)`` for the distinct seed nodes and every node reachable from one.

    ``origin`` is the nearest seed, with ties going to the lowest ID. Nodes and hubs are both vertices, so one
    hop is two steps. Chains are contracted first, so the search takes one iteration per junction, not per step.
    """
    node = struct("node", lit(None).cast(links.schema["hub"].dataType).alias("hub"))
    hub = struct(lit(None).cast(links.schema["node"].dataType).alias("node"), "hub")
    seed_label = struct(lit(0).alias("steps"), col("node").alias("origin"))
    labels = materialize(
        seeds.select(
            node.alias("vertex"), seed_label.alias("best"), lit(True).alias("improved")
        )
    )
    edge_pair = array(
        *(
            struct(u.alias("vertex"), v.alias("target"))
            for u, v in ((node, hub), (hub, node))
        )
    )
    edges = _contract_chains(
        materialize(find_shared_links(links).select(inline(edge_pair))),
        labels.select("vertex"),
    )

    while not labels.where("improved").isEmpty():
        frontier = labels.where("improved").select(
            col("vertex").alias("target"), "best"
        )
        candidate = col("best").withField("steps", col("best.steps") + col("length"))
        candidates = join_lookup(edges, frontier, "target", "inner").select(
            "vertex", candidate.alias("offer")
        )
        best = least(F.min("best"), F.min("offer"))
        by_vertex = union_by_name([labels, candidates]).groupBy("vertex")
        labels = materialize(
            by_vertex.agg(
                best.alias("best"), (~best.eqNullSafe(F.min("best"))).alias("improved")
            )
        )
    hops = shiftright("best.steps", 1).alias("hops")
    return labels.where(isnull("vertex.hub")).select("vertex.node", hops, "best.origin")


def _contract_chains(edges: DataFrame, terminals: DataFrame) -> DataFrame:
    """Extend each ``(vertex, target)`` edge through degree-2 vertices and add the path ``length``.

    A path ends at a junction, a leaf or one of the ``terminals``. Each iteration doubles the unfinished paths
    (pointer jumping).
    """
    neighbours = edges.groupBy("vertex").agg(
        count("*").alias("degree"),
        F.min("target").alias("one"),
        F.max("target").alias("other"),
    )
    chain_vertices = neighbours.where(col("degree") == 2).join(
        terminals, "vertex", "left_anti"
    )
    next_vertex = when(col("one") == col("vertex"), col("other")).otherwise(col("one"))
    annotated_edges = join_lookup(
        edges, chain_vertices.withColumnRenamed("vertex", "target"), "target"
    )
    initial_state = {
        "via": col("target"),
        "onward": next_vertex,
        "length": lit(1),
        "lowest": col("target"),
    }
    paths = materialize(
        annotated_edges.withColumns(initial_state).select(
            "vertex", "target", *initial_state
        )
    )
    finished = [paths.where(isnull("onward"))]
    while not paths.where(isnotnull("onward")).isEmpty():
        unfinished = paths.where(isnotnull("onward"))
        all_paths = union_by_name([unfinished, *finished]).select(
            "vertex", "via", struct("target", "onward", "length", "lowest")
        )
        joined = unfinished.join(
            all_paths.toDF("target", "onward", "next"), ["target", "onward"]
        )
        # Drop paths that revisit their minimum vertex: they lie on an isolated cycle.
        extended_paths = joined.where(col("lowest") != col("next.lowest")).select(
            "vertex",
            "next.target",
            "via",
            "next.onward",
            (col("length") + col("next.length")).alias("length"),
            least("lowest", "next.lowest").alias("lowest"),
        )
        paths = materialize(extended_paths)
        finished.append(paths.where(isnull("onward")))
    return materialize(union_by_name(finished).select("vertex", "target", "length"))
