"""Connected components of a graph defined by an edge list or by shared keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, struct, xxhash64

from carefold.operators.skew import (
    fully_salted_join,
    find_rows_with_duplicate_keys,
    join_on_salt,
    salt_for_mask,
    replicate_per_salt,
    salt_mask,
)
from carefold.runtime.scratch import (
    materialize,
    scratch_folder,
    staging,
    write_and_read,
)


def _select_leaders(edges: DataFrame, draw: int) -> DataFrame:
    """Select each node's leader: the minimum of it and its neighbours, by value if ``draw`` is even, else by hash."""
    adjacency = edges.selectExpr(
        "inline(array(struct(a AS node, b AS other), struct(b AS node, a AS other)))"
    )

    def hash_priority(name: str) -> Column:
        return struct(xxhash64(lit(draw), name).alias("lot"), col(name).alias("node"))

    leader = (
        F.min(least(hash_priority("node"), hash_priority("other")))["node"]
        if draw % 2
        else F.min(least("node", "other"))
    )
    return adjacency.groupBy("node").agg(
        leader.alias("component"), salt_mask(salt_for_mask("other"))
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Return the edges between leaders. Salting by the opposite endpoint avoids skew on high-degree nodes."""
    replicated = replicate_per_salt(leaders, "salt")
    salted = edges.withColumns(
        {"a_salt": salt_for_mask("b"), "b_salt": salt_for_mask("a")}
    )
    with_a_leader = join_on_salt(
        salted, replicated.toDF("a", "x", "a_salt"), ["a"], "a_salt", "b"
    )
    with_leaders = join_on_salt(
        with_a_leader,
        replicated.toDF("b", "y", "b_salt"),
        ["b"],
        "b_salt",
        "a",
        counted=edges,
    )
    return (
        with_leaders.filter("x != y")
        .selectExpr("least(x, y) AS a", "greatest(x, y) AS b")
        .distinct()
    )


def connected_components_from_edges(edges: DataFrame) -> DataFrame:
    """Return each ``node`` of the edge list (``a``, ``b``) with its lowest reachable node as ``component``.

    Self-loops and edges with a null endpoint are ignored. Each iteration merges every node into its
    leader and drops the resulting self-loops. Selecting leaders by value contracts stars and cliques
    immediately. Selecting them by hash shrinks paths by a constant factor, so the iteration count is
    logarithmic in path length, and the edge count never grows (Bögeholz, Brand and Todor, "In-database
    connected component analysis", 2020). Only the edges of the last two iterations are retained.
    """
    spark = edges.sparkSession
    with staging(spark) as stage, scratch_folder(spark) as folder:
        edges = write_and_read(
            edges.select("a", "b").filter("a != b"), (folder / "0").path
        )
        leader_mappings = []
        while not leader_mappings or not edges.isEmpty():
            leader_mappings.append(
                stage(_select_leaders(edges, draw=len(leader_mappings)))
            )
            edges = write_and_read(
                _contract_edges(edges, leader_mappings[-1]),
                (folder / str(len(leader_mappings) % 2)).path,
            )

        components, *earlier_mappings = (
            mapping.select("node", "component") for mapping in reversed(leader_mappings)
        )
        for mapping in earlier_mappings:
            resolved = fully_salted_join(
                mapping,
                components.toDF("component", "final"),
                ["component"],
                "node",
                "left",
            )
            components = stage(
                resolved.selectExpr("node", "coalesce(final, component) AS component")
            )
        labelled = find_rows_with_duplicate_keys(
            components, ["component"], "node", F.min("node").alias("lowest")
        )
        return materialize(labelled.selectExpr("node", "lowest AS component"))


def connected_components(links: DataFrame) -> DataFrame:
    """Assign the same ``component`` to nodes that are transitively connected by shared keys.

    ``links`` has ``node`` and ``key`` columns and is read twice. Nodes that share no key are
    excluded. Nodes with the same key are linked to the lowest of them rather than pairwise.
    """
    shared_links = find_rows_with_duplicate_keys(
        links, ["key"], "node", F.min("node").alias("a")
    )
    return connected_components_from_edges(shared_links.selectExpr("a", "node AS b"))
