"""Connected components and roots of arbitrarily long chains, in a logarithmic number of iterations.

Iterations are checkpointed to shared storage, so plans stay short and a lost executor costs at most one iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit, min_by, xxhash64

from tempolake.operators.joins import with_join_hint
from tempolake.sources.scratch import (
    IterationCheckpoint,
    IntermediateTables,
    materialize,
)

_HOPS_PER_PASS = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the edges `a, b` with a representative node as its `component`, ignoring self-loops.

    Each iteration contracts every node into the minimum of itself and its neighbours, until no edges remain.
    Iterations alternate between natural node order, which collapses cliques in one step, and hash order,
    which shrinks any graph by a constant fraction (Bögeholz, Brand and Todor, 2020).
    """
    components = edges.selectExpr("a AS node", "a AS component").limit(0)
    with IntermediateTables(edges.sparkSession, "contraction") as intermediates:
        contractions: list[tuple[DataFrame, int]] = []
        edges, edge_count = intermediates.store_and_count(
            edges.filter("a <> b").select("a", "b")
        )
        while edge_count:
            neighbours = edges.selectExpr(
                "stack(4, a, b, b, a, a, a, b, b) AS (node, other)"
            )
            sort_key = (
                xxhash64("other", lit(len(contractions)))
                if len(contractions) % 2
                else col("other")
            )
            leaders, node_count = intermediates.store_and_count(
                neighbours.groupBy("node").agg(
                    min_by("other", sort_key).alias("leader")
                )
            )
            contractions.append((leaders, node_count))
            for endpoint in ("a", "b"):
                edges = edges.join(
                    with_join_hint(
                        leaders.toDF(endpoint, f"{endpoint}_leader"), node_count
                    ),
                    endpoint,
                )
            contracted_edges = edges.selectExpr(
                "least(a_leader, b_leader) AS a", "greatest(a_leader, b_leader) AS b"
            )
            edges, edge_count = intermediates.store_and_count(
                contracted_edges.filter("a <> b").distinct()
            )

        labelled_count = 0
        for leaders, node_count in reversed(contractions):
            expanded = leaders.join(
                with_join_hint(components.toDF("leader", "component"), labelled_count),
                "leader",
                "left",
            )
            components, labelled_count = (
                expanded.selectExpr("node", "coalesce(component, leader) AS component"),
                node_count,
            )
        return materialize(components, "components")


def find_chain_roots(parent_links: DataFrame) -> DataFrame:
    """Follow `parent` links to each node's root (`origin`) and depth (`steps`); both are null on reaching a cycle.

    Uses pointer jumping: each node skips to the furthest node its ancestor has reached. Every iteration
    resolves at least one path while any can be resolved, so no progress means the rest lead into cycles.
    """
    paths = parent_links.selectExpr(
        "node", "node AS origin", "0L AS steps", "parent AS ahead"
    )
    checkpoint = IterationCheckpoint("walks")
    previous_unresolved_count = None
    while True:
        lookup = paths.toDF("ahead", "its_origin", "its_steps", "its_ahead")
        active_paths = paths.filter("ahead IS NOT NULL")
        for _ in range(_HOPS_PER_PASS):
            active_paths = active_paths.join(lookup, "ahead", "left").selectExpr(
                "node",
                "coalesce(its_origin, origin) AS origin",
                "steps + coalesce(its_steps + 1, 0) AS steps",
                "its_ahead AS ahead",
            )
        resolved_paths = paths.filter("ahead IS NULL")
        paths, unresolved_count = checkpoint.advance(
            resolved_paths.union(active_paths), isnotnull("ahead")
        )
        if unresolved_count in (0, previous_unresolved_count):
            break
        previous_unresolved_count = unresolved_count
    return paths.selectExpr(
        "node",
        *(f"if(ahead IS NULL, {name}, NULL) AS {name}" for name in ("origin", "steps")),
    )
