"""Root finding and connected components for ID graphs of any size, in a logarithmic number of iterations.

As paths converge, more and more IDs point to the same node, skewing the join key. All large joins are salted.
"""

from functools import reduce
from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgate.operators.joins import adaptive_left_join
from feedgate.runtime import run_with_metrics, written


def find_roots(nodes: DataFrame) -> DataFrame:
    """Follow ``parent`` from each ``id`` to its root. A node has at most one parent, which may not be in ``nodes``.

    Returns ``id``, the ``last`` node reached, that node's ``parent``, the number of ``hops`` and ``chain_end``:
    ``origin`` if the last node has no parent, ``dangling`` if its parent is missing, or ``cycle`` (with null path
    columns) if the path never terminates. Resolved paths are not rewritten in later iterations.
    """
    paths = nodes.selectExpr(
        "id",
        "id AS last",
        "parent",
        "0L AS hops",
        "IF(parent IS NULL, 'origin', NULL) AS chain_end",
    )
    resolved_dfs, active_count = [], None
    while True:
        paths = written(paths)
        resolved_dfs.append(paths.where("chain_end IS NOT NULL"))
        active_paths = paths.where("chain_end IS NULL")
        previous_count = active_count
        active_count = active_paths.count()
        # An acyclic chain has a node at every depth, so if an iteration resolves no path, only cycles remain.
        if active_count in (0, previous_count):
            cycles = active_paths.selectExpr("id", "'cycle' AS chain_end")
            return reduce(DataFrame.union, resolved_dfs).unionByName(
                cycles, allowMissingColumns=True
            )
        paths = _jump_pointers(
            active_paths,
            active_count,
            reduce(DataFrame.union, [*resolved_dfs[:-1], paths]),
        )


def _jump_pointers(
    active_paths: DataFrame, count: int, all_paths: DataFrame
) -> DataFrame:
    """Run one pointer-jumping step: extend each active path with its parent's path, doubling its length."""
    parent_paths = all_paths.selectExpr(
        "id AS parent", "struct(* EXCEPT (id)) AS ahead"
    )
    return adaptive_left_join(
        active_paths, parent_paths, ["parent"], spread_by="id", at_most=count
    ).selectExpr(
        "id",
        "coalesce(ahead.last, last) AS last",
        "IF(ahead IS NULL, parent, ahead.parent) AS parent",
        "coalesce(hops + 1 + ahead.hops, hops) AS hops",
        "IF(ahead IS NULL, 'dangling', ahead.chain_end) AS chain_end",
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Map each ``id`` in the undirected edges ``(a, b)`` to ``least``, the minimum ID of its connected component.

    Edges are oriented from the larger ID ``a`` to the smaller ``b``. Large-star and small-star steps (Kiveris et al.,
    "Connected Components in MapReduce and Beyond") alternate until neither changes an edge. Each component is
    then a star centred on its minimum ID, which gets no output row of its own.
    """
    directed_edges = links.where("a != b").selectExpr(
        "greatest(a, b) AS a", "least(a, b) AS b", "false AS moved"
    )
    links, edge_count, _ = _materialize_edges(directed_edges)
    steps = cycle([_large_star, _small_star])
    unchanged_steps = 0
    while edge_count and unchanged_steps < 2:
        links, edge_count, changed_count = _materialize_edges(
            next(steps)(links, edge_count)
        )
        unchanged_steps = 0 if changed_count else unchanged_steps + 1
    return links.toDF("id", "least")


def _materialize_edges(edges: DataFrame) -> tuple[DataFrame, int, int]:
    """Deduplicate and materialize the edges. Return them with the total and changed edge counts."""
    deduplicated = edges.groupBy("a", "b").agg(F.max("moved").alias("moved"))
    links, metrics = run_with_metrics(
        deduplicated, written, all="count(*)", moved="count_if(moved)"
    )
    return links.drop("moved"), metrics["all"], metrics["moved"]


def _with_min_neighbor(links: DataFrame, count: int, endpoint_col: str) -> DataFrame:
    min_neighbors = links.groupBy(F.col("a").alias(endpoint_col)).agg(
        F.min("b").alias("least")
    )
    return adaptive_left_join(
        links,
        min_neighbors,
        [endpoint_col],
        spread_by=F.struct("a", "b"),
        at_most=count,
    )


def _large_star(links: DataFrame, count: int) -> DataFrame:
    """Reconnect each node's larger neighbors to its minimum neighbor."""
    with_min_neighbor = _with_min_neighbor(links, count, "b")
    return with_min_neighbor.selectExpr(
        "a", "coalesce(least, b) AS b", "least IS NOT NULL AS moved"
    )


def _small_star(links: DataFrame, count: int) -> DataFrame:
    """Keep each node's edge to its minimum neighbor and reconnect its other smaller neighbors to that minimum."""
    with_min_neighbor = _with_min_neighbor(links, count, "a")
    return with_min_neighbor.selectExpr(
        "IF(b = least, a, b) AS a", "least AS b", "b != least AS moved"
    )
