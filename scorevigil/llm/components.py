"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from scorevigil.functions.sql import named_columns
from scorevigil.llm.salting import auto_salted_join, salted_join
from scorevigil.storage import store


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edge list (``a``, ``b``) with its ``component``, identified by a representative node.

    Each iteration labels a node with whichever of itself and its neighbours has the smallest hash, then merges nodes
    with the same label. This removes a constant fraction of the nodes on average, so even a long chain converges in
    O(log n) iterations. An iteration takes two aggregations and two joins, and never collects a node's neighbours:
    salting spreads the edges of high-degree nodes and the members of large components across tasks.
    """
    edges, label_history = _normalize_edges(edges), []
    while not label_history or not edges.isEmpty():
        neighbours = edges.selectExpr(
            "stack(4, a, a, a, b, b, a, b, b) AS (node, neighbour)"
        )
        label_expr = f"min_by(neighbour, xxhash64({len(label_history)}, neighbour))"
        labels = store(
            neighbours.groupBy("node").agg(
                *named_columns(component=label_expr, degree="count(*) DIV 2")
            ),
            "contraction",
        )
        label_history.append(labels.drop("degree"))
        for endpoint, other_endpoint in ("ab", "ba"):
            labelled_edges = salted_join(
                edges, labels.withColumnRenamed("node", endpoint), [endpoint], "degree"
            )
            edges = labelled_edges.selectExpr(
                f"component AS {endpoint}", other_endpoint
            )
        edges = _normalize_edges(edges)
    components = label_history.pop()
    for labels in reversed(label_history):
        joined = auto_salted_join(
            labels, components.toDF("component", "final"), ["component"], "left"
        )
        components = joined.selectExpr(
            "node", "coalesce(final, component) AS component"
        )
    return components


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return store(
        edges.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct(),
        "links",
    )
