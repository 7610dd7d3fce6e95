"""Connected components and PageRank via iterative joins. Only small aggregates are collected."""

from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    create_map,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    when,
)

from tarry.functions.clock import bucket
from tarry.operators.skew import fits_broadcast, join_lookup
from tarry.session import overridden
from tarry.workspace import truncate_lineage, materialize

_STEPS_PER_CYCLE = 12
_RESIDUALS = [f"residual_{step}" for step in range(_STEPS_PER_CYCLE + 1)]
_EDGES_PER_LANE = 250_000
_LANE = ["id", "lane"]


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return whether every child node has exactly one parent and every parent is a root."""
    roles = create_map("node", lit(1), "parent", lit(0))
    return (
        edges.select(explode(roles).alias("vertex", "is_child"))
        .groupBy("vertex")
        .agg(((F.max("is_child") == 1) & (count("*") > 1)).alias("unsettled"))
        .where("unsettled")
        .isEmpty()
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Map each linked non-root `node` to its `root`, the smallest node in its component.

    `links` must have two columns of the same type. Uses the alternating large-star/small-star
    algorithm (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014): the edge count
    never grows, and a chain of length n converges in O(log n) iterations.
    """
    endpoints = greatest(*links.columns).alias("node"), least(*links.columns).alias(
        "parent"
    )
    edges = truncate_lineage(
        links.select(*endpoints).where(col("node") != col("parent")).distinct()
    )
    can_broadcast = fits_broadcast(edges, as_widest=True)

    def with_min_parent(edges: DataFrame, join_key: str, salt_col: str) -> DataFrame:
        min_parents = edges.groupBy(col("node").alias(join_key)).agg(
            F.min("parent").alias("least")
        )
        return join_lookup(
            edges, min_parents, [join_key], spread_by=salt_col, small=can_broadcast
        )

    while not _is_forest_of_stars(edges):
        large_star_edges = with_min_parent(edges, "parent", "node").select(
            "node", coalesce("least", "parent").alias("parent")
        )
        child = when(col("parent") == col("least"), col("node")).otherwise(
            col("parent")
        )
        edges = truncate_lineage(
            with_min_parent(large_star_edges, "node", "parent")
            .select(child.alias("node"), col("least").alias("parent"))
            .distinct()
        )
    return edges.withColumnRenamed("parent", "root")


def _weighted_sum(weights: np.ndarray) -> Column:
    terms = zip(_RESIDUALS, weights.tolist(), strict=True)
    return expr(" + ".join(f"{name} * {weight!r}D" for name, weight in terms))


def _propagate_residuals(state: DataFrame, routes: DataFrame) -> DataFrame:
    """Propagate residuals along `routes` for one cycle, adding a residual column per step.

    A node's existing columns are carried forward on its self-loop (`stays`). The steps form one
    SQL statement because chained DataFrame calls would reanalyse the growing plan after every call.
    """
    query = "{state}"
    for step, (source, target) in enumerate(pairwise(_RESIDUALS), start=1):
        state_cols = ["lanes", "mass", *_RESIDUALS[:step]]
        state_aggs = ", ".join(
            f"max(if(stays, {name}, NULL)) AS {name}" for name in state_cols
        )
        query = f"""(
            SELECT to_id AS id, {state_aggs}, sum({source} * share) AS {target}
            FROM (SELECT *, explode(sequence(0, lanes - 1)) AS lane FROM {query})
            JOIN {{routes}} USING (id, lane)
            GROUP BY to_id
        )"""
    return truncate_lineage(state.sparkSession.sql(query, state=state, routes=routes))


def _extrapolate(state: DataFrame) -> tuple[DataFrame, float]:
    """Combine a cycle's iterates to minimise the residual (reduced-rank extrapolation).

    Returns the new state and the L1 norm of its residual. The extrapolation is used only if it
    improves on the last iterate, so it never slows convergence.
    """
    num_iterates = len(_RESIDUALS)
    dot_products = (expr(f"sum(col * {name})") for name in _RESIDUALS)
    by_step = state.select(posexplode(array(*_RESIDUALS)), *_RESIDUALS).groupBy("pos")
    gram = np.array(sorted(by_step.agg(*dot_products).collect()))[:, 1:]
    ridge = np.diag(np.maximum(np.diag(gram), 1e-16 * gram.max()) * 1e-14)
    coefficients = np.linalg.solve(gram + ridge, np.ones(num_iterates))
    candidates = [np.eye(num_iterates)[-1], coefficients / coefficients.sum()]
    errors = state.agg(
        *(F.sum(F.abs(_weighted_sum(weights))) for weights in candidates)
    ).first()
    best_index = int(np.nanargmin(errors))
    next_state = state.select(
        "id",
        "lanes",
        (col("mass") + _weighted_sum(1 - np.cumsum(candidates[best_index]))).alias(
            "mass"
        ),
        _weighted_sum(candidates[best_index]).alias(_RESIDUALS[0]),
    )
    return next_state, errors[best_index]


def _iterate_until_converged(
    nodes: DataFrame, routes: DataFrame, share_left: float
) -> DataFrame:
    """Accumulate each node's `mass` until the mean absolute residual is at most `share_left`.

    Routes are partitioned and sorted once, or broadcast if small, and every join reuses that
    layout. Adaptive query execution is disabled because replanning each step only adds overhead.
    """
    residual_norm = node_count = nodes.count()
    conf_overrides = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": str(routes.count() // _EDGES_PER_LANE + 2),
    }
    state = nodes.select(
        "id", "lanes", lit(0.0).alias("mass"), lit(1.0).alias(_RESIDUALS[0])
    )
    with overridden(nodes.sparkSession, conf_overrides):
        if fits_broadcast(routes):
            routes = broadcast(routes)
        else:
            routes = truncate_lineage(
                routes.repartition(*_LANE).sortWithinPartitions(*_LANE)
            )
        while residual_norm > share_left * node_count:
            state, residual_norm = _extrapolate(_propagate_residuals(state, routes))
    return state.select("id", "mass")


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute PageRank for `nodes` (`id`) over weighted `edges` (`from_id`, `to_id`, `weight`).

    Scores sum to 1, with an L1 error of at most `tolerance`. Each node starts with unit mass, which
    is propagated with damping until convergence. Redistributing the mass of dangling nodes evenly
    would only scale the result, so the final normalisation accounts for it. Edges of high-degree
    nodes are salted (`lane`) to avoid join skew.
    """
    edges = materialize(edges).withColumnRenamed("from_id", "id")
    nodes = materialize(
        nodes.unionByName(edges.select("id", "weight"), allowMissingColumns=True)
        .groupBy("id")
        .agg(
            F.sum("weight").alias("out_weight"),
            (bucket(count("weight"), _EDGES_PER_LANE) + 1).alias("lanes"),
        )
    )
    out_edges = join_lookup(edges, nodes, ["id"], spread_by="to_id").select(
        "id",
        pmod(F.hash("to_id"), "lanes").alias("lane"),
        "to_id",
        (damping * col("weight") / col("out_weight")).alias("share"),
        lit(False).alias("stays"),
    )
    routes = materialize(
        out_edges.union(nodes.select("id", lit(0), "id", lit(0), lit(True)))
    )
    mass = _iterate_until_converged(
        nodes, routes, share_left=tolerance * (1 - damping) / 2
    )
    return mass.select(
        "id", (col("mass") / mass.agg(F.sum("mass")).scalar()).alias("score")
    )
