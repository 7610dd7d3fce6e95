"""Test PageRank against a direct linear solve, and connected components on edge-case graphs."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tarry.operators import graph
from tarry.operators.skew import BROADCAST_LIMIT_SETTING
from tarry.plans.audience import page_flow_rank
from tarry.plans.audience_sql import PAGE_TRANSITIONS
from tarry.plans.dwell_sql import DWELL_BY_PAGE
from tarry.session import overridden
from tests.compare import collect_sorted_rows, run_sql


def solve_expected_ranks(nodes, edges):
    node_index = {node: i for i, node in enumerate(nodes)}
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[node_index[target], node_index[source]] = weight
    weights[:, weights.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(nodes)) - 0.85 * weights / weights.sum(axis=0)
    scores = np.linalg.solve(coefficients, np.full(len(nodes), 0.15 / len(nodes)))
    return pytest.approx(dict(zip(nodes, scores, strict=True)), abs=1e-10)


def test_page_flow_rank_matches_exact_solution(spark, medium_dir):
    pages = run_sql(DWELL_BY_PAGE, medium_dir)["id"].to_pylist()
    edges = [
        row[:3] for row in collect_sorted_rows(run_sql(PAGE_TRANSITIONS, medium_dir))
    ]
    assert dict(
        collect_sorted_rows(page_flow_rank(spark, medium_dir))
    ) == solve_expected_ranks(pages, edges)


def test_page_rank_with_salted_hub_and_broadcast_disabled(spark, monkeypatch):
    monkeypatch.setattr(graph, "_EDGES_PER_LANE", 15)
    spokes = [str(n) for n in range(30)]
    nodes = ["", "alone", *spokes]
    edges = [("", spoke, 1 + int(spoke)) for spoke in spokes]
    edges += [("0", "", 1), ("1", "2", 1), ("2", "1", 1)]
    with overridden(spark, {BROADCAST_LIMIT_SETTING: "0"}):
        scores_df = graph.page_rank(
            spark.createDataFrame(pa.table({"id": nodes})),
            spark.createDataFrame(edges, "from_id string, to_id string, weight bigint"),
        )
    assert dict(collect_sorted_rows(scores_df)) == solve_expected_ranks(nodes, edges)


def test_connected_components_of_long_chain_star_and_self_loop(spark):
    chain = random.Random(0).sample(range(200), 200)
    star = [(999, leaf) for leaf in range(500, 600)]
    edges = [*zip(chain[:-1], chain[1:], strict=True), *star, *star, (300, 300)]
    components_df = graph.connected_components(
        spark.createDataFrame(edges, "a int, b int")
    )
    assert collect_sorted_rows(components_df) == [
        *((node, 0) for node in range(1, 200)),
        *((node, 500) for node in [*range(501, 600), 999]),
    ]
