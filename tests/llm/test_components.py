import random
from itertools import pairwise

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from playmetrics.llm import components
from tests import support
from tests.llm.support import make_df, reference_connected_components


def expected_non_root_labels(edges):
    roots = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    return {node: root for node, root in roots.items() if node != root}


@settings(database=None, derandomize=True, deadline=None)
@given(st.lists(st.tuples(st.integers(-20, 20), st.integers(-20, 20)), max_size=40))
def test_star_edges_point_to_minimum_node_of_each_component(edges):
    nodes, roots = components.to_star_edges(*np.array(edges, np.int64).reshape(-1, 2).T)
    assert dict(
        zip(nodes.tolist(), roots.tolist(), strict=True)
    ) == expected_non_root_labels(edges)


def test_labels_long_paths_and_large_star_across_partitions(
    spark, without_broadcasts, monkeypatch
):
    rng = random.Random(1)
    edges = [
        *pairwise(range(200)),
        *pairwise(rng.sample(range(1000, 1200), 200)),
        (7, 7),
        (2**63 - 1, -(2**63)),
    ]
    edges += [(2500, leaf) for leaf in range(2000, 3000)] * 2
    rng.shuffle(edges)
    monkeypatch.setattr(components, "LINKS_IN_MEMORY", 50)
    small_partition_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "20",
    }
    with support.settings(spark, small_partition_conf):
        result = components.connected_components(
            make_df(spark, "a long, b long", edges)
        )
    assert support.rows(result) == sorted(expected_non_root_labels(edges).items())
