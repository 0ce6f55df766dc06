"""Connected components of edge lists that tasks make."""

from __future__ import annotations

import os

import pandas as pd

from furrow.operators.graph import connected_components


def test_edges_that_differ_between_evaluations_lose_no_node(spark):
    """Each evaluation links a group of ten through another member."""

    def stars(batches):
        for batch in batches:
            for group in batch["id"]:
                members = [group * 10 + i for i in range(10)]
                centre = members.pop(os.urandom(1)[0] % 10)
                yield pd.DataFrame({"src": centre, "dst": members})

    edges = spark.range(40).mapInPandas(stars, "src long, dst long")
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == {node: node // 10 * 10 for node in range(400)}
