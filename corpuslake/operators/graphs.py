"""Graph operations on word networks represented as edge tables (``src``, ``dst``)."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, least, posexplode

from corpuslake.operators.joins import lookup_join
from corpuslake.runtime import materialize, materialize_as_table, ship_package

_BATCHES_PER_CONTRACTION = 100
_EDGES_PER_TASK = 1_000_000


def degrees(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Return the ``in_degree`` and ``out_degree`` of each ``vertex`` in the edge table."""
    endpoints = edges.select(posexplode(array(src, dst)).alias("end", "vertex"))
    return endpoints.groupBy("vertex").agg(
        count_if(col("end") == 1).alias("in_degree"),
        count_if(col("end") == 0).alias("out_degree"),
    )


def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract each bounded chunk of edges by linking every vertex to the minimum vertex of its local component."""
    while chunk := list(islice(batches, _BATCHES_PER_CONTRACTION)):
        edges = pa.Table.from_batches(chunk)
        vertices = pc.unique(
            pa.chunked_array(edges["src"].chunks + edges["dst"].chunks)
        ).sort()
        src, dst = (
            pc.index_in(edges[column], vertices).to_numpy() for column in ("src", "dst")
        )
        root = np.arange(len(vertices))
        while (root[src] != root[dst]).any():
            np.minimum.at(
                root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
            )
            while (root != root[root]).any():
                root = root[root]
        yield pa.record_batch({"src": vertices, "dst": vertices.take(root)})


def _with_min_neighbor(edges: DataFrame) -> DataFrame:
    min_neighbors = edges.groupBy("src").agg(least("src", F.min("dst")).alias("least"))
    return lookup_join(edges, materialize(min_neighbors), "src")


def _large_star(edges: DataFrame) -> DataFrame:
    symmetric_edges = edges.union(edges.select("dst", "src"))
    return (
        _with_min_neighbor(symmetric_edges)
        .filter("dst > src")
        .selectExpr("dst AS src", "least AS dst")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    return _with_min_neighbor(edges).selectExpr(
        "explode(array(src, dst)) AS src", "least AS dst"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    return (
        degrees(edges).filter("out_degree > 0 AND out_degree + in_degree > 1").isEmpty()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``vertex`` with its ``component``: the minimum vertex connected to it, ignoring edge direction.

    Alternates the large-star and small-star steps of Kiveris et al. (2014), which converge in about
    log(n) iterations even on a long chain. Between steps, each task contracts its edges locally.
    The edges are read several times, so they should be persisted.
    """
    ship_package()
    edges = edges.select("src", "dst")
    vertex_type = edges.schema["src"].dataType.simpleString()

    def contract_partitions(df: DataFrame) -> DataFrame:
        root_edges = df.mapInArrow(contract, f"src {vertex_type}, dst {vertex_type}")
        return materialize_as_table(root_edges.filter("src != dst").distinct())

    # Coalesce small partitions: the more of a component one task holds, the fewer iterations are needed.
    contracted_edges = contract_partitions(
        edges.coalesce(edges.count() // _EDGES_PER_TASK + 1)
    )
    while not _is_star_forest(contracted_edges):
        contracted_edges = contract_partitions(
            _small_star(contract_partitions(_large_star(contracted_edges)))
        )
    self_labels = edges.selectExpr("explode(array(src, dst)) AS vertex").selectExpr(
        "vertex", "vertex AS component"
    )
    return (
        self_labels.union(contracted_edges)
        .groupBy("vertex")
        .agg(F.min("component").alias("component"))
    )
