"""Distributed connected components for graphs too large to fit in a single task.

Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each iteration merges every node into a
representative, the lowest-ranked node near it, shrinking the graph by a constant factor on average. A long
chain therefore converges in a logarithmic number of iterations. Each task follows its edges transitively,
which resolves most components in one iteration, but a node's edges never need to be in the same task.
"""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkbook.operators.skew import join_summary
from rinkbook.schemas import LONG, struct
from rinkbook.staging import materialize, staged

LINKS_PER_TASK = 500_000


def _find_component_roots(size: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the lowest index connected to each of ``size`` nodes by the ``src``-``dst`` edges."""
    roots = np.arange(size)
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != (next_roots := roots[roots])).any():
            roots = next_roots
    return roots


def _propose_representatives(links: pa.Table) -> pa.Table:
    """Map each node in a batch of edges to the lowest-ranked node reachable within that batch."""
    endpoints = pa.chunked_array(
        [*links["node"].chunks, *links["neighbour"].chunks]
    ).combine_chunks()
    ranks = np.concatenate([links["rank"], links["neighbour_rank"]])
    rank_order = np.argsort(ranks)
    encoded = endpoints.take(rank_order).dictionary_encode()
    node_indices = np.empty(len(endpoints), np.int64)
    node_ranks = np.empty(len(encoded.dictionary), np.int64)
    node_indices[rank_order] = encoded.indices.to_numpy()
    node_ranks[node_indices] = ranks
    roots = _find_component_roots(len(node_ranks), *np.split(node_indices, 2))
    nodes = encoded.dictionary
    return pa.table(
        {"node": nodes, "leader": nodes.take(roots), "rank": node_ranks[roots]}
    )


def _select_representatives(links: DataFrame, edge_count: int, seed: int) -> DataFrame:
    """Select one representative (``leader``) per ``node``. Each seed gives new ranks and edge buckets."""
    ranked = links.withColumns(
        {
            "rank": F.xxhash64("node", F.lit(seed)),
            "neighbour_rank": F.xxhash64("neighbour", F.lit(seed)),
        }
    )
    bucket = F.pmod(
        F.xxhash64("rank", "neighbour_rank"), F.lit(edge_count // LINKS_PER_TASK + 1)
    )
    node_type = links.schema["node"].dataType
    candidates = ranked.groupBy(bucket).applyInArrow(
        _propose_representatives, struct(node=node_type, leader=node_type, rank=LONG)
    )
    return candidates.groupBy("node").agg(F.min_by("leader", "rank").alias("leader"))


def _relabel(rows: DataFrame, column: str, representatives: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its representative, if it has one."""
    joined = join_summary(
        rows, representatives.toDF(column, "_leader"), [column], "left"
    )
    return joined.withColumn(column, F.coalesce("_leader", column)).drop("_leader")


def _normalise_edges(edges: DataFrame, *endpoints: str) -> DataFrame:
    return edges.select(
        F.least(*endpoints).alias("node"), F.greatest(*endpoints).alias("neighbour")
    ).distinct()


@contextmanager
def temporary_components(
    edges: DataFrame, one_end: str, other_end: str
) -> Iterator[DataFrame]:
    """Yield a DataFrame that maps each ``node`` to its ``component``, identified by a representative node.

    The result depends on intermediate staged tables, which are released when the context exits.
    """
    with ExitStack() as stack:
        links, mappings = (
            stack.enter_context(staged(_normalise_edges(edges, one_end, other_end))),
            [],
        )
        while (edge_count := links.count()) or not mappings:
            mappings.append(
                representatives := stack.enter_context(
                    staged(
                        _select_representatives(links, edge_count, seed=len(mappings))
                    )
                )
            )
            contracted = _relabel(
                _relabel(links, "node", representatives), "neighbour", representatives
            )
            links = stack.enter_context(
                staged(
                    _normalise_edges(
                        contracted.filter("node != neighbour"), *links.columns
                    )
                )
            )

        # Compose the mappings in reverse order, since later iterations have far fewer nodes.
        components = mappings.pop()
        for representatives in reversed(mappings):
            components = _relabel(representatives, "leader", components)
        yield components.toDF("node", "component")


def connected_components(edges: DataFrame, one_end: str, other_end: str) -> DataFrame:
    """Return the materialized result of :func:`temporary_components`."""
    with temporary_components(edges, one_end, other_end) as components:
        return materialize(components)
