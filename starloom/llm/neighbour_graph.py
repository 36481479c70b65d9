"""Build a nearest-neighbour graph with NN-descent.

Implements Dong, Charikar and Li, "Efficient K-Nearest Neighbor Graph Construction for Generic
Similarity Measures" (2011). Nodes start with random neighbours. In each round, a join builds every
node's neighbourhood: the node itself, its neighbours and its closest reverse neighbours. Members of
a neighbourhood are compared pairwise, and each keeps the nearest candidates seen so far.

Neighbourhood size is capped, so hub nodes do not cause skew. Neighbourhoods are processed in blocks
with a bounded number of nodes. Each vector is quantized to int8 and sent to a block only once, and
all data sent from one block to another is packed into a single row.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_union,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from starloom.llm.ragged import Ragged, lengths_to_offsets, mark_run_starts
from starloom.llm.tasks import Batches, map_batches, stage_iteration
from starloom.llm.words import mix64
from starloom.scratch import IterationCheckpoint

_GRAPH_SCHEMA = (
    "node long, code binary, neighbours array<long>, cosines array<float>, gained long"
)
_REQUESTS_SCHEMA = "block long, nodes binary, sender long"
_MEMBERS_SCHEMA = "block long, nodes binary, codes binary, worst binary"
_CANDIDATES_SCHEMA = "block long, nodes binary, neighbours binary, cosines binary"
# Sentinel below any valid cosine, used for neighbours that have not been scored yet.
_UNKNOWN_COSINE = -2.0
# Number of candidates proposed to each member of a neighbourhood.
_CANDIDATES_PER_NEIGHBOURHOOD = 8
# Permanent random edges that keep a search from getting stuck in one cluster.
_NUM_SHORTCUTS = 4
_NEIGHBOURHOODS_PER_BATCH = 128


def to_normalized_matrix(
    vectors: pa.Array | pa.ChunkedArray, dimensions: int
) -> np.ndarray:
    """L2-normalize non-zero vectors into rows, truncated or zero-padded to ``dimensions``."""
    rows = Ragged.from_lists(vectors)
    matrix = rows.padded(max(dimensions, rows.lengths.max(initial=0)), 0.0)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return (matrix / np.linalg.norm(matrix, axis=1, keepdims=True))[:, :dimensions]


@dataclass(frozen=True)
class NNDescent:
    """NN-descent over ``size`` nodes, numbered from 0.

    Each node keeps ``degree`` neighbours. Iteration stops once the fraction of neighbours replaced
    in a round is at most ``tolerance``, or after ``max_rounds``.
    """

    size: int
    dimensions: int
    degree: int = 32
    block_size: int = 4096
    tolerance: float = 0.1
    max_rounds: int = 20

    @property
    def blocks(self) -> int:
        return self.size // self.block_size + 1

    def block_of(self, node_column: str) -> Column:
        return (col(node_column) % self.blocks).alias("block")

    def links(self, nodes: DataFrame) -> DataFrame:
        """Build each node's adjacency list, ``links``, from rows of ``node`` and ``vector``."""
        checkpoint = IterationCheckpoint()
        graph = stage_iteration(
            map_batches(nodes, self._random_graph, _GRAPH_SCHEMA), checkpoint
        )
        for _ in range(self.max_rounds):
            observation = Observation()
            updated = self._improved(graph).observe(
                observation, F.sum("gained").alias("gained")
            )
            graph = stage_iteration(updated, checkpoint)
            num_updates = observation.get["gained"] or 0
            if num_updates <= self.tolerance * self.size * self.degree:
                break
        hashes = [xxhash64("node", lit(i)) for i in range(1, _NUM_SHORTCUTS)]
        shortcuts = array(
            *[pmod(dst, lit(max(self.size, 1))) for dst in [col("node") + 1, *hashes]]
        )
        return self._circles(graph).select(
            "node", array_union("members", shortcuts).alias("links")
        )

    def _circles(self, graph: DataFrame) -> DataFrame:
        edges = graph.selectExpr(
            "node AS source", "inline(arrays_zip(neighbours, cosines))"
        )
        rank_window = Window.partitionBy("neighbours").orderBy(
            desc("cosines"), "source"
        )
        reverse_neighbours = (
            edges.withColumn("place", row_number().over(rank_window))
            .where(col("place") <= self.degree)
            .groupBy("neighbours")
            .agg(collect_list("source"))
            .toDF("node", "sources")
        )
        members = concat(array("node"), "neighbours", coalesce("sources", array()))
        joined = graph.join(reverse_neighbours, "node", "left")
        return joined.select("node", array_distinct(members).alias("members"))

    def _improved(self, graph: DataFrame) -> DataFrame:
        neighbourhood_blocks, graph_blocks = (
            df.select("*", self.block_of("node")).groupBy("block")
            for df in (self._circles(graph), graph)
        )
        requests = neighbourhood_blocks.applyInArrow(
            lambda table: self._request(table), _REQUESTS_SCHEMA
        )
        members = graph_blocks.cogroup(requests.groupBy("block")).applyInArrow(
            lambda left, right: self._supply(left, right), _MEMBERS_SCHEMA
        )
        candidates = neighbourhood_blocks.cogroup(
            members.groupBy("block")
        ).applyInArrow(
            lambda left, right: self._compare(left, right), _CANDIDATES_SCHEMA
        )
        return graph_blocks.cogroup(candidates.groupBy("block")).applyInArrow(
            lambda left, right: self._accept(left, right), _GRAPH_SCHEMA
        )

    def _random_graph(self, batches: Batches) -> Batches:
        for batch in batches:
            nodes = batch["node"].to_numpy()[:, None]
            vectors = to_normalized_matrix(batch["vector"], self.dimensions)
            codes = np.rint(
                127 * vectors / np.abs(vectors).max(axis=1, keepdims=True)
            ).astype(np.int8)
            hashes = mix64(
                (nodes * self.degree + np.arange(self.degree)).astype(np.uint64)
            )
            neighbours = (hashes % np.uint64(self.size)).astype(np.int64)
            cosines = np.full(neighbours.shape, _UNKNOWN_COSINE, np.float32)
            yield pa.record_batch(
                {
                    "node": batch["node"],
                    "code": Ragged.from_matrix(codes).to_binary(),
                    "neighbours": Ragged.from_matrix(neighbours).to_lists(),
                    "cosines": Ragged.from_matrix(cosines).to_lists(),
                    "gained": np.zeros(len(batch), np.int64),
                }
            )

    def _request(self, neighbourhoods: pa.Table) -> pa.Table:
        requests = self._addressed(
            np.unique(Ragged.from_lists(neighbourhoods["members"]).values)
        )
        return requests.append_column(
            "sender", pa.repeat(neighbourhoods["block"][0], len(requests))
        )

    def _supply(self, graph: pa.Table, requests: pa.Table) -> pa.Table:
        """Look up each requested node's quantized vector and its lowest neighbour similarity."""
        graph = graph.sort_by("node")
        requested_nodes, offsets = Ragged.from_binary(requests["nodes"], np.int64)
        rows = np.searchsorted(graph["node"].to_numpy(), requested_nodes)
        min_cosines = Ragged.from_lists(graph["cosines"]).padded(
            self.degree, np.float32(_UNKNOWN_COSINE)
        )[:, -1]
        codes = Ragged.from_binary(graph["code"]).take(rows).merge_rows(offsets)
        return pa.table(
            {
                "block": requests["sender"],
                "nodes": requests["nodes"],
                "codes": codes.to_binary(),
                "worst": Ragged(min_cosines[rows], offsets).to_binary(),
            }
        )

    def _compare(self, neighbourhoods: pa.Table, members: pa.Table) -> pa.Table:
        """Find candidates in each member's neighbourhoods that outscore its worst neighbour."""
        nodes, order = np.unique(
            _unpack_binary(members["nodes"], np.int64), return_index=True
        )
        # Append a sentinel row for the padding slots of smaller neighbourhoods.
        codes = _unpack_binary(members["codes"], np.int8).reshape(len(nodes), -1)[
            np.append(order, 0)
        ]
        min_cosines = np.append(
            _unpack_binary(members["worst"], np.float32)[order], np.float32(np.inf)
        )
        inv_norms = np.einsum("ij,ij->i", codes, codes, dtype=np.float32) ** -0.5
        member_ids, offsets = Ragged.from_lists(neighbourhoods["members"])
        indices = Ragged(np.searchsorted(nodes, member_ids), offsets)
        indices = indices.padded(
            max(indices.lengths.max(), _CANDIDATES_PER_NEIGHBOURHOOD), len(nodes)
        )
        width, edges = indices.shape[1], []
        for start in range(0, len(indices), _NEIGHBOURHOODS_PER_BATCH):
            batch = indices[start : start + _NEIGHBOURHOODS_PER_BATCH]
            vectors = codes[batch].astype(np.float32)
            cosines = vectors @ vectors.transpose(0, 2, 1)
            cosines *= inv_norms[batch][:, :, None] * inv_norms[batch][:, None, :]
            np.copyto(cosines, _UNKNOWN_COSINE, where=(batch == len(nodes))[:, None, :])
            cosines[:, np.arange(width), np.arange(width)] = _UNKNOWN_COSINE
            thresholds = np.sort(cosines, axis=2)[:, :, -_CANDIDATES_PER_NEIGHBOURHOOD]
            thresholds = np.maximum(
                thresholds, np.nextafter(min_cosines[batch], np.inf)
            )
            hits = np.flatnonzero(cosines >= thresholds[:, :, None])
            candidates = batch[hits // width**2, hits % width]
            edges.append(
                (batch.ravel()[hits // width], nodes[candidates], cosines.ravel()[hits])
            )
        neighbours, cosines = self._best(*map(np.concatenate, zip(*edges)), len(nodes))
        return self._addressed(
            nodes[neighbours.row_of_value],
            neighbours=neighbours.values,
            cosines=cosines.values,
        )

    def _accept(self, graph: pa.Table, candidates: pa.Table) -> pa.Table:
        graph = graph.sort_by("node")
        nodes = graph["node"].to_numpy()
        previous = Ragged.from_lists(graph["neighbours"])
        scores = Ragged.from_lists(graph["cosines"])
        is_scored = scores.values > _UNKNOWN_COSINE
        target_rows = np.searchsorted(
            nodes, _unpack_binary(candidates["nodes"], np.int64)
        )
        neighbours, cosines = self._best(
            np.append(previous.row_of_value[is_scored], target_rows),
            np.append(
                previous.values[is_scored],
                _unpack_binary(candidates["neighbours"], np.int64),
            ),
            np.append(
                scores.values[is_scored],
                _unpack_binary(candidates["cosines"], np.float32),
            ),
            len(nodes),
        )
        previous_matrix = previous.padded(self.degree, -1)
        is_new = (
            previous_matrix[neighbours.row_of_value] != neighbours.values[:, None]
        ).all(axis=1)
        return pa.table(
            {
                "node": nodes,
                "code": graph["code"],
                "neighbours": neighbours.to_lists(),
                "cosines": cosines.to_lists(),
                "gained": neighbours.where(is_new).lengths,
            }
        )

    def _addressed(self, nodes: np.ndarray, **columns: np.ndarray) -> pa.Table:
        """Partition ``nodes`` and ``columns`` by block, packing each block into a single row."""
        blocks = (nodes % self.blocks).astype(np.min_scalar_type(self.blocks))
        order = np.argsort(blocks, kind="stable")
        offsets = np.append(np.flatnonzero(mark_run_starts(blocks[order])), len(order))
        packed = {
            name: Ragged(values[order], offsets).to_binary()
            for name, values in {"nodes": nodes, **columns}.items()
        }
        return pa.table(
            {"block": blocks[order[offsets[:-1]]].astype(np.int64), **packed}
        )

    def _best(
        self, rows: np.ndarray, nodes: np.ndarray, cosines: np.ndarray, row_count: int
    ) -> tuple[Ragged, Ragged]:
        """Select each row's nearest distinct nodes with a packed (row, distance, node) sort key."""
        distances = np.clip((1 - cosines) * 2**23, 0, 2**24 - 1).astype(np.int64)
        node_bits = 63 - 24 - row_count.bit_length()
        order = np.argsort(
            (rows << 24 | distances) << node_bits | nodes % (1 << node_bits)
        )
        order = order[mark_run_starts(rows[order], nodes[order])]
        ranked = Ragged(
            order, lengths_to_offsets(np.bincount(rows[order], minlength=row_count))
        )
        top_indices, offsets = ranked.where(ranked.position_in_row < self.degree)
        return Ragged(nodes[top_indices], offsets), Ragged(
            cosines[top_indices], offsets
        )


def _unpack_binary(column: pa.ChunkedArray, dtype) -> np.ndarray:
    return Ragged.from_binary(column, dtype).values
