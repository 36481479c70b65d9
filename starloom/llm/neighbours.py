"""Approximate nearest neighbours by cosine similarity, using beam search on an NN-descent graph.

Each query keeps a beam of the nearest nodes seen so far. In each round, a join expands the frontier
(the nodes newly added to the beam), and the blocks that hold the resulting candidates score them in
double precision on the original vectors. A query has converged when a round leaves the head of its
beam unchanged. Neither the graph nor the vectors are ever collected onto a single machine.

The required beam width depends on the data and grows with the number of vectors. Every search
therefore measures recall against brute force on a sample of its queries, and restarts with a wider
beam if recall is too low.
"""

import logging

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_except,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    exists,
    explode,
    flatten,
    forall,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    when,
)

from starloom.functions.names import quoted
from starloom.llm.neighbour_graph import NNDescent, to_normalized_matrix
from starloom.llm.neighbour_recall import RecallEvaluator
from starloom.llm.ragged import Ragged, lengths_to_offsets, mark_run_starts
from starloom.llm.tasks import Batches, map_batches, stage, stage_iteration
from starloom.operators.lookup import lookup_join
from starloom.operators.numbering import number_rows
from starloom.scratch import IterationCheckpoint

log = logging.getLogger(__name__)

# The cosine is negated so that an ascending sort puts the nearest first, breaking ties by node.
_BEAM_TYPE = "array<struct<negated: double, node: long>>"
_REQUESTS_SCHEMA = (
    "query long, block long, vector array<double>, worst double, nodes array<long>"
)
# Requests are salted so that a task scores at most about this many queries, even for a hot block.
_QUERIES_PER_BATCH = 16_384


class NeighbourIndex:
    """An index over the valid rows of ``vectors``. ``options`` are passed to `NNDescent`.

    A vector is invalid, as a row or as a query, if it is null, empty or all zeros, or has a null or
    non-finite component. Shorter vectors are zero-padded. Duplicate vectors share one node, so a
    large group of duplicates neither traps the search nor skews a task.
    """

    def __init__(
        self,
        vectors: DataFrame,
        *,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
        **options,
    ):
        self._columns = id_column, vector_column
        self._rows = _filter_valid_vectors(vectors, id_column, vector_column)
        distinct = self._rows.groupBy("vector").agg(F.min("vec_id").alias("first_id"))
        order = [asc_nulls_last("first_id"), "vector"]
        self._nodes = number_rows(stage(distinct), order, "node", start=0).drop(
            "first_id"
        )
        num_nodes, dimensions = self._nodes.agg(
            count("*"), F.max(size("vector"))
        ).first()
        self._descent = NNDescent(num_nodes, dimensions or 1, **options)
        self._links = stage(self._descent.links(self._nodes))
        self.measured_recall: float | None = None

    def search(
        self,
        queries: DataFrame,
        k: int,
        *,
        beam: int = 128,
        max_beam: int = 4096,
        least_recall: float = 0.92,
        recall_sample_size: int = 512,
    ) -> DataFrame:
        """Return each query's approximate top ``k`` rows as ``query_id, rank, vec_id, score``.

        ``queries`` uses the same columns as the indexed rows. Rows with the query's own id are
        excluded, and duplicate rows or queries count once. Ties are broken by id, nulls last.

        A wider ``beam`` improves recall but takes longer. The width is doubled until recall on a
        sample of ``recall_sample_size`` queries reaches ``least_recall``; a warning is logged if
        ``max_beam`` is not enough. The final recall is stored in ``measured_recall``.
        """
        valid_queries = stage(
            _filter_valid_vectors(queries, *self._columns)
            .distinct()
            .toDF("query_id", "vector")
        )
        initial_state = self._start(valid_queries)
        width = max(beam, 4 * (k + 1))
        checkpoint = IterationCheckpoint()
        evaluator = RecallEvaluator(
            initial_state, self._nodes, self._descent.dimensions, k, recall_sample_size
        )
        while True:
            state = self._walk(initial_state, width, checkpoint)
            recall = self.measured_recall = evaluator.recall(state)
            if recall >= least_recall or width >= max_beam:
                break
            width = min(2 * width, max_beam)
        level = logging.INFO if recall >= least_recall else logging.WARNING
        log.log(
            level,
            "A beam of %d finds %.1f%% of the true neighbours",
            width,
            100 * recall,
        )
        return self._ranked(valid_queries, state, k)

    def _walk(
        self, state: DataFrame, width: int, checkpoint: IterationCheckpoint
    ) -> DataFrame:
        """Run beam search until the head of every beam stops changing."""
        candidates = state.select("query", col("frontier").alias("offered"))
        while True:
            observation = Observation()
            max_frontier_size = F.max(size("frontier")).alias("open")
            next_state = self._advance(state, candidates, width)
            state = stage_iteration(
                next_state.observe(observation, max_frontier_size), checkpoint
            )
            if not observation.get["open"]:
                return state
            frontier = state.select("query", explode("frontier").alias("node"))
            neighbours = flatten(collect_list("links")).alias("offered")
            candidates = (
                frontier.join(self._links, "node").groupBy("query").agg(neighbours)
            )

    def _start(self, queries: DataFrame) -> DataFrame:
        """Seed each distinct vector with evenly spaced entry points and its own node, if any."""
        num_nodes = self._descent.size
        entry_points = lit(list(range(0, num_nodes, num_nodes // 64 + 1))).cast(
            "array<long>"
        )
        query_nodes = (
            queries.select("vector").distinct().join(self._nodes, "vector", "left")
        )
        return stage(
            query_nodes.select(
                monotonically_increasing_id().alias("query"),
                "vector",
                col("node").alias("own"),
                array().cast(_BEAM_TYPE).alias("beam"),
                array_compact(array_append(entry_points, col("node"))).alias(
                    "frontier"
                ),
            )
        )

    def _advance(
        self, state: DataFrame, candidates: DataFrame, width: int
    ) -> DataFrame:
        descent = self._descent
        num_salts = state.count() // _QUERIES_PER_BATCH + 1
        pending = state.join(candidates, "query").select(
            "query",
            "vector",
            coalesce(-get("beam", width - 1).negated, lit(-2.0)).alias("worst"),
            array_except("offered", "beam.node").alias("nodes"),
        )
        requests = map_batches(
            pending,
            lambda batches: _route_requests(batches, descent.blocks),
            _REQUESTS_SCHEMA,
        )
        requests = requests.withColumn("lot", pmod(F.hash("query"), lit(num_salts)))
        salt = explode(sequence(lit(0), lit(num_salts - 1))).alias("lot")
        blocks = self._nodes.select("*", descent.block_of("node"), salt)
        cogrouped = requests.groupBy("block", "lot").cogroup(
            blocks.groupBy("block", "lot")
        )
        scored = cogrouped.applyInArrow(
            lambda requests, nodes: _score_candidates(
                requests, nodes, descent.dimensions, width
            ),
            f"query long, found {_BEAM_TYPE}",
        )
        merged = scored.groupBy("query").agg(
            flatten(collect_list("found")).alias("found")
        )
        next_beam = F.slice(sort_array(concat("beam", "found")), 1, width)

        def head(beam_column: str) -> Column:
            return F.slice(f"{beam_column}.node", 1, width // 4)

        frontier = when(
            head("better") != head("beam"), array_except("better.node", "beam.node")
        )
        return (
            state.join(merged, "query", "left")
            .withColumn("better", coalesce(next_beam, "beam"))
            .select(
                "query",
                "vector",
                "better",
                coalesce(frontier, array()).alias("frontier"),
            )
            .withColumnRenamed("better", "beam")
        )

    def _ranked(self, queries: DataFrame, state: DataFrame, k: int) -> DataFrame:
        """Rank results. Only one id is excluded, so ``k + 1`` nodes and ids per node suffice."""
        id_window = Window.partitionBy("vector").orderBy(asc_nulls_last("vec_id"))
        ids = self._rows.distinct().withColumn("place", row_number().over(id_window))
        ids = (
            ids.where(col("place") <= k + 1).join(self._nodes, "vector").drop("vector")
        )
        beams = lookup_join(queries, state.drop("frontier"), ["vector"])
        query_window = Window.partitionBy("query", "query_id")
        rank_window = query_window.orderBy("negated", asc_nulls_last("vec_id"))
        nearest = beams.select("query", "query_id", inline(F.slice("beam", 1, k + 1)))
        return (
            nearest.join(ids, "node")
            .where(~col("vec_id").eqNullSafe(col("query_id")))
            .withColumn("rank", row_number().over(rank_window))
            .where(col("rank") <= k)
            .select("query_id", "rank", "vec_id", (-col("negated")).alias("score"))
        )


def _filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    vectors = df.select(
        col(quoted(id_column)).cast("bigint").alias("vec_id"),
        col(quoted(vector_column)).cast("array<double>").alias("vector"),
    )
    is_finite = forall("vector", lambda value: F.abs(value) < float("inf"))
    return vectors.where(is_finite & exists("vector", lambda value: value != 0))


def _route_requests(batches: Batches, num_blocks: int) -> Batches:
    """Split each query's candidate nodes into one request per block."""
    for input_batch in batches:
        for start in range(0, len(input_batch), 16):
            batch = input_batch.slice(start, 16)
            nodes = Ragged.from_lists(batch["nodes"])
            keys = nodes.row_of_value * num_blocks + nodes.values % num_blocks
            order = np.argsort(keys)
            run_starts = np.flatnonzero(mark_run_starts(keys[order]))
            rows, block_ids = np.divmod(keys[order][run_starts], num_blocks)
            requests = batch.select(["query", "vector", "worst"]).take(rows)
            node_lists = Ragged(
                nodes.values[order], np.append(run_starts, len(order))
            ).to_lists()
            yield requests.add_column(1, "block", pa.array(block_ids)).append_column(
                "nodes", node_lists
            )


def _score_candidates(
    requests: pa.Table, block: pa.Table, dimensions: int, width: int
) -> pa.Table:
    """Score each request's candidate nodes and return those that could enter the beam."""
    block = block.sort_by("node")
    nodes = block["node"].to_numpy()
    vectors = to_normalized_matrix(block["vector"], dimensions)
    candidates = Ragged.from_lists(requests["nodes"])
    min_cosines = requests["worst"].to_numpy()
    neg_cosines = [np.zeros(0)]
    top_nodes = [nodes[:0]]
    for row, query in enumerate(to_normalized_matrix(requests["vector"], dimensions)):
        indices = np.sort(np.searchsorted(nodes, candidates.row(row)))
        cosines = np.einsum("ij,j->i", vectors[indices], query)
        selected = np.flatnonzero(cosines >= min_cosines[row])
        selected = selected[np.argsort(-cosines[selected], kind="stable")[:width]]
        neg_cosines.append(-cosines[selected])
        top_nodes.append(nodes[indices[selected]])
    fields = [np.concatenate(neg_cosines), np.concatenate(top_nodes)]
    pairs = pa.StructArray.from_arrays(fields, ["negated", "node"])
    offsets = pa.array(
        lengths_to_offsets([len(ids) for ids in top_nodes[1:]]), pa.int32()
    )
    return pa.table(
        {"query": requests["query"], "found": pa.ListArray.from_arrays(offsets, pairs)}
    )
