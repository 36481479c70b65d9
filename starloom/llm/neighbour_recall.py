"""Measure nearest-neighbour recall against brute force on a bounded sample of queries."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, row_number, xxhash64

from starloom.llm.neighbour_graph import to_normalized_matrix
from starloom.llm.tasks import Batches, map_batches, stage

# Upper bound on the floating-point error from summing a cosine in a different order.
_ROUNDING_TOLERANCE = 1e-12


class RecallEvaluator:
    """Evaluate recall@k against exact results for at most ``size`` queries, sampled by hash.

    ``queries`` has the columns ``query``, ``vector`` and ``own`` (the query's own node, which is
    excluded from its neighbours). ``nodes`` has ``node`` and ``vector``. The nodes are scanned
    once, and each task emits only its top ``k`` cosine similarities per query.
    """

    def __init__(
        self, queries: DataFrame, nodes: DataFrame, dimensions: int, k: int, size: int
    ):
        sample = (
            queries.select("query", "vector", "own")
            .orderBy(xxhash64("vector"))
            .limit(size)
        )
        query_ids, vectors, own_nodes = sample.toArrow().columns
        query_ids, own_nodes = query_ids.to_numpy(), own_nodes.fill_null(-1).to_numpy()
        neg_queries = -to_normalized_matrix(vectors, dimensions)

        def compute_local_top_k(batches: Batches) -> Batches:
            top_k = np.full((len(query_ids), k), np.inf)
            for batch in batches:
                neg_cosines = (
                    neg_queries @ to_normalized_matrix(batch["vector"], dimensions).T
                )
                neg_cosines[own_nodes[:, None] == batch["node"].to_numpy()] = np.inf
                top_k = np.partition(np.hstack([top_k, neg_cosines]), k - 1, axis=1)[
                    :, :k
                ]
            rows, cols = np.nonzero(np.isfinite(top_k))
            yield pa.record_batch(
                {
                    "query": query_ids[rows],
                    "own": own_nodes[rows],
                    "negated": top_k[rows, cols],
                }
            )

        candidates = map_batches(
            nodes, compute_local_top_k, "query long, own long, negated double"
        )
        rank = row_number().over(Window.partitionBy("query").orderBy("negated"))
        ground_truth = (
            candidates.withColumn("place", rank)
            .where(col("place") <= k)
            .groupBy("query", "own")
        )
        self._bars = stage(
            ground_truth.agg(F.max("negated").alias("bar"), count("*").alias("wanted"))
        )

    def recall(self, beams: DataFrame) -> float:
        """Return the fraction of true neighbours in their query's ``beam``, or 1 if none exist.

        A node tied with the ``k``-th neighbour counts as a hit.
        """
        threshold = col("bar") + _ROUNDING_TOLERANCE
        own_node = col("own")
        hits = F.filter(
            "beam", lambda x: (x.negated <= threshold) & (x.node != own_node)
        )
        sampled = beams.select("query", "beam").join(self._bars, "query")
        num_hits, num_expected = sampled.agg(
            F.sum(least(F.size(hits), "wanted")), F.sum("wanted")
        ).first()
        return num_hits / num_expected if num_expected else 1.0
