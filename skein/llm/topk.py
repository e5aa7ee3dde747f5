"""Exact inner-product search with an impact-ordered, score-at-a-time index.

Vectors of integers are indexed in blocks. A posting is a vector's component
rounded to a multiple of ``STEP``, its impact. Postings are added to the scores
from the largest impacts down. What is still missing from a score is at most
the product of the query's length and that of the vector's unread part, so
after each segment the vectors that can still be among the best are known. The
search stops when these are few enough to score in full, or when all postings
are read; the possible members are always scored exactly.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skein.llm.common import send_library

STEP = 8
#: Smallest impact of each segment, in steps.
SEGMENTS = (8, 4, 2, 1)


class ImpactIndex:
    """Posting segments of a block of integer vectors, by descending impact."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        impacts = np.rint(vectors / STEP).astype(np.float32)
        self.segments, left, above = [], vectors.astype(np.float64), np.inf
        for least in SEGMENTS:
            postings = np.where((np.abs(impacts) >= least) & (np.abs(impacts) < above), impacts * STEP, 0)
            left = left - postings
            self.segments.append((postings.astype(np.float32), np.sqrt((left**2).sum(1))))
            above = least

    def search(self, queries: np.ndarray, own: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rows ``(query, vector, score)`` of all vectors that may be among a query's ``k`` best.

        ``own`` marks the pairs to leave out. Ties with the last of the best stay.
        """
        if len(self.vectors) == 0 or len(queries) == 0:
            return (np.zeros(0, np.int64),) * 3
        scores = np.where(own, -np.inf, 0).astype(np.float64)
        length = np.sqrt((queries.astype(np.float64) ** 2).sum(1))[:, None]
        k = min(k, len(self.vectors))
        for postings, unread in self.segments:
            scores += queries.astype(np.float32) @ postings.T
            missing = length * unread[None, :] + 1e-6
            least = np.partition(scores - missing, -k, axis=1)[:, -k][:, None]
            possible = (scores + missing >= least) & ~own
            if possible.sum() <= 4 * k * len(queries):
                break
        query, vector = np.nonzero(possible)
        exact = np.empty(len(query), np.int64)
        for i in range(0, len(query), 1 << 16):
            part = slice(i, i + (1 << 16))
            exact[part] = np.einsum("ij,ij->i", queries[query[part]], self.vectors[vector[part]])
        return query, vector, exact


def nearest_by_product(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "vector",
    block: int = 4096,
) -> DataFrame:
    """``(query_id, rank, id, score)``: the ``k`` vectors of largest inner product for each query.

    Both tables have an id and an ``array<long>`` whose products and sums stay
    below 2^53; vectors must be of one length, and null vectors take no part.
    A vector with the query's own id isn't a candidate. Equal scores are ordered
    by id. Repeated rows count as candidates of their own; a query id is
    answered once. Vectors and queries are dealt to blocks of about ``block``
    rows, each pair of blocks is one small task, and only the possible members
    of each block are compared in the end.
    """
    vectors = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("v")).where("v is not null")
    queries = (
        queries.select(F.col(id_col).alias("id"), F.col(vector_col).alias("v"))
        .where("v is not null")
        .dropDuplicates(["id"])
    )
    n_vectors, n_queries = (max(1, -(-t.count() // block)) for t in (vectors, queries))
    row = F.xxhash64("id", F.monotonically_increasing_id())
    left = vectors.withColumn("vb", F.pmod(row, F.lit(n_vectors))).withColumn(
        "qb", F.explode(F.sequence(F.lit(0), F.lit(n_queries - 1)))
    )
    right = queries.withColumn("qb", F.pmod(F.xxhash64("id"), F.lit(n_queries)).cast("int")).withColumn(
        "vb", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_vectors - 1).cast("long")))
    )

    def search(candidates: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        empty = pd.DataFrame({"query_id": [], "id": [], "score": []}).astype("int64")
        if candidates.empty or asked.empty:
            return empty
        ids, query_ids = candidates["id"].to_numpy(), asked["id"].to_numpy()
        index = ImpactIndex(np.stack(candidates["v"].to_numpy()).astype(np.int64))
        found = [empty]
        for i in range(0, len(asked), 512):
            part = slice(i, i + 512)
            wanted = np.stack(asked["v"].iloc[part].to_numpy()).astype(np.int64)
            query, vector, score = index.search(wanted, query_ids[part][:, None] == ids[None, :], k)
            rows = pd.DataFrame({"query_id": query_ids[part][query], "id": ids[vector], "score": score})
            found.append(rows.sort_values(["score", "id"], ascending=[False, True]).groupby("query_id").head(k))
        return pd.concat(found)

    send_library(vectors)
    near = left.groupBy("qb", "vb").cogroup(right.groupBy("qb", "vb")).applyInPandas(
        search, "query_id long, id long, score long"
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (
        near.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", F.col("id").alias(id_col), "score")
    )


def quantised(vectors: DataFrame, vector_col: str, scale: int, out_col: str = "vector") -> DataFrame:
    """Add ``floor(scale * x)`` of each component as integers; null if any component is null or not finite."""
    x = F.col(vector_col)
    fine = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    whole = F.transform(x, lambda c: F.floor(c.cast("double") * scale).cast("long"))
    return vectors.withColumn(out_col, F.when(fine, whole))
