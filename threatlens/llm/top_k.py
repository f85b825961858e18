"""Exact search for the largest inner products with an impact-ordered index.

The vectors are whole numbers. An index of a block of vectors holds postings (vector,
component, value) in segments of falling size |value|, each half as large as the one before.
A search adds up scores segment by segment for all its queries. After each segment, the rest
of a vector's score is at most the product of the lengths of the query and of the vector's
components still to come. Once so few vectors can reach a query's k best that scoring them
costs less than going on, they are scored exactly; no other can be a member.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

VECTOR_BLOCK, QUERY_BLOCK = 4096, 1024


def whole_vector(vector: Column, scale: int = 256) -> Column:
    """floor(scale * x) of every component, x as double; null if the vector is null or empty
    or has a null or non-finite component."""
    def sound(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))

    doubles = vector.cast("array<double>")
    return F.when((F.size(doubles) > 0) & F.forall(doubles, sound), F.transform(doubles, lambda x: F.floor(x * scale).cast("long")))


class ImpactIndex:
    """Postings of a block of whole vectors in segments of falling impact, each a matrix that is 0
    where the segment has no posting."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        level = np.frexp(np.abs(vectors).astype(float))[1]  # 0 for 0, else 1 + the power of two below
        self.segments, rest = [], (vectors.astype(float) ** 2).sum(1)
        for k in sorted(set(np.unique(level)) - {0}, reverse=True):
            postings = np.where(level == k, vectors, 0)
            rest = rest - (postings.astype(float) ** 2).sum(1)
            self.segments.append((postings, np.sqrt(np.maximum(rest, 0)) * (1 + 1e-9) + 1e-6))

    def search(self, queries: np.ndarray, query_ids: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each query its number, and ids and scores of its k best; ties to smaller ids.

        Vectors with the query's own id are passed over.
        """
        n, open_ = len(self.vectors), np.arange(len(queries))
        length = np.sqrt((queries.astype(float) ** 2).sum(1)) * (1 + 1e-9)
        largest = float(np.abs(self.vectors).max(initial=0)) * float(np.abs(queries).max(initial=0)) * self.vectors.shape[1]
        kind = np.float64 if largest < 1 << 53 else np.int64  # floats hold whole numbers up to there exactly, and multiply faster
        scores, factors = np.zeros((n, len(queries)), kind), queries.astype(kind)
        for at, (postings, rest) in enumerate(self.segments):
            scores += postings.astype(kind) @ factors[open_].T
            bound = rest[:, None] * length[open_]
            low = np.where(self.ids[:, None] == query_ids[open_], -np.inf, scores - bound)
            least = np.partition(low, max(0, n - k), axis=0)[max(0, n - k)] if n > k else np.full(len(open_), -np.inf)
            members = scores + bound >= least
            done = (members.sum(0) <= max(4 * k, n // 16)) | (at == len(self.segments) - 1)
            for column in np.flatnonzero(done):
                q = open_[column]
                yield q, *self._exact(queries[q], np.flatnonzero(members[:, column]), query_ids[q], k)
            open_, scores = open_[~done], scores[:, ~done]
            if not len(open_):
                return
        for q in open_:  # all vectors are zero
            yield q, *self._exact(queries[q], np.arange(n), query_ids[q], k)

    def _exact(self, query: np.ndarray, rows: np.ndarray, query_id: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        rows = rows[self.ids[rows] != query_id]
        scores = self.vectors[rows] @ query
        best = np.lexsort((self.ids[rows], -scores))[:k]
        return self.ids[rows[best]], scores[best]


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The k rows of `vectors` with the highest inner product for each of `queries`.

    Both have vec_id and vector (whole numbers, from `whole_vector`); rows with a null in
    either take no part. Returns query_id, rank (from 1), vec_id and score; ties go to the
    smaller vec_id. Rows with a query's own id are no candidates for it. A repeated query
    is answered once; repeated candidates count as often as they are there. Shorter vectors
    are filled up with zeros. Every block of vectors meets every block of queries in a task.
    """
    vectors = vectors.where("vec_id is not null and vector is not null").select("vec_id", "vector")
    queries = queries.where("vec_id is not null and vector is not null").select("vec_id", "vector").distinct()
    n_vectors, n_queries = (max(1, -(-df.count() // size)) for df, size in ((vectors, VECTOR_BLOCK), (queries, QUERY_BLOCK)))

    cells = n_vectors * n_queries  # small in bytes but dear, so each is a task of its own

    def dealt(df: DataFrame, own: int, others: int, first: bool) -> DataFrame:
        block = F.pmod(F.xxhash64("vec_id"), F.lit(own)).alias("_own")
        other = F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias("_other")
        spread = df.select("vec_id", "vector", block, other)
        cell = F.concat_ws("-", *(("_own", "_other") if first else ("_other", "_own"))).alias("cell")
        return spread.select("vec_id", "vector", cell).repartition(cells, "cell")

    def search(block: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(block) and len(asked):
            width = max(block["vector"].map(len).max(), asked["vector"].map(len).max())
            data, wanted = (np.stack([np.pad(v, (0, width - len(v))) for v in df["vector"]]) for df in (block, asked))
            ids, query_ids = block["vec_id"].to_numpy(), asked["vec_id"].to_numpy()
            for q, best, scores in ImpactIndex(ids, data).search(wanted, query_ids, k):
                found.append(pd.DataFrame({"query_id": query_ids[q], "vec_id": best, "score": scores}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    found = (dealt(vectors, n_vectors, n_queries, True).groupBy("cell")
             .cogroup(dealt(queries, n_queries, n_vectors, False).groupBy("cell"))
             .applyInPandas(search, "query_id long, vec_id long, score long"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
