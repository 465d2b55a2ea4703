"""Exact top-k search by inner product with Fagin's threshold algorithm.

Vectors are dealt into blocks.  A block keeps, for every dimension, a list of
its vectors sorted by that component.  A query walks all lists at once from the
end that suits the sign of its own component and scores every vector it meets.
No vector further down can score more than the components at the current depth
allow; when that bound cannot beat the k-th best score, the walk stops.  The
blocks' results are merged by a top-k per query.

A vector is shuffled once, to its block.  The queries, which are far fewer, go
to every block and pass through it one batch at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from folio.llm.tables import stored
from folio.session import ship_package

#: Most vectors of a block, on average, and fewest if a small table is dealt to all cores.
BLOCK, SMALL_BLOCK = 50_000, 2_000
FOUND = "query_id long, vec_id long, score long"


def search_block(ids: np.ndarray, vectors: np.ndarray, query_id: int, query: np.ndarray, lists: np.ndarray,
                 k: int) -> tuple[np.ndarray, np.ndarray]:
    """(ids, scores) of the block's ``k`` best vectors for a query, without the query itself.

    ``lists`` has the places of the vectors in ascending order of each
    dimension's component.  The depth doubles from step to step, so that
    vectors are scored many at a time.
    """
    n = len(ids)
    used = np.flatnonzero(query)
    seen = ids == query_id
    best_ids, best = np.zeros(0, np.int64), np.zeros(0, query.dtype)
    depth, step = 0, max(1, k // 2)
    while depth < n:
        stop = min(n, depth + step)
        up, down = used[query[used] > 0], used[query[used] < 0]
        met = np.zeros(n, bool)
        met[lists[n - stop:n - depth, up]] = True
        met[lists[depth:stop, down]] = True
        if not len(used):
            met[:] = True
        met &= ~seen
        seen |= met
        place = np.flatnonzero(met)
        best_ids = np.r_[best_ids, ids[place]]
        best = np.r_[best, vectors[place] @ query]
        order = np.lexsort((best_ids, -best))[:k]
        best_ids, best = best_ids[order], best[order]
        depth, step = stop, step * 2
        if not len(used):
            break
        bound = vectors[lists[n - stop, up], up] @ query[up] + vectors[lists[stop - 1, down], down] @ query[down]
        # A vector that ties with the k-th best can still come before it by id.
        if len(best) == k and bound < best[-1]:
            break
    return best_ids, best


def _answers(batches: Iterator[pd.DataFrame], k: int) -> Iterator[pd.DataFrame]:
    """The results of every query in its block; a block's vectors come before the queries sent to it."""
    at, parts, lists = None, [], None
    for batch in batches:
        for (length, block, asked), rows in batch.groupby(["length", "block", "asked"], sort=False):
            if at != (length, block):
                at, parts, lists = (length, block), [], None
            part = rows["id"].to_numpy(), np.stack(rows["vector"].to_numpy()).astype(np.int64)
            if not asked:
                parts.append(part)
                continue
            if not parts:
                continue
            if lists is None:
                parts = [tuple(np.concatenate(x) for x in zip(*parts))]
                lists = np.argsort(parts[0][1], axis=0, kind="stable").astype(np.int32)
            (ids, table), (query_ids, questions) = parts[0], part
            if float(np.abs(table).max()) * np.abs(questions).max() * length < 2.0 ** 53:
                table, questions = table.astype(float), questions.astype(float)     # exact, and faster
            out = [(np.full(len(found), query_id), found, scores.astype(np.int64)) for query_id, (found, scores) in
                   ((i, search_block(ids, table, i, query, lists, k)) for i, query in zip(query_ids, questions))]
            yield pd.DataFrame({name: np.concatenate(x) for name, x in zip(("query_id", "vec_id", "score"), zip(*out))})


def top_k(vectors: DataFrame, queries: DataFrame, id_col: str = "vec_id", vector_col: str = "vector", *,
          k: int = 10) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: each query's ``k`` vectors of highest inner product.

    Both tables hold whole-number vectors (array<long>).  A query is not its
    own result; ties go to the smaller id.  Null vectors and ids, empty vectors
    and vectors with a null take no part, and only vectors of a query's length
    are compared with it.  A vector given twice counts twice; a query given
    twice is asked once.  Scores beyond the range of a long are not supported.
    """
    spark = vectors.sparkSession
    ship_package(spark)

    def dealt(df: DataFrame, name: str) -> DataFrame:
        vector = F.col(vector_col)
        return stored(df.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector"), F.size(vector).alias("length"))
                      .where(F.col("id").isNotNull() & (F.col("length") > 0) & ~F.exists("vector", F.isnull)), name)
    held, asked = dealt(vectors, "vectors"), dealt(queries.dropDuplicates([id_col, vector_col]), "queries")
    n = held.count()
    blocks = max(1, -(-n // BLOCK), min(spark.sparkContext.defaultParallelism, n // SMALL_BLOCK))
    placed = held.select("length", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"), F.lit(False).alias("asked"), "id", "vector")
    sent = asked.select("length", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.lit(True).alias("asked"), "id", "vector")
    found = placed.union(sent).repartition(2 * blocks, "length", "block").sortWithinPartitions("length", "block", "asked") \
        .mapInPandas(lambda batches: _answers(batches, k), FOUND)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")
