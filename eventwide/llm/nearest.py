"""Approximate nearest neighbours by inner product, with randomly rotated one-bit codes.

Each vector is scaled to length 1, turned by one random rotation, and kept as the signs of its
components, packed into bits, with two numbers: its length, and the inner product of the turned vector
with its signs. From these, a query's inner product with any vector is estimated with a known error.
A vector is compared exactly only if its upper bound reaches the ``k`` best of the query so far.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventwide.llm.staging import written
from eventwide.session import run_folder

# Queries that are sent to the executors at a time, and vectors that are estimated at a time.
QUERY_BLOCK, VECTOR_BLOCK = 2048, 1024
# Width of the error bounds in standard errors.
ERRORS = 2.5


def _rotation(dimension: int) -> np.ndarray:
    turned, r = np.linalg.qr(np.random.default_rng(7).standard_normal((dimension, dimension)))
    return turned * np.sign(np.diag(r))


def usable(vectors: DataFrame) -> DataFrame:
    """The rows of ``(vec_id, embedding)`` with finite components that aren't all zero, as doubles."""
    vector = F.col("embedding").cast("array<double>")
    finite = "embedding is not null and forall(embedding, x -> x is not null and abs(x) < double('inf') and not isnan(x))"
    return (
        vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), vector.alias("embedding"))
        .where(finite)
        .where("exists(embedding, x -> x <> 0)")
    )


def _codes(dimension: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = _rotation(dimension)
        for batch in batches:
            x = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, dimension)
            # Scaling by the largest component first keeps very large and small vectors finite.
            most = np.abs(x).max(axis=1, initial=0)
            unit = x / most[:, None]
            length = np.sqrt(np.einsum("ij,ij->i", unit, unit))
            turned = (unit / length[:, None]) @ turn
            agreement = np.abs(turned).sum(axis=1) / np.sqrt(dimension)
            bits = np.packbits(turned > 0, axis=1)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    batch.column(1),
                    pa.array([b.tobytes() for b in bits], pa.binary()),
                    pa.array(most * length, pa.float64()),
                    pa.array(agreement, pa.float64()),
                ],
                names=["vec_id", "embedding", "code", "length", "agreement"],
            )

    return run


def build_index(vectors: DataFrame, dimension: int) -> DataFrame:
    """The table of codes for all usable vectors of one dimension."""
    schema = "vec_id bigint, embedding array<double>, code binary, length double, agreement double"
    vectors = usable(vectors).where(F.size("embedding") == dimension)
    return written(vectors.mapInArrow(_codes(dimension), schema), "codes")


def _search(sent, dimension: int, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids, queries = sent.value
        most = np.abs(queries).max(axis=1)
        size = most * np.sqrt(((queries / most[:, None]) ** 2).sum(axis=1))
        turned = ((queries / size[:, None]) @ _rotation(dimension) / np.sqrt(dimension)).astype(np.float32)
        n = len(query_ids)
        best = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        least = np.full(n, -np.inf)
        for batch in batches:
            for start in range(0, batch.num_rows, VECTOR_BLOCK):
                part = batch.slice(start, VECTOR_BLOCK)
                ids = part.column(0).to_numpy()
                x = part.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, dimension)
                codes = np.frombuffer(b"".join(part.column(2).to_pylist()), np.uint8).reshape(len(ids), -1)
                signs = np.unpackbits(codes, axis=1, count=dimension).astype(np.float32) * 2 - 1
                length, agreement = part.column(3).to_numpy(), part.column(4).to_numpy()
                # In units of both lengths.
                estimate = (turned @ signs.T) / agreement.astype(np.float32)
                error = ERRORS * np.sqrt(np.maximum(1 - agreement**2, 0) / max(dimension - 1, 1)) / agreement + 1e-5
                if len(ids) > k:
                    low = (estimate - error) * length
                    # One more than k, since the query itself may be among them.
                    reached = np.partition(low, len(ids) - k - 1, axis=1)[:, len(ids) - k - 1]
                    least = np.maximum(least, reached * size)
                q, v = np.nonzero((estimate + error) * length * size[:, None] >= least[:, None])
                other = query_ids[q] != ids[v]
                q, v = q[other], v[other]
                score = np.concatenate(
                    [np.einsum("ij,ij->i", queries[q[i : i + 50_000]], x[v[i : i + 50_000]]) for i in range(0, len(q), 50_000)]
                    or [np.zeros(0)]
                )
                q, v, score = (np.concatenate(c) for c in zip(best, (q, ids[v], score)))
                order = np.lexsort((v, -score, q))
                q, v, score = q[order], v[order], score[order]
                rank = np.arange(len(q)) - np.searchsorted(q, q)
                best = (q[rank < k], v[rank < k], score[rank < k])
                full = rank == k - 1
                least[q[full]] = np.maximum(least[q[full]], score[full])
        q, v, score = best
        yield pa.RecordBatch.from_arrays(
            [pa.array(query_ids[q]), pa.array(v), pa.array(score)], names=["query_id", "vec_id", "score"]
        )

    return run


def nearest_vectors(vectors: DataFrame, is_query, k: int = 20, query_block: int = QUERY_BLOCK) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query, nearest first.

    ``vectors`` has ``vec_id`` and ``embedding``; the condition ``is_query`` chooses the queries, which
    are compared with all other rows. Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``
    (the inner product in double precision); ties go to the smaller vec_id. Vectors that are null, zero
    or hold null or non-finite components take no part. Where dimensions differ, each vector is compared
    with those of its own. Rows that share a vec_id aren't neighbours of each other. Queries go out in
    blocks of bounded size.
    """
    spark = vectors.sparkSession
    folder = run_folder(spark, "neighbours")
    schema = "query_id bigint, rank int, vec_id bigint, score double"
    spark.createDataFrame([], schema).write.parquet(folder)
    for row in usable(vectors).where(is_query).select(F.size("embedding").alias("dimension")).distinct().collect():
        _search_dimension(build_index(vectors, row.dimension), row.dimension, is_query, k, query_block, folder)
    return spark.read.schema(schema).parquet(folder)


def _search_dimension(index: DataFrame, dimension: int, is_query, k: int, query_block: int, folder: str) -> None:
    """Append the neighbours of all queries of one dimension to the table in ``folder``."""
    spark = index.sparkSession
    queries = index.where(is_query).select("vec_id", "embedding")
    blocks = queries.count() // query_block + 1
    queries = queries.withColumn("block", F.expr(f"pmod(xxhash64(vec_id), {blocks})"))
    by_query = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    for block in range(blocks):
        rows = queries.where(F.col("block") == block).select("vec_id", "embedding").toArrow()
        if not rows.num_rows:
            continue
        values = rows["embedding"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        sent = spark.sparkContext.broadcast((rows["vec_id"].to_numpy(), values.reshape(-1, dimension)))
        found = index.mapInArrow(_search(sent, dimension, k), "query_id bigint, vec_id bigint, score double")
        found.withColumn("rank", F.row_number().over(by_query)).where(F.col("rank") <= k).select(
            "query_id", "rank", "vec_id", "score"
        ).write.mode("append").parquet(folder)
