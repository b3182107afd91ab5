"""Cluster vectors around centroids, in exact integer arithmetic.

Vectors are encoded once, in chunks. In a chunk every block of neighbouring
dimensions has a dictionary of its distinct subvectors, and a vector is a list of
codes, one for each block. A pass computes the distances from the dictionaries'
subvectors to the centroids, each once, and adds them up by code. Blocks begin one
dimension wide and grow while their subvectors still repeat, so copies of a whole
vector cost little more than one.

No vector is shuffled. A pass sends one sum for each task, centroid and dimension.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkgroups.jobs.tables import table
from linkgroups.sources import storage

DIMENSIONS = 64
CLUSTERS = 8
ROUNDS = 10
SEED = 3
SCALE = 1024

# Vectors encoded together. Codes are 16-bit.
CHUNK = 8192

# Neighbouring blocks are joined while this many vectors share a subvector on average.
SHARED_BY = 4

BLOCKS = "array<struct<first: int, width: int, parts: array<double>, codes: array<smallint>>>"

# Squared distances of integers below this size fit into 64 bits at any usual dimension.
SMALL = 1 << 27


def encode(vectors: np.ndarray) -> list[dict]:
    """Blocks of dimensions, each with its distinct subvectors and one code for each vector."""
    blocks = []
    for d in range(vectors.shape[1]):
        parts, codes = np.unique(vectors[:, d], return_inverse=True)
        blocks.append((d, parts.reshape(-1, 1), codes))
    grown = True
    while grown:
        grown, joined = False, []
        while blocks:
            first, parts, codes = blocks.pop(0)
            if blocks:
                _, more, more_codes = blocks[0]
                pairs, pair_codes = np.unique(codes * len(more) + more_codes, return_inverse=True)
                if len(pairs) * SHARED_BY <= len(vectors):
                    blocks.pop(0)
                    parts = np.hstack([parts[pairs // len(more)], more[pairs % len(more)]])
                    codes, grown = pair_codes, True
            joined.append((first, parts, codes))
        blocks = joined
    return [
        {"first": first, "width": parts.shape[1], "parts": parts.ravel(), "codes": codes.astype(np.int16)}
        for first, parts, codes in blocks
    ]


def _integers(values: np.ndarray) -> np.ndarray:
    """Whole floats as 64-bit integers, or as Python's unbounded ones if any is large."""
    if not values.size or np.abs(values).max() < SMALL:
        return values.astype(np.int64)
    return np.array([int(v) for v in values.ravel()], object).reshape(values.shape)


def _blocks(chunk: dict) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    for block in chunk["blocks"]:
        dims = slice(block["first"].as_py(), block["first"].as_py() + block["width"].as_py())
        parts = block["parts"].values.to_numpy().reshape(-1, dims.stop - dims.start)
        yield dims, _integers(parts), block["codes"].values.to_numpy()


def assign(blocks: list, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest centroid, the first of equals, and its squared distance."""
    total = 0
    for dims, parts, codes in blocks:
        partial = sum((parts[:, i, None] - centroids[None, :, dims.start + i]) ** 2 for i in range(parts.shape[1]))
        total = total + partial[codes]
    nearest = np.argmin(total, axis=1)
    return nearest, total[np.arange(len(nearest)), nearest]


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list]]:
    for batch in batches:
        for ids, blocks in zip(batch.column("ids"), batch.column("blocks")):
            yield ids.values, list(_blocks({"blocks": blocks}))


def _centroid_array(centroids: list[tuple[int, ...]]) -> np.ndarray:
    small = all(abs(v) < SMALL for c in centroids for v in c)
    return np.array(centroids, np.int64 if small else object)


def _sums(encoded: DataFrame, centroids: list[tuple[int, ...]]) -> dict[tuple[int, int], int]:
    """Per centroid the sums of its vectors' components, and at dimension -1 their number."""

    def add_up(batches):
        where = _centroid_array(centroids)
        k, dims = where.shape
        sums = np.zeros((k, dims + 1), object)
        for _, blocks in _chunks(batches):
            nearest, _ = assign(blocks, where)
            sums[:, dims] += np.bincount(nearest, minlength=k)
            for at, parts, codes in blocks:
                uses = np.bincount(codes.astype(np.int64) * k + nearest, minlength=len(parts) * k).reshape(-1, k)
                sums[:, at] += (parts.T @ uses).T
        rows = [(c, d if d < dims else -1, Decimal(int(sums[c, d]))) for c in range(k) for d in range(dims + 1)]
        types = (pa.int32(), pa.int32(), pa.decimal128(38, 0))
        yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(zip(*rows), types)], ["cluster", "dim", "n"])

    parts = encoded.mapInArrow(add_up, "cluster int, dim int, n decimal(38,0)")
    return {(r["cluster"], r["dim"]): int(r["n"]) for r in parts.groupBy("cluster", "dim").agg(F.sum("n").alias("n")).collect()}


def cluster_vectors(
    vectors: DataFrame,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    dimensions: int = DIMENSIONS,
    clusters: int = CLUSTERS,
    rounds: int = ROUNDS,
    seed: int = SEED,
    scale: int = SCALE,
    work_dir: str | None = None,
) -> DataFrame:
    """Group vectors by the nearest of ``clusters`` centroids.

    Components are taken as the integers ``floor(scale * x)``, so that results do not
    depend on the order of additions. Centroids start as the vectors whose
    ``seed:id`` has the smallest SHA-256. In each of up to ``rounds`` rounds they move to
    the floor of their vectors' mean; one without vectors stays. Returns one row per
    vector: id, ``cluster``, squared ``distance``, ``cluster_inertia`` and ``inertia`` (the
    distances summed over the cluster and over all) and ``centroid_sha256``.

    Null vectors, those of another length and those with a component that is null or
    not finite are left out. Repeated rows count one by one. Rows without an id are
    clustered, but start a cluster only if there are too few others. With fewer vectors
    than clusters each starts one; without any, the result is empty. Distances and sums
    that do not fit into a long are null. Other columns are ignored.
    """
    spark = vectors.sparkSession
    out = storage.new_run_dir(spark, "centroids", work_dir)
    scaled = F.transform(F.col(vector_col), lambda x: x.cast("double") * scale)
    kept = vectors.select(F.col(id_col).alias("id"), scaled.alias("vector")).where(
        (F.size("vector") == dimensions) & F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    )
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = kept.orderBy(order.asc_nulls_last(), "vector").limit(clusters).collect()
    centroids = [tuple(int(np.floor(x)) for x in r["vector"]) for r in first]
    id_type = kept.schema["id"].dataType.simpleString()
    result = f"id {id_type}, cluster int, distance bigint"

    def encode_chunks(batches):
        for batch in batches:
            values = np.floor(batch.column("vector").flatten().to_numpy(zero_copy_only=False)).reshape(-1, dimensions)
            for at in range(0, len(values), CHUNK):
                ids = batch.column("id").slice(at, CHUNK)
                ids = pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids)
                blocks = pa.array([encode(values[at : at + CHUNK])], block_type)
                yield pa.RecordBatch.from_arrays([ids, blocks], ["ids", "blocks"])

    block_type = pa.list_(
        pa.struct(
            [("first", pa.int32()), ("width", pa.int32()), ("parts", pa.list_(pa.float64())), ("codes", pa.list_(pa.int16()))]
        )
    )
    kept.mapInArrow(encode_chunks, f"ids array<{id_type}>, blocks {BLOCKS}").write.parquet(f"{out}/encoded")
    encoded = spark.read.parquet(f"{out}/encoded")

    for _ in range(rounds if centroids else 0):
        sums = _sums(encoded, centroids)
        moved = [
            tuple(sums[c, d] // sums[c, -1] for d in range(dimensions)) if sums[c, -1] else centroid
            for c, centroid in enumerate(centroids)
        ]
        if moved == centroids:
            break
        centroids = moved

    def nearest(batches):
        where = _centroid_array(centroids)
        for ids, blocks in _chunks(batches):
            cluster, distance = assign(blocks, where)
            distance = pa.array([d if d < 1 << 63 else None for d in distance.tolist()], pa.int64())
            yield pa.RecordBatch.from_arrays([ids, pa.array(cluster, pa.int32()), distance], ["id", "cluster", "distance"])

    encoded.mapInArrow(nearest, result).write.parquet(f"{out}/assigned")
    storage.remove_own_dir(spark, f"{out}/encoded")
    assigned = spark.read.parquet(f"{out}/assigned")

    # One row for each cluster.
    whole = F.when(F.count("distance") == F.count("*"), F.sum(F.col("distance").cast("decimal(38,0)")))
    inertia = {r["cluster"]: r["n"] for r in assigned.groupBy("cluster").agg(whole.alias("n")).collect()}
    total = None if None in inertia.values() else sum(inertia.values())
    fits = lambda n: int(n) if n is not None and n < 1 << 63 else None
    rows = [
        (c, fits(inertia.get(c)), fits(total), sha256(",".join(map(str, centroid)).encode()).hexdigest())
        for c, centroid in enumerate(centroids)
    ]
    about = spark.createDataFrame(rows, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    joined = assigned.join(F.broadcast(about), "cluster")
    return joined.select(
        F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def cluster_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster all vectors of ``embeddings``."""
    return cluster_vectors(table(spark, tables_dir, "embeddings"))
