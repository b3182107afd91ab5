"""Connected components by contraction to the smallest neighbour.

Every vertex is labelled with the smallest vertex id of its connected component.
Ids are strings (compared in binary UTF-8 order, so ``'B' < 'a'`` and
``'10' < '9'``) or integers (compared numerically).

Vertices get 64-bit hashes as numbers, so their order is random. The edge set is
kept as distinct pairs ``(hi, lo)`` with ``hi > lo``. Each round replaces both ends of
every edge by its smallest neighbour's smallest neighbour, or itself if it has none: first the
lower ends (large star), then the higher ones (small star). Edges whose ends become the
same vanish. What was connected stays connected, and in a random order some 40 % of the
edges are left even of a long path, so all rounds together cost about as much as the
first two (Bögeholz, Brand and Todor, "In-database connected component analysis",
ICDE 2020). Finished components have no edges and cost nothing any more.

At the end the stored replacements are followed from the last round back to the
first, which gives each vertex the number of its component, and the smallest id
under that number is the label.

Scale notes:

* The smallest neighbours are a grouped ``min`` joined back to the edges, so a hub's
  neighbourhood is never gathered into one task: the ``min`` is combined on the map
  side, and adaptive execution can split a hub's edges in the join.
* Ids can be kilobytes long, but edges shuffle as pairs of numbers. Hashing needs no
  join. Should two ids share a hash, all are hashed anew with another seed.
* Each round is written to Parquet under the run folder and read back. That cuts
  lineage (a lost executor recomputes at most one round), keeps size estimates
  honest, and lets a stopped run resume from its last completed round.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkgroups.sources import storage

log = logging.getLogger(__name__)

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


class RoundLimitExceeded(RuntimeError):
    """The job hit ``max_rounds`` before converging; no labels were returned."""


def id_kind(df: DataFrame, *cols: str) -> str:
    """``'string'`` or ``'long'``: the common type of the id columns.

    Both columns must be strings or both integral; anything else is an error,
    because mixing would change the order that picks each label.
    """
    kinds = set()
    for c in cols:
        dtype = df.schema[c].dataType
        if isinstance(dtype, T.StringType):
            kinds.add("string")
        elif isinstance(dtype, _INTEGRAL):
            kinds.add("long")
        else:
            raise TypeError(f"id column {c!r} has type {dtype.simpleString()}; use string or an integral type")
    if len(kinds) != 1:
        raise TypeError(f"id columns {cols} mix string and integral types")
    return kinds.pop()


def endpoint_pairs(edges: DataFrame, src: str = "src", dst: str = "dst", by: tuple[str, ...] = ()) -> DataFrame:
    """The ``(*by, hi, lo)`` pairs of an edge bag, ``hi >= lo``, repeats kept.

    A row with one null endpoint gives ``(v, v)``, which keeps ``v`` as a lone
    vertex; a self-loop gives the same. Rows with no id are dropped.
    """
    kind = id_kind(edges, src, dst)
    a, b = F.col(src), F.col(dst)
    if kind == "long":
        a, b = a.cast("long"), b.cast("long")
    return (
        edges.select(*by, a.alias("a"), b.alias("b"))
        .where(F.col("a").isNotNull() | F.col("b").isNotNull())
        .select(*by, F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
    )


def _join_minima(rows: DataFrame, at: str, minima: DataFrame) -> DataFrame:
    """Replace the number ``at`` of each row by ``m`` of ``minima(v, m)``, if there is one for it.

    The sides meet by the complement of the number. Spark therefore deals both out for
    this join alone, and can then split a hub's rows over several tasks. Were the
    minima joined as their grouping had dealt them, it could not. Numbers that stay as
    they are need not be sent.
    """
    changed = minima.where("v <> m").select(F.bitwise_not("v").alias("key"), "m")
    others = [c for c in rows.columns if c != at]
    # The complement is shuffled instead of the number, not beside it.
    joined = rows.select(*others, F.bitwise_not(at).alias("key")).join(changed, "key", "left")
    return joined.select(*others, F.coalesce("m", F.bitwise_not("key")).alias(at))


def smallest_neighbours(edges: DataFrame) -> DataFrame:
    """``(v, m)``: for every vertex the smallest of itself and its neighbours."""
    # Larger neighbours cannot be the smallest.
    end = lambda v: F.struct(F.col(v).alias("v"), F.col("lo").alias("m"))
    return edges.select(F.inline(F.array(end("hi"), end("lo")))).groupBy("v").agg(F.min("m").alias("m"))


def _ordered(a: str, b: str, edges: DataFrame) -> DataFrame:
    """Distinct ``(hi, lo)`` of edges between ``a`` and ``b``, without loops."""
    return edges.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).distinct()


def large_star(edges: DataFrame, smallest: DataFrame | None = None) -> DataFrame:
    """``(hi, lo)``: every edge's lower end replaced by its ``smallest`` neighbour. Edges can repeat."""
    smallest = smallest_neighbours(edges) if smallest is None else smallest
    return _join_minima(edges, "lo", smallest)


def small_star(edges: DataFrame, smallest: DataFrame | None = None) -> DataFrame:
    """``(hi, lo)``: every edge's higher end replaced by its ``smallest`` neighbour; distinct, without loops."""
    smallest = smallest_neighbours(edges) if smallest is None else smallest
    return _ordered("hi", "lo", _join_minima(edges, "hi", smallest))


def contraction_round(edges: DataFrame, smallest: DataFrame | None = None) -> DataFrame:
    """The edges that are left when every vertex is replaced by its ``smallest`` neighbour."""
    smallest = smallest_neighbours(edges) if smallest is None else smallest
    return small_star(large_star(edges, smallest), smallest)


def _number(node: str, by: tuple[str, ...], seed: int) -> Column:
    """The number of a vertex. Hashing skips nulls, so it is told where they are."""
    return F.xxhash64(F.lit(seed), *[F.col(c).isNull() for c in by], *by, node)


class _Run:
    """State of one components run, all of it kept under ``run_dir``."""

    def __init__(self, spark: SparkSession, run_dir: str):
        self.spark = spark
        self.dir = run_dir.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.dir}/{name}"

    def done(self, name: str) -> bool:
        return storage.is_complete(self.spark, self.path(name))

    def write(self, df: DataFrame, name: str) -> DataFrame:
        # Overwrite only replaces a partial write of this run's own folder.
        df.write.mode("overwrite").option("compression", "zstd").parquet(self.path(name))
        # The schema is known, so Spark need not start a job to read it from the files.
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def completed_rounds(self) -> list[int]:
        rounds = []
        for sub in storage.list_subdirs(self.spark, self.path("edges")):
            if sub.startswith("round=") and self.done(f"edges/{sub}"):
                rounds.append(int(sub.split("=", 1)[1]))
        return sorted(rounds)

    def drop(self, name: str) -> None:
        storage.remove_own_dir(self.spark, self.path(name))


def _numbered_vertices(run: _Run, pairs: DataFrame, by: tuple[str, ...]) -> tuple[DataFrame, int]:
    """Distinct vertices ``(*by, node, vid)`` of the pairs, and the seed that gives each its own number."""
    nodes = pairs.select(*by, F.col("hi").alias("node")).unionByName(pairs.select(*by, F.col("lo").alias("node"))).distinct()
    seed = 0
    while True:
        name = f"vertices/seed={seed}"
        vertices = run.read(name) if run.done(name) else run.write(nodes.withColumn("vid", _number("node", by, seed)), name)
        # Two integers never have the same hash.
        lone_integers = not by and id_kind(vertices, "node") == "long"
        if lone_integers or vertices.groupBy("vid").count().where("count > 1").isEmpty():
            return vertices, seed
        seed += 1


def _followed(run: _Run, rounds: int) -> DataFrame | None:
    """``(v, m)``: what each vertex of the first round had become after the last one."""
    found = None
    for n in range(rounds - 1, -1, -1):
        smallest = run.read(f"smallest/round={n}")
        if found is not None:
            smallest = _join_minima(smallest, "m", found)
            # The first round's vertices are the most, and are read only once.
            smallest = run.write(smallest, f"followed/round={n}") if n else smallest
        found = smallest
    return found


def connected_components(
    edges: DataFrame,
    src: str = "src",
    dst: str = "dst",
    *,
    work_dir: str | None = None,
    run_dir: str | None = None,
    max_rounds: int | None = None,
    by: tuple[str, ...] | list[str] = (),
) -> DataFrame:
    """Label every vertex with the smallest id in its connected component.

    ``edges`` is an undirected bag: direction, repeats and self-loops do not
    change labels, and a row with one null endpoint makes the other a vertex
    with no edge. The result has one row per distinct vertex: ``component``,
    ``node``, of the ids' type (string, or bigint for integral ids).

    ``run_dir`` names the folder that holds this run's rounds. Calling again
    with the same input and the same ``run_dir`` continues from the last
    completed round, or returns the stored labels if the run had finished.
    Without it, a fresh folder is made under ``work_dir`` (default: the
    session's ``spark.checkpoint.dir``).

    ``by`` names columns that split the input into separate graphs (for
    example one per feed or per month): a vertex is then ``(*by, node)``, edges
    only join vertices of the same group, and the result carries the ``by``
    columns. All groups share one loop, so many small graphs cost no more rounds
    than the deepest of them.

    Raises :class:`RoundLimitExceeded` if ``max_rounds`` is given and so many
    contraction rounds pass without convergence; completed rounds stay in ``run_dir`` for a restart.
    """
    labels, _ = components_with_rounds(
        edges, src, dst, work_dir=work_dir, run_dir=run_dir, max_rounds=max_rounds, by=by
    )
    return labels


def components_with_rounds(
    edges: DataFrame,
    src: str = "src",
    dst: str = "dst",
    *,
    work_dir: str | None = None,
    run_dir: str | None = None,
    max_rounds: int | None = None,
    by: tuple[str, ...] | list[str] = (),
) -> tuple[DataFrame, int]:
    """:func:`connected_components` plus the number of contraction rounds it ran.

    A finished run found in ``run_dir`` reports 0 rounds.
    """
    spark = edges.sparkSession
    resumable = run_dir is not None
    run = _Run(spark, run_dir or storage.new_run_dir(spark, "components", work_dir))

    if run.done("labels"):
        return run.read("labels"), 0

    by = tuple(by)
    if not run.done("input"):
        run.write(endpoint_pairs(edges, src, dst, by), "input")
    pairs = run.read("input")

    vertices, seed = _numbered_vertices(run, pairs, by)

    rounds = run.completed_rounds()
    if not rounds:
        numbered = pairs.select(_number("hi", by, seed).alias("a"), _number("lo", by, seed).alias("b"))
        current = run.write(_ordered("a", "b", numbered), "edges/round=0")
        last = 0
    else:
        last = rounds[-1]
        current = run.read(f"edges/round={last}")

    while not current.isEmpty():
        if max_rounds is not None and last >= max_rounds:
            raise RoundLimitExceeded(
                f"connected components did not converge in {max_rounds} rounds; "
                f"completed rounds are kept in {run.dir}"
            )
        smallest = smallest_neighbours(current)
        # Two steps at once, as each round also costs a few jobs.
        smallest = run.write(_join_minima(smallest, "m", smallest), f"smallest/round={last}")
        current = run.write(contraction_round(current, smallest), f"edges/round={last + 1}")
        if not resumable:
            run.drop(f"edges/round={last}")
        last += 1
        log.info("components round %d done", last)

    ends = _followed(run, last)
    if ends is None:
        result = vertices.select(*by, F.col("node").alias("component"), "node")
    else:
        rooted = run.write(_join_minima(vertices, "vid", ends), "rooted")
        names = rooted.groupBy("vid").agg(F.min("node").alias("component"))
        names = names.select(F.bitwise_not("vid").alias("key"), "component")
        result = rooted.select(*by, "node", F.bitwise_not("vid").alias("key")).join(names, "key").select(*by, "component", "node")
    labels = run.write(result, "labels")
    for name in ("input", "vertices", "edges", "smallest", "followed", "rooted"):
        run.drop(name)
    return labels, last
