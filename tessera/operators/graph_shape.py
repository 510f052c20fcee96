"""Measures of a graph's shape: how tightly pages are knit, and how their degrees fall off."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.graph import Graph, graph_components, graph_out_degrees
from tessera.session import cut_lineage

SMALLEST_TAIL = 50
#: Vertices from which distances are taken. Shares of pairs are then right to about 0.005.
SOURCES = 4096


def graph_clustering(g: Graph) -> DataFrame:
    """Contacts, triangles and clustering coefficient of every vertex.

    Two different vertices are contacts when an edge joins them in either direction. The
    coefficient is the share of pairs of contacts that are contacts themselves, null below
    two contacts.

    Each pair of contacts is directed from the one with fewer contacts to the other. Then no
    vertex has more than sqrt(2 * pairs) out-edges, a hub has the fewest for its size, and a
    triangle is found exactly once: from two out-edges of its first vertex and the edge
    between their ends.
    """
    pairs = g.edges.where("src != dst").select(
        F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")
    ).distinct()
    contacts = pairs.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(F.count("*").alias("contacts"))
    sized = pairs.join(contacts.select(F.col("id").alias("a"), F.col("contacts").alias("of_a")), on="a").join(
        contacts.select(F.col("id").alias("b"), F.col("contacts").alias("of_b")), on="b")
    ends = F.array_sort(F.array(F.struct(F.col("of_a").alias("n"), F.col("a").alias("id")),
                                F.struct(F.col("of_b").alias("n"), F.col("b").alias("id"))))
    directed = sized.select(ends.alias("ends")).select(F.col("ends")[0].alias("low"), F.col("ends")[1].alias("high"))
    out = directed.select(F.col("low.id").alias("first"), F.col("high").alias("end"))
    wedges = out.withColumnRenamed("end", "second").join(out.withColumnRenamed("end", "third"), on="first").where(
        "second < third").select("first", F.col("second.id").alias("second"), F.col("third.id").alias("third"))
    closing = directed.select(F.col("low.id").alias("second"), F.col("high.id").alias("third"))
    triangles = wedges.join(closing, on=["second", "third"]).select(
        F.explode(F.array("first", "second", "third")).alias("id")
    ).groupBy("id").agg(F.count("*").alias("triangles"))
    n, found = F.coalesce("contacts", F.lit(0)), F.coalesce("triangles", F.lit(0))
    return g.vertices.select("id").join(contacts, on="id", how="left").join(triangles, on="id", how="left").select(
        "id", n.alias("contacts"), found.alias("triangles"), F.when(n > 1, 2 * found / (n * (n - 1))).alias("clustering")
    )


def graph_scale_free(g: Graph, smallest_tail: int = SMALLEST_TAIL) -> DataFrame:
    """The power law that best fits the tail of the out-degrees, as one row.

    Every degree m that occurs is tried as the start of the tail, if at least
    ``smallest_tail`` vertices with two different degrees or more reach it. Its exponent is the
    usual estimate for whole numbers, and its distance the largest gap between the tail's
    shares and the law. The smallest distance wins, then the smallest m. A graph is called
    scale-free when the exponent lies between 2 and 3; without a candidate it is not.

    All sums are running totals over the distinct degrees. Those are few: their sum is at
    most the number of edges, so there are no more than sqrt(2 * edges) of them.
    """
    degrees = graph_out_degrees(g).groupBy(F.col("out_degree").alias("m")).agg(F.count("*").alias("vertices"))
    tail = Window.orderBy(F.desc("m"))
    totals = degrees.select(
        "m", F.sum("vertices").over(tail).alias("n"), F.row_number().over(tail).alias("values"),
        F.sum(F.col("vertices") * F.ln("m")).over(tail).alias("logs"),
    )
    curve = totals.agg(F.collect_list(F.struct("m", "n"))).scalar()
    start = F.col("m") - 0.5
    candidates = totals.where((F.col("n") >= smallest_tail) & (F.col("values") > 1)).repartition("m").select(
        "m", "n", (1 + F.col("n") / (F.col("logs") - F.col("n") * F.ln(start))).alias("exponent"), curve.alias("curve")
    )
    gaps = F.transform(
        F.filter("curve", lambda point: point["m"] >= F.col("m")),
        lambda point: F.abs(point["n"] / F.col("n") - F.pow((point["m"] - 0.5) / start, 1 - F.col("exponent"))),
    )
    best = candidates.select(F.struct(F.array_max(gaps).alias("distance"), "m", "n", "exponent").alias("fit")).agg(
        F.min("fit").alias("fit"))
    return best.select(
        F.col("fit.m").alias("min_degree"), F.coalesce("fit.n", F.lit(0)).alias("tail_pages"), "fit.exponent",
        "fit.distance", F.coalesce((F.col("fit.exponent") > 2) & (F.col("fit.exponent") < 3), F.lit(False)).alias("scale_free"),
    )


def _merge_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of (id, bits, known), sorted by id, as one row per id: all its bits, those that were
    not known before, and their number. Holds one batch and the last id before it."""
    held = None

    def merged(ids: np.ndarray, seen: np.ndarray, came: np.ndarray) -> pa.RecordBatch:
        fresh, width = came & ~seen, pa.binary(8 * seen.shape[1])
        packed = [pa.FixedSizeBinaryArray.from_buffers(width, len(ids), [None, pa.py_buffer(np.ascontiguousarray(b))])
                  for b in (seen | came, fresh)]
        counts = np.bitwise_count(fresh).sum(axis=1, dtype=np.int64)
        return pa.record_batch([pa.array(ids), *(b.cast(pa.binary()) for b in packed), pa.array(counts)],
                               ["id", "seen", "fresh", "n"])

    for batch in batches:
        if not batch.num_rows:
            continue
        ids, known = batch["id"].to_numpy(), batch["known"].to_numpy(zero_copy_only=False)
        bits = np.frombuffer(b"".join(batch["bits"].to_pylist()), np.uint64).reshape(len(ids), -1)
        starts = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
        ids = ids[starts]
        seen, came = (np.bitwise_or.reduceat(np.where(mask[:, None], bits, np.uint64(0)), starts) for mask in (known, ~known))
        if held and held[0][0] == ids[0]:
            seen[0] |= held[1][0]
            came[0] |= held[2][0]
        elif held:
            yield merged(*held)
        if len(ids) > 1:
            yield merged(ids[:-1], seen[:-1], came[:-1])
        held = ids[-1:].copy(), seen[-1:].copy(), came[-1:].copy()
    if held:
        yield merged(*held)


def _sources(g: Graph, sources: int) -> DataFrame:
    """The ``sources`` vertices with the smallest hash of their id, all of them in a smaller graph."""
    return g.vertices.select(F.col("id").cast("long"), F.xxhash64("id").alias("rank")).orderBy("rank", "id").limit(sources)


def joined_pairs(g: Graph, sources: int = SOURCES) -> int:
    """Number of (source, other vertex) pairs that some path joins, whatever its length."""
    labels = graph_components(g).select("id", "component")
    others = labels.groupBy("component").agg((F.count("*") - 1).alias("others"))
    from_each = labels.join(_sources(g, sources), on="id").groupBy("component").agg(F.count("*").alias("n"))
    return from_each.join(others, on="component").agg(F.coalesce(F.sum(F.col("n") * F.col("others")), F.lit(0))).first()[0]


def distance_counts(g: Graph, sources: int = SOURCES, wanted: float = math.inf) -> list[int]:
    """Number of (source, vertex) pairs at distance 1, 2, ... over edges in either direction, up to
    the distance at which ``wanted`` pairs are found.

    Each source has one bit in a string of bits, of which every vertex keeps one. A round
    passes on only the bits that reached a vertex in the round before, all in one row for each
    edge, and a vertex that nothing new reached is silent."""
    links = g.edges.where("src != dst").select(F.col("src").cast("long"), F.col("dst").cast("long"))
    contacts = cut_lineage(links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct())
    number = F.row_number().over(Window.orderBy("rank", "id")) - 1
    bit = F.expr("lpad(hex(shiftleft(1, int(number % 8))), 2, '0')")
    digits = F.rpad(F.concat(F.expr("repeat('00', int(number div 8))"), bit), 16 * -(-sources // 64), "0")
    state = cut_lineage(_sources(g, sources).withColumn("number", number).select(
        "id", F.unhex(digits).alias("seen"), F.unhex(digits).alias("fresh"), F.lit(1).cast("long").alias("n")))
    counts: list[int] = []
    while sum(counts) < wanted:
        arriving = state.where("n > 0").select(F.col("id").alias("src"), "fresh").join(contacts, on="src").select(
            F.col("dst").alias("id"), F.col("fresh").alias("bits"), F.lit(False).alias("known"))
        rows = state.select("id", F.col("seen").alias("bits"), F.lit(True).alias("known")).unionByName(arriving)
        state = cut_lineage(rows.repartition("id").sortWithinPartitions("id").mapInArrow(
            _merge_bits, "id long, seen binary, fresh binary, n long"))
        reached = state.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
        if not reached:
            break
        counts.append(reached)
    return counts


def graph_separation(g: Graph, probs: tuple[float, ...] = (0.5, 0.9), sources: int = SOURCES) -> DataFrame:
    """Steps within which the given shares of all joined pairs of vertices lie.

    Between whole numbers of steps the share runs in a straight line. Null when no two vertices
    are joined. Exact up to ``sources`` vertices, beyond that estimated from so many of them.

    The joined pairs are counted by components. So the search ends with the largest share, and a
    long chain of vertices behind it, which would take a round for each, changes nothing."""
    total = joined_pairs(g, sources)
    counts = distance_counts(g, sources, max(probs) * total)
    rows = []
    for prob in probs:
        wanted, below, distance = prob * total, 0, None
        for steps, count in enumerate(counts):
            if below + count >= wanted:
                distance = steps + (wanted - below) / count
                break
            below += count
        rows.append((prob, distance))
    return g.spark.createDataFrame(rows, "prob double, distance double")
