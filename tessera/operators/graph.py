"""Page-graph analytics on a pair of DataFrames: vertices ``(id, ...)`` and directed edges
``(src, dst)``.

Iterative algorithms (connected components, PageRank, sampled reach) run as a short driver
loop of DataFrame rounds. The driver only counts rounds and tests convergence; every round
is a distributed join and aggregate, and its result is checkpointed to the shared
checkpoint folder so the plan stays short and a lost executor costs one round at most.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import cut_lineage, remove_own_folder, work_path

#: Most links of one source that PageRank keeps in one part, and so in one task.
PART_LINKS = 1_000_000


class Graph:
    """A property graph: ``vertices`` with an ``id`` column and ``edges`` with ``src``, ``dst``."""

    def __init__(self, vertices: DataFrame, edges: DataFrame):
        self.vertices = vertices
        self.edges = edges

    @property
    def spark(self) -> SparkSession:
        return self.vertices.sparkSession


def graph_build(
    pages: DataFrame, links: DataFrame, src: str = "id_1", dst: str = "id_2"
) -> Graph:
    """Graph from a page table and a link table.

    Ids may arrive as text (as a CSV gives them) and are cast to bigint. Links keep their
    direction, repeats and self-loops; links whose end is not a page id are dropped.
    """
    vertices = pages.select(
        F.col("id").try_cast("bigint").alias("id"),
        *[c for c in pages.columns if c != "id"],
    ).where(F.col("id").isNotNull())
    raw = links.select(
        F.col(src).try_cast("bigint").alias("src"), F.col(dst).try_cast("bigint").alias("dst")
    )
    ids = vertices.select("id")
    edges = (
        raw.join(ids.withColumnRenamed("id", "src"), on="src", how="left_semi")
        .join(ids.withColumnRenamed("id", "dst"), on="dst", how="left_semi")
        .select("src", "dst")
    )
    return Graph(vertices, edges)


def graph_size(g: Graph) -> DataFrame:
    """One row: vertex and edge counts."""
    edge_count = g.edges.agg(F.count("*")).scalar()
    return g.vertices.agg(F.count("*").alias("vertices")).select(
        "vertices", edge_count.alias("edges")
    )


def graph_out_degrees(g: Graph) -> DataFrame:
    """Out-edges per vertex with any; repeats and self-loops counted."""
    return g.edges.groupBy(F.col("src").alias("id")).agg(F.count("*").alias("out_degree"))


def graph_subgraph(g: Graph, cond: Column) -> Graph:
    """Vertices matching ``cond`` (isolated ones included) and the edges between them."""
    vertices = g.vertices.where(cond)
    ids = vertices.select("id")
    edges = g.edges.join(ids.withColumnRenamed("id", "src"), on="src", how="left_semi").join(
        ids.withColumnRenamed("id", "dst"), on="dst", how="left_semi"
    ).select("src", "dst")
    return Graph(vertices, edges)


def subgraph_degrees(sub: Graph) -> DataFrame:
    """In and out degree of every subgraph vertex inside the subgraph (0 when none)."""
    outs = sub.edges.groupBy(F.col("src").alias("id")).agg(F.count("*").alias("sub_out_degree"))
    ins = sub.edges.groupBy(F.col("dst").alias("id")).agg(F.count("*").alias("sub_in_degree"))
    return (
        sub.vertices.select("id")
        .join(outs, on="id", how="left")
        .join(ins, on="id", how="left")
        .select(
            "id",
            F.coalesce("sub_out_degree", F.lit(0)).cast("bigint").alias("sub_out_degree"),
            F.coalesce("sub_in_degree", F.lit(0)).cast("bigint").alias("sub_in_degree"),
        )
    )


def _undirected_pairs(edges: DataFrame) -> DataFrame:
    """Each undirected edge once as (hi, lo) with hi > lo; self-loops and repeats removed."""
    return (
        edges.where(F.col("src") != F.col("dst"))
        .select(
            F.greatest("src", "dst").alias("hi"), F.least("src", "dst").alias("lo")
        )
        .distinct()
    )


def _large_star(pairs: DataFrame) -> DataFrame:
    """Every vertex links its larger neighbours to the smallest of itself and its neighbours."""
    both = pairs.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
        pairs.select(F.col("lo").alias("u"), F.col("hi").alias("v"))
    )
    least_of = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    larger = both.where(F.col("v") > F.col("u"))
    # Repeated pairs are harmless here: the small star that always follows removes them.
    return (
        larger.join(least_of, on="u")
        .select(F.col("v").alias("hi"), F.col("m").alias("lo"))
        .where(F.col("hi") != F.col("lo"))
    )


def _small_star(pairs: DataFrame) -> DataFrame:
    """Every vertex links itself and its smaller neighbours to the smallest of them."""
    least_of = pairs.groupBy("hi").agg(F.min("lo").alias("m"))
    moved = pairs.join(least_of, on="hi").select(
        F.col("lo").alias("hi"), F.col("m").alias("lo")
    )
    own = least_of.select(F.col("hi"), F.col("m").alias("lo"))
    return moved.unionByName(own).where(F.col("hi") != F.col("lo")).distinct()


def component_labels(edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """(id, component) for every vertex touched by an edge: the smallest id reachable
    ignoring direction. Alternating large-star and small-star rounds (Kiveris et al.,
    2014) turn each component into a star around its smallest id in O(log^2 n) rounds."""
    pairs = cut_lineage(_undirected_pairs(edges))
    for _ in range(max_rounds):
        pairs = cut_lineage(_small_star(_large_star(pairs)))
        # A forest of stars: every leaf (hi) has one centre (lo), and no centre is a leaf.
        leaves = pairs.groupBy("hi").agg(F.count("*").alias("centres"))
        unfinished = (
            leaves.join(pairs.select(F.col("lo").alias("hi")).distinct(), on="hi", how="left_semi")
            .unionByName(leaves.where("centres > 1"))
            .limit(1).count()
        )
        if unfinished == 0:
            break
    else:
        raise RuntimeError(f"components did not converge in {max_rounds} rounds")
    leaves = pairs.select(F.col("hi").alias("id"), F.col("lo").alias("component"))
    centres = pairs.select(F.col("lo").alias("id"), F.col("lo").alias("component"))
    return leaves.unionByName(centres).distinct()


def graph_components(g: Graph) -> DataFrame:
    """Weakly connected component of every vertex, isolated ones included: the smallest
    vertex id of its component."""
    labels = component_labels(g.edges)
    return g.vertices.select("id").join(labels, on="id", how="left").select(
        "id", F.coalesce("component", "id").alias("component")
    )


def graph_component_sizes(g: Graph) -> DataFrame:
    """Number of vertices per weakly connected component."""
    return graph_components(g).groupBy("component").agg(F.count("*").alias("size"))


def graph_is_connected(g: Graph, scopes: dict[str, Column | None]) -> DataFrame:
    """Vertices, component count and connectedness per named scope.

    All scopes run in one component computation: a vertex of scope ``k`` becomes
    ``id * S + k`` (S scopes), which keeps the scopes apart and the id order within each.
    """
    names = list(scopes)
    width = len(names)
    tagged_v, tagged_e = [], []
    for k, name in enumerate(names):
        cond = scopes[name]
        sub = g if cond is None else graph_subgraph(g, cond)
        tagged_v.append(sub.vertices.select((F.col("id") * width + k).alias("id"), F.lit(name).alias("scope")))
        tagged_e.append(sub.edges.select(
            (F.col("src") * width + k).alias("src"), (F.col("dst") * width + k).alias("dst")
        ))
    vertices = tagged_v[0]
    edges = tagged_e[0]
    for v, e in zip(tagged_v[1:], tagged_e[1:]):
        vertices = vertices.unionByName(v)
        edges = edges.unionByName(e)
    comps = graph_components(Graph(vertices, edges)).join(vertices, on="id")
    counted = comps.groupBy("scope").agg(
        F.count("*").alias("vertices"), F.count_distinct("component").alias("components")
    )
    all_scopes = g.spark.createDataFrame([(n,) for n in names], "scope string")
    return all_scopes.join(counted, on="scope", how="left").select(
        "scope",
        F.coalesce("vertices", F.lit(0)).cast("bigint").alias("vertices"),
        F.coalesce("components", F.lit(0)).cast("bigint").alias("components"),
        (F.coalesce("components", F.lit(0)) == 1).alias("connected"),
    )


def _bucketed_table(df: DataFrame, keys: list[str], name: str) -> tuple[DataFrame, Callable[[], None]]:
    """Write ``df`` once as an external table bucketed on ``keys`` in the shared checkpoint
    folder; returns the table and a function that removes it with its files.

    Joins on ``keys`` against it then read each bucket in place: the table is never
    shuffled again, however many rounds join it."""
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = work_path(spark, name)
    table = f"{name}_{path.rsplit('-', 1)[1]}"
    (
        df.repartition(parts, *keys)
        .write.bucketBy(parts, *keys)
        .sortBy(*keys)
        .option("path", path)
        .saveAsTable(table)
    )

    def remove() -> None:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        remove_own_folder(spark, path)

    return spark.table(table), remove


def graph_pagerank(
    g: Graph, reset: float = 0.15, tol: float = 0.01, max_iter: int | None = None, part_links: int = PART_LINKS
) -> DataFrame:
    """PageRank to a tolerance: (id, pagerank), ranks scaled to sum to the vertex count.
    See :func:`_pagerank_state` for the rounds."""
    state, _ = _pagerank_state(g, reset, tol, max_iter, part_links)
    factor = state.agg((F.count("*") / F.sum("rank")).alias("factor")).scalar()
    return state.select("id", (F.col("rank") * factor).alias("pagerank"))


def graph_pagerank_rounds(g: Graph, reset: float = 0.15, tol: float = 0.01) -> DataFrame:
    """How PageRank converges on this graph: one row with the number of rounds in which
    some vertex still sent, the vertex count, and how many vertices received something in
    the last round. Rounds grow with the graph's depth rather than its size, so this is
    the figure to watch when the tolerance or the graph changes."""
    state, rounds = _pagerank_state(g, reset, tol, None)
    return state.agg(
        F.count("*").alias("vertices"),
        F.sum(F.col("active").cast("long")).alias("reached_last_round"),
    ).select(F.lit(rounds).cast("long").alias("rounds"), "vertices", "reached_last_round")


def weighted_links(edges: DataFrame, part_links: int = PART_LINKS) -> DataFrame:
    """Each different link with its share ``w`` of the source's links: (src, part, dst, w).

    The links of one source are dealt over as many parts as it has ``part_links``, so a hub's
    links lie in several buckets and no task holds them all."""
    out_deg = edges.groupBy("src").agg(F.count("*").alias("deg"))
    return edges.groupBy("src", "dst").agg(F.count("*").alias("mult")).join(out_deg, on="src").select(
        "src", F.pmod(F.hash("dst"), _parts("deg", part_links)).alias("part"), "dst",
        (F.col("mult") / F.col("deg")).alias("w"),
    )


def _parts(degree: str, part_links: int) -> Column:
    return F.ceil(F.col(degree) / part_links).cast("int")


def _pagerank_state(
    g: Graph, reset: float, tol: float, max_iter: int | None, part_links: int = PART_LINKS
) -> tuple[DataFrame, int]:
    """Run PageRank rounds to a tolerance; return the checkpointed state
    (id, rank, delta, active, parts) and the number of rounds run.

    Every vertex starts with rank = delta = ``reset``. Each round, vertices that received
    something last round (all in the first) and whose delta exceeds ``tol`` send
    delta / out_degree along each out-edge; a receiver's new delta is (1 - reset) times
    its total, added to its rank. Repeated edges are folded into one weighted edge first,
    and the state carries over how many parts a vertex's out-edges are dealt (0 without any),
    so the convergence test is a scan of the checkpointed state. The weighted edges are written
    once as a table bucketed by source and part, so no round moves the edge table; only the
    senders (one row per vertex and part) and the messages are shuffled.
    """
    weighted, remove_weighted = _bucketed_table(
        weighted_links(g.edges, part_links), ["src", "part"], "pagerank_edges")
    parts = g.edges.groupBy(F.col("src").alias("id")).agg(F.count("*").alias("deg")).select(
        "id", _parts("deg", part_links).alias("parts"))
    state = cut_lineage(
        g.vertices.select("id").join(parts, on="id", how="left").select(
            "id",
            F.lit(reset).alias("rank"),
            F.lit(reset).alias("delta"),
            F.lit(True).alias("active"),
            F.coalesce("parts", F.lit(0)).alias("parts"),
        )
    )
    sends = F.col("active") & (F.col("parts") > 0) & (F.col("delta") > tol)
    rounds = 0
    while state.where(sends).limit(1).count() > 0:
        if max_iter is not None and rounds >= max_iter:
            break
        # Messages and the current state meet in one grouped aggregate per vertex: one
        # exchange per round instead of one for the message sums and one for the join.
        messages = (
            state.where(sends)
            .select(F.col("id").alias("src"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "delta")
            .join(weighted, on=["src", "part"])
            .select(F.col("dst").alias("id"), (F.col("delta") * F.col("w")).alias("m"))
        )
        empty = F.lit(None)
        rows = state.select("id", "rank", "delta", "parts", empty.cast("double").alias("m")).unionByName(
            messages.select(
                "id",
                empty.cast("double").alias("rank"),
                empty.cast("double").alias("delta"),
                empty.cast("int").alias("parts"),
                "m",
            )
        )
        merged = rows.groupBy("id").agg(
            F.max("rank").alias("rank"),
            F.max("delta").alias("delta"),
            F.max("parts").alias("parts"),
            F.sum("m").alias("msg"),
        )
        got = F.col("msg").isNotNull()
        new_delta = F.lit(1.0 - reset) * F.col("msg")
        state = cut_lineage(
            merged.select(
                "id",
                F.when(got, F.col("rank") + new_delta).otherwise(F.col("rank")).alias("rank"),
                F.when(got, new_delta).otherwise(F.col("delta")).alias("delta"),
                got.alias("active"),
                "parts",
            )
        )
        rounds += 1
    remove_weighted()  # the ranks come from the checkpointed state alone
    return state, rounds


def graph_rank_vs_degree(g: Graph, ranks: DataFrame | None = None) -> DataFrame:
    """PageRank, out-degree and attributes of every vertex with out-edges."""
    ranks = graph_pagerank(g) if ranks is None else ranks
    return (
        g.vertices.select("id", "page_name", "page_type")
        .join(ranks, on="id")
        .join(graph_out_degrees(g), on="id")
        .select("id", "page_name", "page_type", "pagerank", "out_degree")
    )


def top_ranked(rank_degree: DataFrame, pool: int = 1000) -> DataFrame:
    """The ``pool`` vertices of highest rank, rounded to 6 decimals, ties to the smaller id."""
    return rank_degree.orderBy(F.round("pagerank", 6).desc(), F.asc("id")).limit(pool)


def graph_rank_extremes(rank_degree: DataFrame, pool: int = 1000, k: int = 50) -> DataFrame:
    """Among the ``pool`` top-ranked vertices, the ``k`` with most and fewest out-edges.

    Ranks are rounded to 6 decimals for ordering so that float noise cannot reorder ties.
    """
    r = F.round("pagerank", 6)
    top = top_ranked(rank_degree, pool)
    high = top.orderBy(F.desc("out_degree"), r.desc(), F.asc("id")).limit(k)
    low = top.orderBy(F.asc("out_degree"), r.desc(), F.asc("id")).limit(k)
    cols = ["id", "page_type", "pagerank", "out_degree"]
    return high.select(F.lit("high").alias("group"), *cols).unionByName(
        low.select(F.lit("low").alias("group"), *cols)
    )


def graph_influence_report(g: Graph, ranks: DataFrame, pool: int = 1000, k: int = 50) -> DataFrame:
    """How rank is spread over page types: pages, their share of all rank, and how many are
    among the ``pool`` top-ranked ones and their extremes of out-degree. ``ranks`` should be
    saved ones, as they are read several times."""
    rank_degree = graph_rank_vs_degree(g, ranks)
    extremes = graph_rank_extremes(rank_degree, pool, k)
    parts = [
        g.vertices.join(ranks, on="id", how="left").select("page_type", F.lit("all").alias("part"), "pagerank"),
        top_ranked(rank_degree, pool).select("page_type", F.lit("pool").alias("part"), "pagerank"),
        extremes.select("page_type", F.col("group").alias("part"), "pagerank"),
    ]
    total = ranks.agg(F.sum("pagerank").alias("total")).scalar()

    def pages(part: str) -> Column:
        return F.count_if(F.col("part") == part)

    return reduce(DataFrame.unionByName, parts).groupBy("page_type").agg(
        pages("all").alias("pages"),
        F.coalesce(F.sum(F.when(F.col("part") == "all", F.col("pagerank"))), F.lit(0.0)).alias("rank"),
        pages("pool").alias("pool_pages"), pages("high").alias("high_pages"), pages("low").alias("low_pages"),
    ).select(
        "page_type", "pages", (100 * F.col("rank") / total).alias("rank_share_pct"),
        "pool_pages", "high_pages", "low_pages",
    )


def graph_dominant_type(extremes: DataFrame) -> DataFrame:
    """Most common page type per extremes group, ties to the smaller text, null last."""
    counts = extremes.groupBy("group", "page_type").agg(F.count("*").alias("pages"))
    w = Window.partitionBy("group").orderBy(F.desc("pages"), F.asc_nulls_last("page_type"))
    return counts.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").select(
        "group", "page_type", "pages"
    )


def graph_degree_histogram(g: Graph, bins: int = 20) -> DataFrame:
    """Out-degree distribution in ``bins`` equal-width bins from min to max, empty bins
    included, with log10 counts. Bins are found with exact integer arithmetic."""
    deg = graph_out_degrees(g).select(F.col("out_degree").alias("d"))
    bounds = deg.agg(F.struct(F.min("d").alias("lo"), F.max("d").alias("hi"))).scalar()
    lo, hi = bounds["lo"], bounds["hi"]
    span = hi - lo
    binned = deg.select(
        F.when(span == 0, F.lit(1))
        .otherwise(F.least(F.floor((F.col("d") - lo) * bins / span) + 1, F.lit(bins)))
        .cast("int")
        .alias("bin")
    )
    counts = binned.groupBy("bin").agg(F.count("*").alias("count"))
    width = span.cast("double") / bins
    frame = g.spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return frame.join(counts, on="bin", how="left").select(
        "bin",
        (lo + (F.col("bin") - 1) * width).alias("lower"),
        (lo + F.col("bin") * width).alias("upper"),
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
        F.when(F.col("count") > 0, F.log10("count")).alias("log_count"),
    )


def graph_degree_quantiles(
    g: Graph, probs: tuple[float, ...] = (0.25, 0.5, 0.75, 0.9, 0.99), accuracy: int = 10000
) -> DataFrame:
    """Approximate out-degree quantiles (rank error about 1 / ``accuracy`` of the count)."""
    deg = graph_out_degrees(g)
    q = deg.agg(F.percentile_approx("out_degree", list(probs), accuracy).alias("q"))
    return q.select(
        F.inline(F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("prob"), F.col("q").alias("out_degree")))
    ).select(F.col("prob").cast("double"), F.col("out_degree").cast("bigint"))


def _first_by_hash(passes: DataFrame) -> DataFrame:
    """For every page ``u``, its ``quota`` contacts of smallest hash ``h``.

    The hex hash is uniform, so its first two digits split a page's contacts into 256
    ordered buckets. Bucket counts (one small row each) locate the bucket where the quota
    is reached; contacts in earlier buckets are taken whole, and only that one bucket is
    ranked. A hub page's contacts are never sorted in one task.
    """
    bucketed = passes.withColumn("b", F.conv(F.substring("h", 1, 2), 16, 10).cast("int"))
    counts = bucketed.groupBy("u", "b").agg(F.count("*").alias("c"), F.first("quota").alias("quota"))
    running = Window.partitionBy("u").orderBy("b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = counts.withColumn("cum", F.sum("c").over(running))
    cut = cum.where((F.col("cum") >= F.col("quota")) & (F.col("cum") - F.col("c") < F.col("quota"))).select(
        "u", F.col("b").alias("b_cut"), (F.col("quota") - (F.col("cum") - F.col("c"))).alias("need")
    )
    marked = bucketed.join(cut, on="u")
    whole = marked.where(F.col("b") < F.col("b_cut"))
    edge = marked.where(F.col("b") == F.col("b_cut"))
    ranked = edge.withColumn("_rn", F.row_number().over(Window.partitionBy("u").orderBy("h", "v")))
    return whole.select("u", "v").unionByName(ranked.where(F.col("_rn") <= F.col("need")).select("u", "v"))


def graph_sampled_reach(
    g: Graph, seeds: int = 3, fraction: float = 0.25, steps: int = 5
) -> DataFrame:
    """Pages reached per step when each newly reached page passes a story to the first
    ceil(fraction x contacts) of its contacts, ordered by md5('<page>,<contact>,<step>').

    Contacts are the undirected neighbours (no self-loops or repeats). Seeds are the
    ``seeds`` pages of highest out-degree, ties to the smaller id. Deterministic: the hash
    replaces a random draw, so every run and every partitioning gives the same answer.
    """
    pairs = _undirected_pairs(g.edges)
    contacts = cut_lineage(
        pairs.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
            pairs.select(F.col("lo").alias("u"), F.col("hi").alias("v"))
        )
    )
    quota = contacts.groupBy("u").agg(
        F.ceil(F.count("*") * F.lit(fraction)).alias("quota")
    )
    seed_ids = graph_out_degrees(g).orderBy(F.desc("out_degree"), F.asc("id")).limit(seeds)
    reached = cut_lineage(seed_ids.select("id", F.lit(0).alias("step")))
    frontier = reached
    for s in range(1, steps + 1):
        passes = (
            frontier.select(F.col("id").alias("u"))
            .join(contacts, on="u")
            .join(quota, on="u")
            .withColumn(
                "h", F.md5(F.concat_ws(",", F.col("u").cast("string"), F.col("v").cast("string"), F.lit(str(s))))
            )
        )
        chosen = _first_by_hash(passes)
        new = (
            chosen.select(F.col("v").alias("id"))
            .distinct()
            .join(reached, on="id", how="left_anti")
            .select("id", F.lit(s).alias("step"))
        )
        frontier = cut_lineage(new)
        reached = cut_lineage(reached.unionByName(frontier))
    per_step = reached.groupBy("step").agg(F.count("*").alias("new_pages"))
    frame = g.spark.range(0, steps + 1).select(F.col("id").cast("int").alias("step"))
    counted = frame.join(per_step, on="step", how="left").select(
        "step", F.coalesce("new_pages", F.lit(0)).cast("bigint").alias("new_pages")
    )
    running = Window.orderBy("step").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return counted.select("step", "new_pages", F.sum("new_pages").over(running).cast("bigint").alias("reached"))


def page_type_counts(vertices: DataFrame) -> DataFrame:
    """Pages per distinct page type (null is one value)."""
    return vertices.groupBy("page_type").agg(F.count("*").alias("pages"))

