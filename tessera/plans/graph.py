"""Page-graph jobs over the ``page_nodes`` and ``page_links`` tables, with DuckDB SQL stating
the results that SQL can state. PageRank and the sampled reach are checked against plain
Python versions in the tests instead."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import graph as ops
from tessera.operators import graph_shape
from tessera.session import configure, read_table, work_path
from tessera.sources.files import scan_csv_strings


def page_graph(spark: SparkSession, tables_dir: str) -> ops.Graph:
    configure(spark)
    pages = read_table(spark, tables_dir, "page_nodes").select("id", "page_name", "page_type")
    links = read_table(spark, tables_dir, "page_links")
    return ops.graph_build(pages, links)


def page_graph_from_csv(spark: SparkSession, pages_path: str, links_path: str) -> ops.Graph:
    """The page graph from CSV files with a header, every column read as text, ids cast."""
    configure(spark)
    pages = scan_csv_strings(spark, pages_path, multi_line=True)
    links = scan_csv_strings(spark, links_path)
    return ops.graph_build(pages, links)


def graph_edges_from_csv(spark: SparkSession, pages_path: str, links_path: str) -> DataFrame:
    return page_graph_from_csv(spark, pages_path, links_path).edges


def graph_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return page_graph(spark, tables_dir).edges


def graph_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.graph_size(page_graph(spark, tables_dir))


def graph_out_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.graph_out_degrees(page_graph(spark, tables_dir))


def graph_subgraph(spark: SparkSession, tables_dir: str, page_type: str = "government") -> DataFrame:
    g = page_graph(spark, tables_dir)
    return ops.subgraph_degrees(ops.graph_subgraph(g, F.col("page_type") == page_type))


def graph_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.graph_components(page_graph(spark, tables_dir))


def graph_component_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.graph_component_sizes(page_graph(spark, tables_dir))


def graph_is_connected(spark: SparkSession, tables_dir: str) -> DataFrame:
    g = page_graph(spark, tables_dir)
    scopes = {
        "all": None,
        "government": F.col("page_type") == "government",
        "tvshow": F.col("page_type") == "tvshow",
    }
    return ops.graph_is_connected(g, scopes)


def graph_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.graph_pagerank(page_graph(spark, tables_dir))


def graph_pagerank_rounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.graph_pagerank_rounds(page_graph(spark, tables_dir))


def save_ranks(spark: SparkSession, tables_dir: str, path: str) -> DataFrame:
    """Rank every page once, save (id, pagerank) as a Parquet table and return that table.
    The ranking jobs below take it as ``ranks``, in this run or a later one."""
    graph_pagerank(spark, tables_dir).write.parquet(path)
    return spark.read.parquet(path)


def graph_rank_vs_degree(spark: SparkSession, tables_dir: str, ranks: DataFrame | None = None) -> DataFrame:
    return ops.graph_rank_vs_degree(page_graph(spark, tables_dir), ranks)


def graph_rank_extremes(spark: SparkSession, tables_dir: str, ranks: DataFrame | None = None) -> DataFrame:
    return ops.graph_rank_extremes(graph_rank_vs_degree(spark, tables_dir, ranks))


def graph_dominant_type(spark: SparkSession, tables_dir: str, ranks: DataFrame | None = None) -> DataFrame:
    return ops.graph_dominant_type(graph_rank_extremes(spark, tables_dir, ranks))


def graph_influence_report(spark: SparkSession, tables_dir: str, ranks: DataFrame | None = None) -> DataFrame:
    """Spread of influence over page types, from saved ranks; without any, pages are ranked
    once and the ranks saved below the checkpoint folder."""
    if ranks is None:
        ranks = save_ranks(spark, tables_dir, work_path(spark, "page-ranks"))
    return ops.graph_influence_report(page_graph(spark, tables_dir), ranks)


def graph_degree_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.graph_degree_histogram(page_graph(spark, tables_dir))


def graph_degree_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.graph_degree_quantiles(page_graph(spark, tables_dir))


def graph_sampled_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.graph_sampled_reach(page_graph(spark, tables_dir))


def graph_page_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return ops.page_type_counts(read_table(spark, tables_dir, "page_nodes"))


def graph_clustering(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How tightly knit the surroundings of each page are."""
    return graph_shape.graph_clustering(page_graph(spark, tables_dir))


def graph_separation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Steps between two pages, for half and for nine tenths of all joined pairs."""
    return graph_shape.graph_separation(page_graph(spark, tables_dir))


def graph_scale_free(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Power-law fit of the pages' out-degrees, and whether the page graph is scale-free."""
    return graph_shape.graph_scale_free(page_graph(spark, tables_dir))


EDGES_SQL = """
SELECT id_1 AS src, id_2 AS dst FROM page_links
WHERE id_1 IN (SELECT id FROM page_nodes WHERE id IS NOT NULL)
  AND id_2 IN (SELECT id FROM page_nodes WHERE id IS NOT NULL)
"""

GRAPH_SIZE_SQL = f"""
SELECT (SELECT count(*) FROM page_nodes) AS vertices, (SELECT count(*) FROM ({EDGES_SQL})) AS edges
"""

OUT_DEGREES_SQL = f"""
SELECT src AS id, count(*) AS out_degree FROM ({EDGES_SQL}) GROUP BY src
"""

SUBGRAPH_SQL = f"""
WITH v AS (SELECT id FROM page_nodes WHERE page_type = 'government'),
e AS (SELECT * FROM ({EDGES_SQL}) WHERE src IN (SELECT id FROM v) AND dst IN (SELECT id FROM v))
SELECT v.id,
       (SELECT count(*) FROM e WHERE e.src = v.id) AS sub_out_degree,
       (SELECT count(*) FROM e WHERE e.dst = v.id) AS sub_in_degree
FROM v
"""

COMPONENTS_SQL = f"""
WITH RECURSIVE e AS ({EDGES_SQL}),
und AS (SELECT src AS a, dst AS b FROM e UNION SELECT dst, src FROM e),
reach(v, r) AS (
  SELECT id, id FROM page_nodes
  UNION
  SELECT reach.v, und.b FROM reach JOIN und ON reach.r = und.a
)
SELECT v AS id, min(r) AS component FROM reach GROUP BY v
"""

COMPONENT_SIZES_SQL = f"""
SELECT component, count(*) AS size FROM ({COMPONENTS_SQL}) GROUP BY component
"""

PAGE_TYPE_COUNTS_SQL = """
SELECT page_type, count(*) AS pages FROM page_nodes GROUP BY page_type
"""

DEGREE_HISTOGRAM_SQL = f"""
WITH d AS (SELECT out_degree AS d FROM ({OUT_DEGREES_SQL})),
b AS (SELECT min(d) AS lo, max(d) AS hi FROM d),
binned AS (
  SELECT CASE WHEN hi = lo THEN 1 ELSE least(CAST(floor((d - lo) * 20 / (hi - lo)) AS INTEGER) + 1, 20) END AS bin
  FROM d, b
),
c AS (SELECT bin, count(*) AS n FROM binned GROUP BY bin),
frame AS (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 21))
SELECT frame.bin, lo + (frame.bin - 1) * ((hi - lo) / 20.0) AS lower, lo + frame.bin * ((hi - lo) / 20.0) AS upper,
       coalesce(n, 0) AS count, CASE WHEN n > 0 THEN log10(n) END AS log_count
FROM frame CROSS JOIN b LEFT JOIN c ON frame.bin = c.bin
"""

CLUSTERING_SQL = f"""
WITH c AS (SELECT src AS a, dst AS b FROM ({EDGES_SQL}) WHERE src <> dst UNION SELECT dst, src FROM ({EDGES_SQL}) WHERE src <> dst),
n AS (SELECT a AS id, count(*) AS contacts FROM c GROUP BY a),
t AS (
  SELECT x.a AS id, count(*) AS triangles
  FROM c x JOIN c y ON x.a = y.a AND x.b < y.b JOIN c z ON z.a = x.b AND z.b = y.b GROUP BY x.a
)
SELECT p.id, coalesce(contacts, 0) AS contacts, coalesce(triangles, 0) AS triangles,
       CASE WHEN contacts > 1 THEN 2.0 * coalesce(triangles, 0) / (contacts * (contacts - 1)) END AS clustering
FROM page_nodes p LEFT JOIN n ON p.id = n.id LEFT JOIN t ON p.id = t.id
"""

SCALE_FREE_SQL = f"""
WITH d AS (SELECT out_degree AS m, count(*) AS c FROM ({OUT_DEGREES_SQL}) GROUP BY 1),
t AS (
  SELECT m, sum(c) OVER w AS n, sum(c * ln(m)) OVER w AS logs, row_number() OVER w AS values_ FROM d WINDOW w AS (ORDER BY m DESC)
),
f AS (SELECT m, n, 1 + n / (logs - n * ln(m - 0.5)) AS g FROM t WHERE n >= 50 AND values_ > 1),
fit AS (
  SELECT f.m, f.n, f.g, max(abs(t.n / f.n - pow((t.m - 0.5) / (f.m - 0.5), 1 - f.g))) AS distance
  FROM f JOIN t ON t.m >= f.m GROUP BY ALL ORDER BY distance, f.m LIMIT 1
)
SELECT m AS min_degree, CAST(coalesce(n, 0) AS BIGINT) AS tail_pages, g AS exponent, distance,
       coalesce(g > 2 AND g < 3, false) AS scale_free
FROM (SELECT 1) LEFT JOIN fit ON true
"""
