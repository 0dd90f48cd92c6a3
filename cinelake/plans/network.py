"""The shared-film graph of artists: co-star pairs, connected components,
degrees of separation and PageRank centrality.

Nodes are cleaned artist names; two artists are linked when they are
credited on a common film id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelake.operators import graph
from cinelake.plans.credits import artist_films

# The most credited artist, the default start of the separation search.
SEPARATION_SOURCE = "Marlo Quenby"
MIN_SHARED_FILMS = 5
#: A list of artists has so many of them, at most.
CAST = 1000
#: Artists are numbered in so many groups.
GROUPS = 256


def _memberships(credits: DataFrame) -> DataFrame:
    return artist_films(credits).select(F.col("nomeArtista").alias("node"), F.col("id").alias("group"))


def _numbered(films: DataFrame, m: int) -> DataFrame:
    """``(name, films, artist)``: artists with at least ``m`` films, and a 32-bit number for each.

    Every group numbers its own artists, so the numbers only depend on the films. Those with most films come first, since low
    numbers take less room when they are compressed. There is room for two billion artists."""
    counted = films.groupBy(F.col("nomeArtista").alias("name")).agg(F.count(F.lit(1)).alias("films")).where(F.col("films") >= m)
    grouped = counted.withColumn("_group", F.pmod(F.xxhash64("name"), F.lit(GROUPS)))
    place = F.row_number().over(Window.partitionBy("_group").orderBy(F.desc("films"), "name"))
    return grouped.select("name", "films", ((place - 1) * GROUPS + F.col("_group")).cast("int").alias("artist"))


def _partners(credits: DataFrame, m: int) -> DataFrame:
    """``(x, y, shared_films)``: pairs of artists, as structs ``(name, films)`` in ascending order, with at least ``m`` common films.

    A pair can only reach ``m`` common films if both artists have ``m``, so artists with fewer are dropped first. Then each
    artist gets, for every film, the numbers of those in its cast who have more films. Counting starts from these lists, so no
    pair is sent on its own before it is known to have enough films, and artists with very many films have hardly any lists.
    """
    films = artist_films(credits)
    artists = _numbered(films, m)
    # Films without an id have no cast: their artists are null, which no list holds. A filter would keep Spark from reusing ``films``.
    known = F.when(F.col("id").isNotNull(), F.col("artist")).alias("artist")
    members = films.join(artists, F.col("nomeArtista") == F.col("name")).select("id", "films", known)
    before = Window.partitionBy("id").orderBy(F.desc("films"), "artist").rowsBetween(Window.unboundedPreceding, -1)
    casts = members.select("artist", F.collect_list("artist").over(before).alias("cast")).where(F.size("cast") > 0)
    parts = casts.select("artist", "cast", F.explode(F.sequence(F.lit(1), F.size("cast"), F.lit(CAST))).alias("_first"))
    lists = parts.select("artist", F.slice("cast", F.col("_first"), F.lit(CAST)).alias("more"))
    # The lists grow when they are counted, so Spark must not merge their partitions by size.
    dealt = lists.repartition(int(credits.sparkSession.conf.get("spark.sql.shuffle.partitions")), "artist")
    pairs = dealt.select("artist", F.explode("more").alias("partner")).groupBy("artist", "partner").agg(F.count(F.lit(1)).alias("shared_films"))
    one = artists.select("artist", F.struct("name", "films").alias("a"))
    other = artists.select(F.col("artist").alias("partner"), F.struct("name", "films").alias("b"))
    # Every number has an artist. With outer joins, Spark never broadcasts the pairs, whose size it cannot foresee.
    named = pairs.where(F.col("shared_films") >= m).join(one, "artist", "left").join(other, "partner", "left")
    return named.select(F.least("a", "b").alias("x"), F.greatest("a", "b").alias("y"), "shared_films")


def co_star_pairs(credits: DataFrame, m: int = MIN_SHARED_FILMS) -> DataFrame:
    """Unordered artist pairs credited together on at least ``m`` films."""
    return _partners(credits, m).select(F.col("x.name").alias("artist_a"), F.col("y.name").alias("artist_b"), "shared_films")


def collaboration_strength(credits: DataFrame) -> DataFrame:
    """Artist pairs with two or more common films, and how strong each partnership is: their common films over the
    geometric mean of both artists' films, from near 0 to 1 for two who only work together."""
    strength = F.col("shared_films") / F.sqrt(F.col("films_a").cast("double") * F.col("films_b"))
    names = F.col("x.name").alias("artist_a"), F.col("y.name").alias("artist_b")
    pairs = _partners(credits, 2).select(*names, "shared_films", F.col("x.films").alias("films_a"), F.col("y.films").alias("films_b"))
    return pairs.select("*", strength.alias("strength"))


def _indexed(credits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The membership graph on 64-bit ids, and the id of each artist name."""
    return graph.index_nodes(_memberships(credits))


def collaboration_components(credits: DataFrame) -> DataFrame:
    """Each artist's connected component (its smallest name) and its size."""
    edges, names = _indexed(credits)
    comp = graph.connected_components(edges, "n", "g")
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    labels = names.select(F.col("n").alias("component"), F.col("node").alias("component_name"))
    return (
        comp.join(sizes, "component")
        .join(names.withColumnRenamed("n", "n_"), F.col("n") == F.col("n_"))
        .join(labels, "component")
        .select(F.col("node").alias("nomeArtista"), F.col("component_name").alias("component"), "size")
    )


def separation_degrees(credits: DataFrame, source: str = SEPARATION_SOURCE) -> DataFrame:
    """Fewest shared-film links from ``source`` to every reachable artist."""
    edges, names = _indexed(credits)
    ids = [r.n for r in names.where(F.col("node") == source).select("n").collect()]
    if not ids:
        return names.limit(0).select(F.col("node").alias("nomeArtista"), F.lit(0).alias("hops"))
    hops = graph.bfs_hops(edges, ids[0], "n", "g")
    return hops.join(names, "n").select(F.col("node").alias("nomeArtista"), "hops")


def artist_pagerank(credits: DataFrame, damping: float = 0.85) -> DataFrame:
    """PageRank of every artist in the shared-film graph, with its degree."""
    edges, names = _indexed(credits)
    nodes = names.select(F.col("n").alias("node"))
    pairs = graph.neighbour_pairs(edges, "n", "g")
    r = graph.pagerank(nodes, pairs, damping=damping)
    return r.join(names.select(F.col("n").alias("node"), F.col("node").alias("nomeArtista")), "node").select(
        "nomeArtista", "degree", "rank"
    )

# ---- independent SQL (DuckDB over the raw tables) that the tests cross-check against ----

# Pairs of artists credited together on at least five films.
CO_STAR_PAIRS_SQL = """
WITH e AS (
  SELECT DISTINCT trim(id, ' ') AS id, trim(nomeArtista, ' ') AS n
  FROM credits_raw WHERE nomeArtista IS NOT NULL AND trim(nomeArtista, ' ') <> ''
)
SELECT a.n AS artist_a, b.n AS artist_b, count(*) AS shared_films
FROM e a JOIN e b ON a.id = b.id AND a.n < b.n
GROUP BY ALL HAVING count(*) >= 5
"""

# Pairs of artists with two or more common films, weighted by how many films each has.
COLLABORATION_STRENGTH_SQL = """
WITH e AS (
  SELECT DISTINCT trim(id, ' ') AS id, trim(nomeArtista, ' ') AS n
  FROM credits_raw WHERE nomeArtista IS NOT NULL AND trim(nomeArtista, ' ') <> ''
), f AS (SELECT n, count(*) AS films FROM e GROUP BY n),
p AS (
  SELECT a.n AS artist_a, b.n AS artist_b, count(*) AS shared_films
  FROM e a JOIN e b ON a.id = b.id AND a.n < b.n GROUP BY ALL HAVING count(*) >= 2
)
SELECT artist_a, artist_b, shared_films, fa.films AS films_a, fb.films AS films_b,
       shared_films / sqrt(fa.films::DOUBLE * fb.films) AS strength
FROM p JOIN f fa ON fa.n = artist_a JOIN f fb ON fb.n = artist_b
"""
