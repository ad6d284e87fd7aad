"""The city network: places linked by movements, and distances over lanes.

* ``city_network_components``: places connected by completed legs.
* ``lane_shortest_miles``: a distance for gap city pairs that have no lane,
  as the shortest chain of known lanes, in place of an external mileage tool.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from legaudit.functions.expressions import city_label, is_completed, match_key
from legaudit.operators.enrich import join_city
from legaudit.operators.graph import connected_components, shortest_paths
from legaudit.plans.weekly import DEFAULT_AS_OF, actionable, annotate_week
from legaudit.sources.tables import load_tables


def place_keys(cities: DataFrame) -> DataFrame:
    """``city_id`` with the match form of its label, for cities with both parts."""
    return (cities.where(F.col("city_name").isNotNull() & F.col("state").isNotNull())
            .select("city_id", match_key(city_label("city_name", "state")).alias("label")))


def city_network_components(spark: SparkSession, location: str) -> DataFrame:
    """Each place on a completed leg with its network (smallest place) and size."""
    tables = load_tables(spark, location)
    keys = place_keys(tables.cities)
    legs = tables.legs.where(is_completed()).select("start_city_id", "end_city_id")
    legs = join_city(legs, keys, "start_city_id", "a")
    legs = join_city(legs, keys, "end_city_id", "b")
    links = (legs.where(F.col("a").isNotNull() & F.col("b").isNotNull())
             .select(F.col("a").alias("u"), F.col("b").alias("v")).distinct())
    places = (links.select(F.col("u").alias("node"))
              .unionByName(links.select(F.col("v").alias("node"))).distinct())
    found = connected_components(places, links)
    sizes = found.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return (found.join(sizes, "component")
            .select(F.col("node").alias("place"), "component", "size"))


def lane_shortest_miles(spark: SparkSession, location: str,
                        as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Least lane miles and hop count for each actionable gap pair of the week."""
    tables = load_tables(spark, location)
    gaps = annotate_week(tables, as_of).where(actionable())
    pairs = gaps.select(match_key("missing_start").alias("origin"),
                        match_key("missing_end").alias("destination")).distinct()
    edges = tables.lanes.select(match_key("origin").alias("src"),
                                match_key("destination").alias("dst"),
                                F.col("miles").cast("long").alias("weight"))
    nodes = (edges.select(F.col("src").alias("node"))
             .unionByName(edges.select(F.col("dst").alias("node"))).distinct())
    sources = (pairs.join(nodes, pairs["origin"] == nodes["node"], "left_semi")
               .select(F.col("origin").alias("source")))
    paths = shortest_paths(edges, sources)
    out = pairs.join(paths, (pairs["origin"] == paths["source"])
                     & (pairs["destination"] == paths["node"]), "left")
    return out.select("origin", "destination", F.col("dist").alias("miles"),
                      F.col("hops").cast("int").alias("hops"))


CITY_NETWORK_COMPONENTS_SQL = """
WITH RECURSIVE k AS (
  SELECT city_id, lower(rtrim(city_name || ', ' || state)) AS label FROM cities
  WHERE city_name IS NOT NULL AND state IS NOT NULL
),
links AS (
  SELECT DISTINCT a.label AS u, b.label AS v
  FROM legs l JOIN k a ON a.city_id = l.start_city_id JOIN k b ON b.city_id = l.end_city_id
  WHERE lower(rtrim(l.status)) = 'cmp'
),
sym AS (SELECT u, v FROM links UNION SELECT v, u FROM links),
reach(node, other) AS (
  SELECT u, u FROM sym
  UNION
  SELECT r.node, s.v FROM reach r JOIN sym s ON s.u = r.other
),
comp AS (SELECT node, min(other) AS component FROM reach GROUP BY node)
SELECT c.node AS place, c.component, s.size
FROM comp c JOIN (SELECT component, count(*) AS size FROM comp GROUP BY component) s
  ON s.component = c.component
"""
