"""Learned estimates: lane distances from coordinates, and gap risk per leg.

Both fit on Spark: the lane model is one global aggregate (the median ratio
of road miles to great-circle miles over known lanes), and the risk model is
a Spark ML logistic regression over per-leg features that are themselves
joins and aggregations of past weeks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from legaudit.functions.expressions import match_key, week_start_of
from legaudit.operators.enrich import city_labels, join_city, join_tractor_branch
from legaudit.operators.sketches import attach_scalar
from legaudit.plans.weekly import DEFAULT_AS_OF, annotate, annotate_week, summary_rows
from legaudit.session import ensure_checkpoint_dir
from legaudit.sources.tables import FleetTables, load_tables

#: Mean Earth radius in miles, for great-circle distances.
EARTH_RADIUS_MILES = 3958.8

#: Prior weight (in legs) that pulls a sparse driver's or place's gap rate to the fleet's.
PRIOR_LEGS = 20.0


def great_circle_miles(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Haversine distance in miles between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat, dlon = p2 - p1, F.radians(lon2) - F.radians(lon1)
    h = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    return F.lit(2 * EARTH_RADIUS_MILES) * F.asin(F.sqrt(h))


def label_coordinates(cities: DataFrame) -> DataFrame:
    """``key`` (match form of ``name, state``) with the coordinates of its smallest city code."""
    key = F.concat(match_key("city_name"), F.lit(", "), match_key("state"))
    first = F.min(F.struct("city_id", "latitude", "longitude"))
    return (cities.where(F.col("city_name").isNotNull() & F.col("state").isNotNull())
            .groupBy(key.alias("key")).agg(first.alias("_c"))
            .where(F.col("_c.latitude").isNotNull() & F.col("_c.longitude").isNotNull())
            .select("key", F.col("_c.latitude").alias("lat"), F.col("_c.longitude").alias("lon")))


def with_distance(pairs: DataFrame, coords: DataFrame, origin: str, destination: str) -> DataFrame:
    """Add ``crow_miles`` between two labels; pairs without coordinates are dropped."""
    a = coords.select(F.col("key").alias("_ka"), F.col("lat").alias("_la"), F.col("lon").alias("_oa"))
    b = coords.select(F.col("key").alias("_kb"), F.col("lat").alias("_lb"), F.col("lon").alias("_ob"))
    out = (pairs.join(a, match_key(pairs[origin]) == a["_ka"])
           .join(b, match_key(pairs[destination]) == b["_kb"]))
    return (out.withColumn("crow_miles",
                           great_circle_miles(F.col("_la"), F.col("_oa"), F.col("_lb"), F.col("_ob")))
            .drop("_ka", "_la", "_oa", "_kb", "_lb", "_ob"))


def fit_lane_model(lanes: DataFrame, coords: DataFrame) -> DataFrame:
    """One row: ``ratio``, the median of lane miles over great-circle miles."""
    known = with_distance(lanes, coords, "origin", "destination").where(F.col("crow_miles") > 0)
    return known.agg(F.percentile_approx(F.col("miles") / F.col("crow_miles"), 0.5, 10_000)
                     .alias("ratio"))


def estimate_lane_miles(pairs: DataFrame, model: DataFrame, coords: DataFrame,
                        origin: str = "origin", destination: str = "destination") -> DataFrame:
    """Add ``est_miles`` (positive) to pairs of labels that have coordinates."""
    located = with_distance(pairs, coords, origin, destination)
    est = F.greatest(F.col("ratio") * F.col("crow_miles"), F.lit(1.0))
    return attach_scalar(located, model).withColumn("est_miles", est).drop("ratio", "crow_miles")


def lane_miles_estimates(spark: SparkSession, location: str,
                         as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Estimated distances for the week's gap pairs that have no lane."""
    tables = load_tables(spark, location)
    coords = label_coordinates(tables.cities)
    model = fit_lane_model(tables.lanes, coords)
    summary = summary_rows(annotate_week(tables, as_of), tables)
    unpriced = (summary.where(F.col("miles").isNull())
                .select(F.col("missing_start").alias("origin"),
                        F.col("missing_end").alias("destination")).distinct())
    return estimate_lane_miles(unpriced, model, coords).select("origin", "destination",
                                                                "est_miles")


# Gap risk -------------------------------------------------------------------

FEATURES = ["driver_rate", "place_rate", "end_hour", "start_dow", "log_miles", "no_end_city"]


def _rates(labelled: DataFrame, key: Column, name: str) -> DataFrame:
    """Smoothed gap rate per key: (gaps + prior * fleet rate) / (legs + prior)."""
    fleet = labelled.agg(F.avg(F.col("label")).alias("_fleet"))
    per = labelled.groupBy(key.alias("_key")).agg(F.sum("label").alias("_g"),
                                                 F.count(F.lit(1)).alias("_n"))
    per = attach_scalar(per, fleet)
    rate = (F.col("_g") + F.lit(PRIOR_LEGS) * F.col("_fleet")) / (F.col("_n") + F.lit(PRIOR_LEGS))
    return per.select("_key", rate.alias(name))


def _features(legs: DataFrame, drivers: DataFrame, places: DataFrame,
              fleet: DataFrame) -> DataFrame:
    out = (legs.join(drivers, F.coalesce(legs["driver_id"], F.lit("")) == drivers["_key"], "left")
           .drop("_key"))
    out = out.join(places, F.coalesce(match_key("end_city"), F.lit("")) == places["_key"],
                   "left").drop("_key")
    out = attach_scalar(out, fleet)
    return (out.withColumn("driver_rate", F.coalesce("driver_rate", "_fleet"))
            .withColumn("place_rate", F.coalesce("place_rate", "_fleet"))
            .withColumn("end_hour", F.coalesce(F.hour("end_ts"), F.lit(12)).cast("double"))
            .withColumn("start_dow", F.dayofweek("start_ts").cast("double"))
            .withColumn("log_miles", F.log1p(F.coalesce(F.col("leg_miles"), F.lit(0))
                                             .cast("double")))
            .withColumn("no_end_city", F.col("end_city").isNull().cast("double"))
            .drop("_fleet"))


def gap_risk_model(tables: FleetTables, train_until: dt.date):
    """Fit the risk model on weeks starting before ``train_until``.

    Returns the fitted pipeline and the per-driver and per-place rate tables.
    """
    weeks = annotate(tables, None)
    labelled = (weeks.where((F.col("week_start") < F.lit(train_until))
                            & F.col("next_leg_id").isNotNull())
                .withColumn("label", F.col("is_gap").cast("double")))
    # The rates and every pass of the fit read these rows; the audit runs once.
    ensure_checkpoint_dir(labelled.sparkSession)
    labelled = labelled.select("driver_id", "end_city", "end_ts", "start_ts", "leg_miles", "label").checkpoint()
    drivers = _rates(labelled, F.coalesce(F.col("driver_id"), F.lit("")), "driver_rate")
    places = _rates(labelled, F.coalesce(match_key("end_city"), F.lit("")), "place_rate")
    fleet = labelled.agg(F.avg("label").alias("_fleet"))
    train = _features(labelled, drivers, places, fleet)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])
    return pipeline.fit(train), drivers, places, fleet


def _probability(col: str = "probability") -> Column:
    return vector_to_array(F.col(col))[1]


def gap_risk_scores(spark: SparkSession, location: str) -> DataFrame:
    """Risk that each recent or planned leg is followed by a missing empty trip.

    Trained on every week before the last two; scored are all legs of the
    last two weeks, whatever their status, with their labels and branch.
    """
    tables = load_tables(spark, location)
    last = tables.legs.agg(F.max(week_start_of("start_ts")).alias("_w"))
    cutoff = F.date_sub(F.col("_w"), 7)
    bound = last.select(cutoff.alias("_cut")).first()["_cut"]
    model, drivers, places, fleet = gap_risk_model(tables, bound)
    recent = tables.legs.where(F.to_date("start_ts") >= F.lit(bound))
    recent = join_tractor_branch(recent, tables.tractors)
    labels = city_labels(tables.cities)
    recent = join_city(recent, labels, "end_city_id", "end_city")
    scored = model.transform(_features(recent, drivers, places, fleet))
    return scored.select("leg_id", "driver_id", "branch", "status", "start_ts", "end_city",
                         _probability().alias("risk"))


def evaluate_gap_risk(spark: SparkSession, location: str) -> float:
    """Area under the ROC curve on the last complete week, trained on earlier weeks."""
    tables = load_tables(spark, location)
    weeks = annotate(tables, None)
    last = tables.legs.agg(F.max(week_start_of("start_ts")).alias("_w"))
    # The week before the last one is complete and unseen in training.
    last_full = last.select(F.date_sub("_w", 7).alias("_w")).first()["_w"]
    model, drivers, places, fleet = gap_risk_model(tables, last_full)
    held = (weeks.where((F.col("week_start") == F.lit(last_full))
                        & F.col("next_leg_id").isNotNull())
            .withColumn("label", F.col("is_gap").cast("double")))
    scored = model.transform(_features(held, drivers, places, fleet))
    return BinaryClassificationEvaluator(labelCol="label").evaluate(scored)
