"""Continuity audits of fleet movements on Spark.

Finds places where a driver (or tractor, or trailer) ended one leg in one city
and began the next in another, names the order that needs the missing empty
trip, prices it from a lane table, and builds the weekly summary and detail
reports together with the checks, profiles and feeds around them.
"""

__version__ = "0.1.0"
