"""Destination cities from hand-typed addresses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def plain_name(text: Column | str) -> Column:
    """A typed name without case, accents and extra white space; null when nothing is left.

    The collation ignores case and accents when names are compared, joined or grouped.
    """
    spaced = F.trim(F.regexp_replace(text, r"(?U)\s+", " "))
    return F.collate(F.when(spaced != "", spaced), "UNICODE_CI_AI")


def resolve_destinations(order_head: DataFrame, city: DataFrame) -> DataFrame:
    """Every order with its typed address, the city it goes to and where that was found.

    A stored city that exists is kept (``GIVEN``). Otherwise the typed city and state, or the
    city alone when no state was typed, must name exactly one city (``TYPED``); all else is
    ``UNRESOLVED``. ``conflict`` marks a stored city other than the one that the address names.
    ``city`` is a catalogue of fixed size and is broadcast.
    """
    named = city.select("city_id", plain_name("name").alias("name"), plain_name("state").alias("named_state"))
    only = F.when(F.count("*") == 1, F.min("city_id")).alias("typed_city_id")
    by_state = named.groupBy("name", "named_state").agg(only).filter("named_state is not null")
    by_name = named.groupBy("name").agg(only).withColumnRenamed("name", "lone_name").withColumnRenamed("typed_city_id", "lone_city_id")
    known = city.select(F.col("city_id").alias("known_city_id"))
    typed = F.when(F.col("typed_state").isNull(), F.col("lone_city_id")).otherwise(F.col("typed_city_id"))
    given = F.col("known_city_id").isNotNull()
    return (
        order_head.select("order_id", "dest_city_id", "city", "state", plain_name("city").alias("typed_name"), plain_name("state").alias("typed_state"))
        .join(F.broadcast(known), F.col("dest_city_id") == F.col("known_city_id"), "left")
        .join(F.broadcast(by_state), (F.col("typed_name") == F.col("name")) & (F.col("typed_state") == F.col("named_state")), "left")
        .join(F.broadcast(by_name), F.col("typed_name") == F.col("lone_name"), "left")
        .select("order_id", "dest_city_id", F.coalesce("known_city_id", typed).alias("resolved_city_id"),
                F.when(given, "GIVEN").when(typed.isNotNull(), "TYPED").otherwise("UNRESOLVED").alias("source"),
                F.coalesce(given & (typed != F.col("dest_city_id")), F.lit(False)).alias("conflict"), "city", "state"))
