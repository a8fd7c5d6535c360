"""Conformed dimensions of the star schema.

Keys are the source ids unless a dimension is derived (vehicle types, delay reasons),
in which case keys are dense numbers in code-point order of the value. Fixed catalogues
(phases, weight bands, freight targets) are generated from their definitions.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from freightlake.constants import (
    DESTINATION_FACTORS,
    OPERATION_TYPES,
    PHASES,
    REGION_TARGET_BASES,
    SERVICE_MODES,
    WEIGHT_BANDS,
)
from freightlake.functions.columns import date_key
from freightlake.settings import DEFAULT


def dim_date(spark: SparkSession, start: date = DEFAULT.window_start,
             end: date = DEFAULT.window_end) -> DataFrame:
    """One row per day of [start, end] plus the unknown member (key -1, year -1)."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("interval 1 day"))).alias("date"))
    known = days.select(
        date_key("date").alias("date_key"),
        "date",
        F.year("date").alias("year"),
        F.month("date").alias("month"),
        F.date_format("date", "yyyy-MM").alias("year_month"),
        F.quarter("date").alias("quarter"),
        (F.weekday("date") + 1).alias("iso_weekday"),
        (F.weekday("date") >= 5).alias("weekend"),
    )
    unknown = spark.range(1).select(
        F.lit(-1).alias("date_key"), F.lit(None).cast("date").alias("date"),
        F.lit(-1).alias("year"), F.lit(None).cast("int").alias("month"),
        F.lit("invalid").alias("year_month"), F.lit(None).cast("int").alias("quarter"),
        F.lit(None).cast("int").alias("iso_weekday"), F.lit(None).cast("boolean").alias("weekend"))
    return known.unionByName(unknown)


def dim_customer(party: DataFrame) -> DataFrame:
    """Parties of type customer with their contract terms, as stored."""
    return party.filter(F.col("party_type") == "CUSTOMER").select(
        F.col("party_id").alias("customer_id"), "code", "legal_name", "trade_name",
        "size_class", "segment", "scheduled_delivery", "contract_otif", "contract_start",
        "cancelled_on", "active")


def unit_m3(prefix: str = "") -> F.Column:
    """Unit volume in m³ from centimetre measures, exact in decimal.

    Three ``decimal(8,2)`` factors times 10⁻⁶ need at most 13 integer digits and 12
    decimals, so ``decimal(25,12)`` holds every value exactly and leaves room for a
    further multiplication by a quantity without losing scale.
    """
    return (F.col(f"{prefix}height_cm") * F.col(f"{prefix}width_cm") * F.col(f"{prefix}length_cm")
            * F.lit(0.000001).cast("decimal(7,6)")).cast("decimal(25,12)")


def dim_item(sku: DataFrame, party: DataFrame) -> DataFrame:
    """Catalogue items that have an owner, with owner code, unit volume and price flag.

    ``party`` has a fixed size, so it is broadcast.
    """
    owners = party.select(F.col("party_id").alias("owner_id"), F.col("code").alias("owner_code"))
    return sku.join(F.broadcast(owners), "owner_id", "inner").select(
        "sku_id", "owner_id", "owner_code", "sku_code", "description", "product_group", "brand",
        "category", "weight_kg", unit_m3().cast("decimal(38,12)").alias("unit_m3"), "issue_multiple", "unit_price",
        F.col("unit_price").isNull().alias("missing_price"))


def dim_geography(city: DataFrame) -> DataFrame:
    return city.select("city_id", "name", "state", "geo_region", "commercial_region")


def dim_carrier(manifest_order: DataFrame) -> DataFrame:
    """Carriers seen on manifests, each with its least non-null name."""
    return (manifest_order.filter(F.col("carrier_id").isNotNull())
            .groupBy("carrier_id").agg(F.min("carrier_name").alias("carrier_name")))


def _numbered(values: DataFrame, column: str, key: str,
              prior: DataFrame | None = None) -> DataFrame:
    """Dense keys from 1 in code-point order of ``column``.

    The distinct values of a descriptive attribute are few, so the single ordered
    window runs over a small set. With a ``prior`` dimension its keys are kept and new
    values are numbered after its greatest key.
    """
    distinct = values.select(column).filter(F.col(column).isNotNull()).distinct()
    order = Window.orderBy(column)
    if prior is None:
        return distinct.select(F.row_number().over(order).cast("int").alias(key), column)
    new = distinct.join(prior.select(column), column, "left_anti")
    offset = prior.agg(F.coalesce(F.max(key), F.lit(0)).alias("_offset"))
    numbered = (new.withColumn("_n", F.row_number().over(order))
                .unionByName(offset.withColumn(column, F.lit(None).cast("string"))
                             .withColumn("_n", F.lit(None).cast("int")), allowMissingColumns=True)
                .withColumn("_offset", F.max("_offset").over(Window.partitionBy()))
                .filter(F.col("_n").isNotNull())
                .select((F.col("_offset") + F.col("_n")).cast("int").alias(key), column))
    return prior.select(key, column).unionByName(numbered)


def dim_vehicle(manifest_order: DataFrame, prior: DataFrame | None = None) -> DataFrame:
    """Distinct vehicle types of manifests, numbered alphabetically (case and spaces count)."""
    return _numbered(manifest_order, "vehicle_type", "vehicle_key", prior)


def dim_supplier(appointment: DataFrame, prior: DataFrame | None = None) -> DataFrame:
    """Distinct supplier names of appointments, numbered alphabetically (case and spaces count)."""
    return _numbered(appointment, "supplier", "supplier_key", prior)


def dim_delay_reason(delivery: DataFrame, prior: DataFrame | None = None) -> DataFrame:
    """Distinct delay reasons over every delivery version, numbered alphabetically."""
    return _numbered(delivery, "delay_reason", "reason_key", prior)


def dim_service_mode(spark: SparkSession, order_head: DataFrame,
                     prior: DataFrame | None = None) -> DataFrame:
    """Service modes seen on orders, numbered alphabetically, with their description
    (null for a code outside the catalogue)."""
    described = spark.createDataFrame(SERVICE_MODES, "mode string, description string")
    return (_numbered(order_head, "mode", "mode_key", prior)
            .join(F.broadcast(described), "mode", "left")
            .select("mode_key", "mode", "description"))


def dim_phase(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        PHASES, "phase string, rank int, name string, optional boolean")


def dim_weight_band(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        WEIGHT_BANDS, "band_key int, label string, min_kg decimal(10,2), max_kg decimal(10,2)")


def dim_freight_target(spark: SparkSession) -> DataFrame:
    """Target price per kg = region base × destination factor, rounded half up to 3 places."""
    rows = []
    for r, (region, base) in enumerate(REGION_TARGET_BASES, start=1):
        for d, (dest, factor) in enumerate(DESTINATION_FACTORS, start=1):
            rows.append(((r - 1) * len(DESTINATION_FACTORS) + d, region, dest, base, factor))
    df = spark.createDataFrame(
        rows, "target_key int, commercial_region string, dest_type string, "
              "base decimal(8,3), factor decimal(8,3)")
    return df.select("target_key", "commercial_region", "dest_type",
                     F.round(F.col("base") * F.col("factor"), 3).cast("decimal(8,3)")
                     .alias("target_per_kg"))


def dim_operation_type(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(OPERATION_TYPES, "op_type int, description string")


def weight_band_key(weight: F.Column) -> F.Column:
    """Band of a billed weight (min ≤ w < max); null for a null or negative weight.

    The bands are a fixed catalogue, so the range lookup is a CASE expression rather
    than a join.
    """
    expr = None
    for key, _, low, high in WEIGHT_BANDS:
        cond = weight >= F.lit(low) if high is None else (weight >= F.lit(low)) & (weight < F.lit(high))
        expr = F.when(cond, F.lit(key)) if expr is None else expr.when(cond, F.lit(key))
    return expr.cast("int")
