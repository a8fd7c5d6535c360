"""The cleaned layer and the star schema as lazily composed DataFrames.

:class:`Cleaned` yields each cleaned table either by applying the rules to raw tables
in the same plan, or by reading a written cleaned layer. :class:`Star` builds every
dimension and fact from a :class:`Cleaned`. Attributes are cached DataFrame *plans*,
not data: nothing runs until an action.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from freightlake.operators import dimensions as D
from freightlake.operators import facts as FX
from freightlake.operators.conform import (
    flag_missing_price,
    flag_token_freight,
    quarantine_cost_period,
)
from freightlake.operators.deliveries import current_deliveries, quarantine_delivery_date
from freightlake.operators.phases import flag_broken_timeline
from freightlake.operators.stock import flag_unreconciled_ledger
from freightlake.settings import DEFAULT, Settings
from freightlake.sources.tables import Sources


class Cleaned:
    """Cleaned tables with the rule columns the facts need."""

    def __init__(self, tables: Mapping[str, DataFrame], settings: Settings = DEFAULT,
                 already_clean: bool = False):
        self.t = tables
        self.settings = settings
        self.already_clean = already_clean

    @classmethod
    def from_sources(cls, spark: SparkSession, source_dir: str,
                     settings: Settings = DEFAULT) -> "Cleaned":
        return cls(Sources(spark, source_dir).all(), settings)

    def __getitem__(self, name: str) -> DataFrame:
        return self.t[name]

    @cached_property
    def order_head(self) -> DataFrame:
        if self.already_clean:
            return self.t["order_head"]
        return flag_broken_timeline(self.t["order_head"], self.t["order_phase"])

    @cached_property
    def delivery(self) -> DataFrame:
        if self.already_clean:
            return self.t["delivery"]
        s = self.settings
        return quarantine_delivery_date(self.t["delivery"], s.window_start, s.window_end)

    @cached_property
    def current_delivery(self) -> DataFrame:
        return current_deliveries(self.delivery)

    @cached_property
    def cost_entry(self) -> DataFrame:
        if self.already_clean:
            return self.t["cost_entry"]
        s = self.settings
        return quarantine_cost_period(self.t["cost_entry"], s.window_start, s.window_end)

    @cached_property
    def stock_move(self) -> DataFrame:
        if self.already_clean:
            return self.t["stock_move"]
        return flag_unreconciled_ledger(self.t["stock_move"], self.t["stock_snapshot"])

    @cached_property
    def sku(self) -> DataFrame:
        if self.already_clean:
            return self.t["sku"]
        return flag_missing_price(self.t["sku"])

    @cached_property
    def freight_invoice(self) -> DataFrame:
        if self.already_clean:
            return self.t["freight_invoice"]
        return flag_token_freight(self.t["freight_invoice"], self.settings.token_threshold)


class Star:
    """Dimensions and facts of the star schema over a :class:`Cleaned` layer."""

    def __init__(self, spark: SparkSession, cleaned: Cleaned):
        self.spark = spark
        self.c = cleaned
        self.settings = cleaned.settings

    @classmethod
    def from_sources(cls, spark: SparkSession, source_dir: str,
                     settings: Settings = DEFAULT) -> "Star":
        return cls(spark, Cleaned.from_sources(spark, source_dir, settings))

    # dimensions
    @cached_property
    def dim_date(self) -> DataFrame:
        return D.dim_date(self.spark, self.settings.window_start, self.settings.window_end)

    @cached_property
    def dim_customer(self) -> DataFrame:
        return D.dim_customer(self.c["party"])

    @cached_property
    def dim_item(self) -> DataFrame:
        return D.dim_item(self.c.sku, self.c["party"])

    @cached_property
    def dim_geography(self) -> DataFrame:
        return D.dim_geography(self.c["city"])

    @cached_property
    def dim_carrier(self) -> DataFrame:
        return D.dim_carrier(self.c["manifest_order"])

    @cached_property
    def dim_vehicle(self) -> DataFrame:
        return D.dim_vehicle(self.c["manifest_order"])

    @cached_property
    def dim_delay_reason(self) -> DataFrame:
        return D.dim_delay_reason(self.c.delivery)

    @cached_property
    def dim_service_mode(self) -> DataFrame:
        return D.dim_service_mode(self.spark, self.c["order_head"])

    @cached_property
    def dim_phase(self) -> DataFrame:
        return D.dim_phase(self.spark)

    @cached_property
    def dim_weight_band(self) -> DataFrame:
        return D.dim_weight_band(self.spark)

    @cached_property
    def dim_freight_target(self) -> DataFrame:
        return D.dim_freight_target(self.spark)

    @cached_property
    def dim_operation_type(self) -> DataFrame:
        return D.dim_operation_type(self.spark)

    def dimensions(self) -> dict[str, DataFrame]:
        return {n: getattr(self, n) for n in DIMENSIONS}

    # shared order-grain steps
    @cached_property
    def shipping(self) -> DataFrame:
        """Per order: carrier and vehicle key from its manifests (used by three facts)."""
        return FX.shipping_keys(self.c["manifest_order"], self.dim_vehicle)

    # facts
    @cached_property
    def fact_tracking(self) -> DataFrame:
        return FX.fact_tracking(self.c["order_line"], self.c.order_head, self.c.sku,
                                self.c.current_delivery, self.shipping)

    @cached_property
    def fact_stock_snapshot(self) -> DataFrame:
        return FX.fact_stock_snapshot(self.c["stock_snapshot"], self.c.sku,
                                      self.settings.cost_per_m3)

    @cached_property
    def fact_outbound(self) -> DataFrame:
        return FX.fact_outbound(self.c.stock_move, self.c.order_head, self.c["order_phase"])

    @cached_property
    def fact_freight(self) -> DataFrame:
        return FX.fact_freight(self.c.freight_invoice, self.c.order_head, self.c["order_line"],
                               self.c["city"], self.dim_freight_target, self.shipping,
                               self.settings.token_threshold)

    @cached_property
    def fact_margin(self) -> DataFrame:
        return FX.fact_margin(self.c.freight_invoice, self.c.cost_entry, self.c.order_head,
                              self.shipping, self.settings.revenue_tax_rate, self.settings.token_threshold)

    def facts(self) -> dict[str, DataFrame]:
        return {n: getattr(self, n) for n in FACTS}


DIMENSIONS = ("dim_date", "dim_customer", "dim_item", "dim_geography", "dim_carrier",
              "dim_vehicle", "dim_delay_reason", "dim_service_mode", "dim_phase", "dim_weight_band",
              "dim_freight_target", "dim_operation_type")
FACTS = ("fact_tracking", "fact_stock_snapshot", "fact_outbound", "fact_freight", "fact_margin")
