"""Declared schemas and constraints of the twelve operational source tables.

Every read passes its schema explicitly, so an empty table, a renamed column or a
widened type is caught at the scan instead of silently changing downstream results.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

_L, _S, _I, _B = T.LongType(), T.StringType(), T.IntegerType(), T.BooleanType()
_D, _TS, _SH = T.DateType(), T.TimestampNTZType(), T.ShortType()


def _dec(p: int, s: int) -> T.DecimalType:
    return T.DecimalType(p, s)


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


SCHEMAS: dict[str, T.StructType] = {
    "party": _schema(
        ("party_id", _L), ("code", _S), ("legal_name", _S), ("trade_name", _S), ("tax_id", _S),
        ("party_type", _S), ("size_class", _S), ("segment", _S), ("scheduled_delivery", _B),
        ("contract_otif", _dec(4, 2)), ("contract_start", _D), ("cancelled_on", _D),
        ("active", _B), ("home_city_id", _L),
    ),
    "city": _schema(
        ("city_id", _L), ("name", _S), ("state", _S), ("geo_region", _S),
        ("commercial_region", _S), ("postcode_prefix", _S),
    ),
    "sku": _schema(
        ("sku_id", _L), ("owner_id", _L), ("sku_code", _S), ("customer_sku_code", _S),
        ("description", _S), ("product_group", _S), ("brand", _S), ("category", _S),
        ("strategy", _S), ("material", _S), ("health_class", _S), ("photo_url", _S),
        ("height_cm", _dec(8, 2)), ("width_cm", _dec(8, 2)), ("length_cm", _dec(8, 2)),
        ("weight_kg", _dec(10, 3)), ("issue_multiple", _I), ("unit_price", _dec(12, 2)),
        ("active", _B),
    ),
    "order_head": _schema(
        ("order_id", _L), ("customer_id", _L), ("requester_id", _L), ("origin", _S),
        ("recipient", _S), ("care_of", _S), ("city", _S), ("state", _S), ("postcode", _S),
        ("dest_city_id", _L), ("mode", _S), ("dest_type", _S), ("campaign", _S),
        ("urgent", _B), ("to_base", _B), ("scheduled", _B), ("customer_invoice", _S),
        ("budget_value", _dec(14, 2)), ("requested_at", _TS), ("phase", _S),
    ),
    "order_line": _schema(
        ("line_id", _L), ("order_id", _L), ("sku_id", _L), ("description", _S),
        ("quantity", _I), ("unit_price", _dec(12, 2)), ("line_value", _dec(14, 2)),
    ),
    "order_phase": _schema(
        ("event_id", _L), ("order_id", _L), ("phase", _S), ("entered_at", _TS),
        ("exited_at", _TS), ("user_id", _L), ("recorded_at", _TS),
    ),
    "delivery": _schema(
        ("order_id", _L), ("promised_date", _D), ("internal_deadline", _D),
        ("revised_date", _D), ("scheduled_date", _D), ("delivered_at", _TS),
        ("receiver", _S), ("proof_received", _B), ("delay_reason", _S), ("updated_at", _TS),
    ),
    "manifest_order": _schema(
        ("manifest_id", _L), ("order_id", _L), ("created_at", _TS), ("shipped_at", _TS),
        ("carrier_id", _L), ("carrier_name", _S), ("vehicle_type", _S), ("plate", _S),
        ("route", _S), ("load_type", _S),
    ),
    "freight_invoice": _schema(
        ("invoice_id", _L), ("customer_id", _L), ("order_id", _L), ("mode", _S),
        ("dest_type", _S), ("gross_freight", _dec(14, 2)), ("net_freight", _dec(14, 2)),
        ("billed_weight_kg", _dec(12, 3)), ("return_flag", _B), ("invoice_date", _D),
        ("release_date", _D), ("billing_month", _D),
    ),
    "cost_entry": _schema(
        ("cost_id", _L), ("customer_id", _L), ("category", _S), ("order_id", _L),
        ("amount", _dec(14, 2)), ("billing_month", _D), ("posted_on", _D), ("description", _S),
    ),
    "stock_move": _schema(
        ("move_id", _L), ("sku_id", _L), ("warehouse_id", _SH), ("move_type", _S),
        ("quantity", _I), ("moved_at", _TS), ("order_id", _L), ("receipt_id", _L),
        ("lot_code", _S),
    ),
    "stock_snapshot": _schema(
        ("snapshot_id", _L), ("snapshot_date", _D), ("sku_id", _L), ("warehouse_id", _SH),
        ("balance", _I), ("m3_used", _dec(12, 4)), ("material_value", _dec(14, 2)),
        ("damaged_value", _dec(14, 2)), ("idle_days", _I),
    ),
}

SOURCE_TABLES: tuple[str, ...] = tuple(SCHEMAS)

# The date column that dates each table's rows, for censuses; None when it has none.
DATE_COLUMNS: dict[str, str | None] = {
    "party": "contract_start",
    "city": None,
    "sku": None,
    "order_head": "requested_at",
    "order_line": None,
    "order_phase": "entered_at",
    "delivery": "delivered_at",
    "manifest_order": "created_at",
    "freight_invoice": "invoice_date",
    "cost_entry": "billing_month",
    "stock_move": "moved_at",
    "stock_snapshot": "snapshot_date",
}


@dataclass(frozen=True)
class TableConstraints:
    """Declared integrity rules of one table."""

    not_null: tuple[str, ...] = ()
    primary_key: tuple[str, ...] = ()
    unique: tuple[tuple[str, ...], ...] = ()
    # (column, parent table, parent column)
    foreign_keys: tuple[tuple[str, str, str], ...] = ()
    # (column, allowed values)
    domains: tuple[tuple[str, tuple[str, ...]], ...] = field(default_factory=tuple)


CONSTRAINTS: dict[str, TableConstraints] = {
    "party": TableConstraints(
        not_null=("party_id", "code", "legal_name", "trade_name", "tax_id", "party_type",
                  "contract_start", "active"),
        primary_key=("party_id",),
        unique=(("code",), ("tax_id",)),
        foreign_keys=(("home_city_id", "city", "city_id"),),
        domains=(("party_type", ("CUSTOMER", "BASE", "HQ")),
                 ("size_class", ("MICRO", "SMALL", "MEDIUM", "LARGE", "MEGA"))),
    ),
    "city": TableConstraints(
        not_null=("city_id", "name", "state", "geo_region"),
        primary_key=("city_id",),
        unique=(("name", "state"),),
        domains=(("geo_region", ("N", "NE", "CO", "SE", "S")),
                 ("commercial_region", ("SP_CAPITAL", "SP_INTERIOR", "SOUTHEAST", "SOUTH",
                                        "NORTHEAST", "NORTH_CENTER"))),
    ),
    "sku": TableConstraints(
        not_null=("sku_id", "owner_id", "sku_code", "description", "active"),
        primary_key=("sku_id",),
        unique=(("owner_id", "sku_code"),),
        foreign_keys=(("owner_id", "party", "party_id"),),
    ),
    "order_head": TableConstraints(
        not_null=("order_id", "customer_id", "origin", "phase", "requested_at", "scheduled",
                  "to_base", "urgent"),
        primary_key=("order_id",),
        foreign_keys=(("customer_id", "party", "party_id"), ("dest_city_id", "city", "city_id")),
        domains=(("origin", ("API", "GRID", "WEB", "OTHER")),
                 ("mode", ("PICKUP", "ROAD_LTL", "ROAD_FTL", "AIR", "DEDICATED", "REDISPATCH",
                           "LOCAL", "BASE_TRANSFER", "RETURN")),
                 ("dest_type", ("STORE", "BASE", "DISTRIBUTOR", "REP")),
                 ("phase", ("OPN", "CHK", "CRD", "PLN", "EXC", "CNF", "DSP", "RTE", "DLV", "CLS"))),
    ),
    "order_line": TableConstraints(
        not_null=("line_id", "order_id", "quantity", "sku_id"),
        primary_key=("line_id",),
        foreign_keys=(("order_id", "order_head", "order_id"), ("sku_id", "sku", "sku_id")),
    ),
    "order_phase": TableConstraints(
        not_null=("event_id", "order_id", "phase", "entered_at", "recorded_at"),
        primary_key=("event_id",),
        foreign_keys=(("order_id", "order_head", "order_id"),),
        domains=(("phase", ("OPN", "CHK", "CRD", "PLN", "EXC", "CNF", "DSP", "RTE", "DLV", "CLS")),),
    ),
    "delivery": TableConstraints(
        not_null=("order_id", "proof_received", "updated_at"),
        primary_key=("order_id", "updated_at"),
        foreign_keys=(("order_id", "order_head", "order_id"),),
    ),
    "manifest_order": TableConstraints(
        not_null=("manifest_id", "order_id", "created_at", "load_type", "route"),
        primary_key=("manifest_id", "order_id"),
        foreign_keys=(("order_id", "order_head", "order_id"),),
        domains=(("load_type", ("CONSOLIDATED", "EXCLUSIVE")),),
    ),
    "freight_invoice": TableConstraints(
        not_null=("invoice_id", "customer_id", "gross_freight", "net_freight", "return_flag",
                  "invoice_date", "billing_month"),
        primary_key=("invoice_id",),
        foreign_keys=(("customer_id", "party", "party_id"), ("order_id", "order_head", "order_id")),
    ),
    "cost_entry": TableConstraints(
        not_null=("cost_id", "customer_id", "category", "amount", "billing_month", "posted_on"),
        primary_key=("cost_id",),
        foreign_keys=(("customer_id", "party", "party_id"), ("order_id", "order_head", "order_id")),
        domains=(("category", ("FREIGHT_COST", "PICKUP", "SUPPLIES", "LABOR", "TAX_DIFAL",
                               "RETURN_REDELIVERY")),),
    ),
    "stock_move": TableConstraints(
        not_null=("move_id", "sku_id", "warehouse_id", "move_type", "quantity", "moved_at"),
        primary_key=("move_id",),
        foreign_keys=(("sku_id", "sku", "sku_id"), ("order_id", "order_head", "order_id")),
        domains=(("move_type", ("IN", "OUT", "ADJUST", "TRANSFER", "COUNT")),),
    ),
    "stock_snapshot": TableConstraints(
        not_null=("snapshot_id", "snapshot_date", "sku_id", "warehouse_id", "balance", "m3_used",
                  "material_value", "damaged_value"),
        primary_key=("snapshot_id",),
        unique=(("snapshot_date", "sku_id", "warehouse_id"),),
        foreign_keys=(("sku_id", "sku", "sku_id"),),
    ),
}
