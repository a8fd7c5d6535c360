"""Read-only jobs over a folder of source tables, one function per report.

Each function takes the Spark session and the folder holding the source tables and
returns a lazy DataFrame; the caller decides on the action (show, write, collect).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlake.operators import checks as V
from freightlake.operators import conform as C
from freightlake.operators import facts as FX
from freightlake.operators import kpis as K
from freightlake.operators import phases as P
from freightlake.operators import quality as Q
from freightlake.operators import rating as R
from freightlake.operators import stock as S
from freightlake.operators.deliveries import quarantine_delivery_date as _quarantine_delivery
from freightlake.plans.star import Star
from freightlake.settings import DEFAULT
from freightlake.sources.tables import Sources, table_path


def _src(spark: SparkSession, source_dir: str) -> Sources:
    return Sources(spark, source_dir)


# ------------------------------------------------------------------ audits

def table_census(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and first/last date of every source table, largest first."""
    return Q.table_census(_src(spark, source_dir).all())


def profile_columns(spark: SparkSession, source_dir: str, table: str = "order_head") -> DataFrame:
    """Type, null %, approximate distinct count, min and max of each column of ``table``."""
    return Q.profile_columns(_src(spark, source_dir)[table])


def missing_value_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalogue items without a unit price."""
    return Q.missing_value_rate(_src(spark, source_dir).sku, "unit_price")


def domain_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Values outside their domain: tax ids and postcodes of the wrong shape, contractual on-time
    targets outside [0, 1], non-positive item measures.
    """
    s = _src(spark, source_dir)
    return Q.domain_violations(s.party, s.sku, s.order_head)


def duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Excess rows over distinct keys for party code, party tax id and item code within its
    owner.
    """
    s = _src(spark, source_dir)
    return Q.duplicate_keys(s.party, s.sku)


def orphan_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Child rows whose non-null reference finds no parent row, per relationship."""
    s = _src(spark, source_dir)
    return Q.orphan_rows(s.party, s.city, s.sku, s.order_head, s.order_line, s.order_phase)


def forbidden_links(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pickup orders that appear on a vehicle manifest, and items owned by a party that is not
    a customer.
    """
    s = _src(spark, source_dir)
    return Q.forbidden_links(s.party, s.sku, s.order_head, s.manifest_order)


def implausible_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each current delivery date outside the plausible window and its share of dated records."""
    return Q.implausible_dates(_src(spark, source_dir).delivery)


def sequence_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per phase: events entered before the order's previous phase in catalogue order, and
    orders affected.
    """
    return P.sequence_violations(_src(spark, source_dir).order_phase)


def violation_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Out-of-order orders split by whether their current delivery date is implausible or
    plausible.
    """
    s = _src(spark, source_dir)
    return Q.violation_attribution(s.order_phase, s.delivery)


def conditional_completeness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current delivery records missing a promise, late without a reason, on time with a
    reason, or future sentinels without a reason.
    """
    return Q.conditional_completeness(_src(spark, source_dir).delivery)


def flow_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered orders lacking a delivery record, and vehicle deliveries on no manifest."""
    s = _src(spark, source_dir)
    return Q.flow_gaps(s.order_head, s.delivery, s.manifest_order)


def snapshot_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct snapshot dates, first and last, and calendar months covered."""
    return Q.snapshot_coverage(_src(spark, source_dir).stock_snapshot)


def negative_balances(spark: SparkSession, source_dir: str) -> DataFrame:
    """Items whose ledger movements sum below zero, with their share."""
    return Q.negative_balances(_src(spark, source_dir).stock_move)


def ledger_vs_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Among items in both, those whose ledger sum differs from the latest snapshot balance."""
    s = _src(spark, source_dir)
    return Q.ledger_vs_snapshot(s.stock_move, s.stock_snapshot)


def token_amount_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of token-amount freight invoices and the mean ticket with and without them."""
    return Q.token_amount_impact(_src(spark, source_dir).freight_invoice)


def cost_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Entries and exact total amount per operating cost category."""
    return Q.cost_by_category(_src(spark, source_dir).cost_entry)


def constraint_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Violations of every declared not-null, key, unique, foreign-key and domain rule of the
    source tables.
    """
    return Q.constraint_audit(_src(spark, source_dir).all())


def latest_snapshot_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Balance per item over all warehouses on the latest snapshot date of the table."""
    return S.latest_snapshot_balance(_src(spark, source_dir).stock_snapshot)


# ------------------------------------------------------------------ rules

def quarantine_delivery_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivery rows with implausible delivery times nulled, the original kept and flagged."""
    return _quarantine_delivery(_src(spark, source_dir).delivery)


def quarantine_cost_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cost entries whose billing month is implausible, with month and posting date nulled and
    both originals kept.
    """
    return C.quarantine_cost_period(_src(spark, source_dir).cost_entry)


def flag_broken_timeline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order: whether its phase history has an entry earlier than the phase before it."""
    s = _src(spark, source_dir)
    return P.flag_broken_timeline(s.order_head, s.order_phase).select("order_id", "broken_timeline")


def flag_unreconciled_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every stock movement, flagged when its item's ledger disagrees with the latest snapshot."""
    s = _src(spark, source_dir)
    return S.flag_unreconciled_ledger(s.stock_move, s.stock_snapshot)


def flag_missing_price(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalogue rows flagged when the unit price is missing."""
    return C.flag_missing_price(_src(spark, source_dir).sku)


def flag_token_freight(spark: SparkSession, source_dir: str) -> DataFrame:
    """Freight invoices flagged when billed at a token amount."""
    return C.flag_token_freight(_src(spark, source_dir).freight_invoice)


def drop_dead_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """The catalogue without the columns that hold no value at all."""
    return C.drop_dead_columns(_src(spark, source_dir).sku)


def phase_intervals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each phase event with its exit derived from the next phase's entry."""
    return P.phase_intervals(_src(spark, source_dir).order_phase)


# ------------------------------------------------------------------ dimensions and facts

def _star(spark: SparkSession, source_dir: str) -> Star:
    return Star.from_sources(spark, source_dir)


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar of the plausible window plus the unknown member."""
    return _star(spark, source_dir).dim_date


def dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer dimension: parties of type customer with contract terms."""
    return _star(spark, source_dir).dim_customer


def dim_item(spark: SparkSession, source_dir: str) -> DataFrame:
    """Item dimension: catalogue items with owner code, unit volume and price flag."""
    return _star(spark, source_dir).dim_item


def dim_geography(spark: SparkSession, source_dir: str) -> DataFrame:
    """Geography dimension: cities with state, geographic and commercial region."""
    return _star(spark, source_dir).dim_geography


def dim_carrier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Carrier dimension from the carriers seen on manifests."""
    return _star(spark, source_dir).dim_carrier


def dim_vehicle(spark: SparkSession, source_dir: str) -> DataFrame:
    """Vehicle types of manifests, numbered alphabetically."""
    return _star(spark, source_dir).dim_vehicle


def dim_delay_reason(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delay reasons of delivery records, numbered alphabetically."""
    return _star(spark, source_dir).dim_delay_reason


def dim_service_mode(spark: SparkSession, source_dir: str) -> DataFrame:
    """Service modes seen on orders, numbered alphabetically, with descriptions."""
    return _star(spark, source_dir).dim_service_mode


def dim_phase(spark: SparkSession, source_dir: str) -> DataFrame:
    """The order-phase catalogue with rank and optional flag."""
    return _star(spark, source_dir).dim_phase


def dim_weight_band(spark: SparkSession, source_dir: str) -> DataFrame:
    """The billed-weight bands that classify freight invoices."""
    return _star(spark, source_dir).dim_weight_band


def dim_freight_target(spark: SparkSession, source_dir: str) -> DataFrame:
    """Target freight price per kg by commercial region and destination type."""
    return _star(spark, source_dir).dim_freight_target


def order_shipping_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order on a manifest: carrier, vehicle type and number of manifests."""
    return FX.order_shipping_rollup(_src(spark, source_dir).manifest_order)


def fact_tracking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order-line fact with delivery outcome, measures and quality flags."""
    return _star(spark, source_dir).fact_tracking


def fact_stock_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stock snapshot fact with owner, values and storage cost."""
    return _star(spark, source_dir).fact_stock_snapshot


def fact_outbound(spark: SparkSession, source_dir: str) -> DataFrame:
    """Outbound movement fact with handling and pickup days of the order."""
    return _star(spark, source_dir).fact_outbound


def fact_freight(spark: SparkSession, source_dir: str) -> DataFrame:
    """Freight invoice fact with weight band, price target and carrier."""
    return _star(spark, source_dir).fact_freight


def fact_margin(spark: SparkSession, source_dir: str) -> DataFrame:
    """Contribution margin per billed transport operation and per return cost."""
    return _star(spark, source_dir).fact_margin


def order_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order: lines, value at catalogue price, weight and volume."""
    s = _src(spark, source_dir)
    return FX.order_totals(s.order_line, s.sku)


# ------------------------------------------------------------------ source checks

def orders_per_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean orders per active month for each request year."""
    return V.orders_per_month(_src(spark, source_dir).order_head)


def order_line_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total order lines and mean lines per order among orders with lines."""
    return V.order_line_volume(_src(spark, source_dir).order_line)


def otif_by_request_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """On-time share per request year over orders with a promise and a plausible date."""
    s = _src(spark, source_dir)
    return V.otif_by_request_year(s.order_head, s.delivery)


def worst_customer_otif(spark: SparkSession, source_dir: str, year: int = 2020,
                        min_orders: int = 100) -> DataFrame:
    """Lowest per-customer on-time rate in one request year among customers with enough orders."""
    s = _src(spark, source_dir)
    return V.worst_customer_otif(s.order_head, s.delivery, year, min_orders)


def top_customer_share(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """Share of all orders placed by the customers with the most orders."""
    return V.top_customer_share(_src(spark, source_dir).order_head, k)


def phase_incidence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of orders that passed through the opening phase and each optional phase."""
    s = _src(spark, source_dir)
    return V.phase_incidence(s.order_head, s.order_phase)


def completed_with_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of delivered-phase orders whose current delivery record has a time."""
    s = _src(spark, source_dir)
    return V.completed_with_date(s.order_head, s.delivery)


def defect_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rates of sentinel delivery dates and of unpriced catalogue items."""
    s = _src(spark, source_dir)
    return V.defect_rates(s.sku, s.delivery)


def orders_without_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of orders that have no order line."""
    s = _src(spark, source_dir)
    return V.orders_without_lines(s.order_head, s.order_line)


def source_transport_margin(spark: SparkSession, source_dir: str) -> DataFrame:
    """Overall transport margin ratio straight from invoices and cost entries."""
    s = _src(spark, source_dir)
    return V.source_transport_margin(s.freight_invoice, s.cost_entry)


def band_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """The source metrics judged against the accepted ranges."""
    metrics = V.source_metrics(_src(spark, source_dir).all())
    return V.band_check(metrics, V.bands_frame(spark, V.SOURCE_BANDS))


# ------------------------------------------------------------------ star-schema checks

def conservation_checks(spark: SparkSession, source_dir: str, tolerance: float = 0.5) -> DataFrame:
    """Facts against the cleaned layer: rows, orders and revenue conserved."""
    st = _star(spark, source_dir)
    c = st.c
    return V.conservation_checks(st.fact_tracking, st.fact_stock_snapshot, st.fact_freight,
                                 st.fact_margin, c["order_line"], c["order_head"],
                                 c["stock_snapshot"], c["freight_invoice"], tolerance)


def key_resolution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of fact rows whose dimension key resolves, per required key."""
    st = _star(spark, source_dir)
    return V.key_resolution(key_resolution_checks(st))


def key_resolution_checks(st: Star) -> dict:
    return {
        "tracking_customer": (st.fact_tracking, "customer_id", st.dim_customer, "customer_id"),
        "tracking_item": (st.fact_tracking, "sku_id", st.dim_item, "sku_id"),
        "tracking_request_date": (st.fact_tracking, "request_key", st.dim_date, "date_key"),
        "stock_item": (st.fact_stock_snapshot, "sku_id", st.dim_item, "sku_id"),
        "freight_weight_band": (st.fact_freight, "weight_band_key", st.dim_weight_band, "band_key"),
        "freight_target": (st.fact_freight, "target_key", st.dim_freight_target, "target_key"),
        "margin_billing_month": (st.fact_margin, "billing_month_key", st.dim_date, "date_key"),
    }


def gold_otif_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """On-time rate by promise year judged against the yearly bands."""
    st = _star(spark, source_dir)
    bands = spark.createDataFrame(V.GOLD_OTIF_BANDS, "year int, low double, high double")
    return V.gold_otif_check(K.otif_by_promise_year(st.fact_tracking, st.dim_date), bands)


def gold_margin_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transport margin ratio of the margin fact judged against its band."""
    return V.gold_margin_check(_star(spark, source_dir).fact_margin)


def partition_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Years of the tracking fact, margin years in range, and the invalid-month partition size."""
    st = _star(spark, source_dir)
    return V.partition_checks(st.fact_tracking, st.fact_margin, st.c.cost_entry)


# ------------------------------------------------------------------ business indicators

def otif_by_promise_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """On-time rate by year of the customer promise, over distinct orders."""
    st = _star(spark, source_dir)
    return K.otif_by_promise_year(st.fact_tracking, st.dim_date)


def monthly_order_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct orders per request month before the as-of month, with the peak month."""
    st = _star(spark, source_dir)
    return K.monthly_order_volume(st.fact_tracking, st.dim_date, st.settings.as_of)


def otif_by_customer_size(spark: SparkSession, source_dir: str) -> DataFrame:
    """On-time percentage by customer size class for two promise years."""
    st = _star(spark, source_dir)
    return K.otif_by_customer_size(st.fact_tracking, st.dim_date, st.dim_customer)


def freight_revenue_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gross freight revenue in millions per commercial region, token invoices excluded."""
    st = _star(spark, source_dir)
    return K.freight_revenue_by_region(st.fact_freight, st.dim_geography)


def stock_volume_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Occupied cubic metres per snapshot month before the as-of month."""
    st = _star(spark, source_dir)
    return K.stock_volume_by_month(st.fact_stock_snapshot, st.dim_date, st.settings.as_of)


def otif_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct orders and on-time percentage per commercial region."""
    st = _star(spark, source_dir)
    return K.otif_by_region(st.fact_tracking, st.dim_geography)


def transport_margin_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Freight revenue and transport margin ratio per billing year from the raw layer."""
    s = _src(spark, source_dir)
    return K.transport_margin_by_year(s.freight_invoice, s.cost_entry)


def customer_otif_vs_contract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each customer's on-time rate per promise year against its contracted rate."""
    st = _star(spark, source_dir)
    return K.customer_otif_vs_contract(st.fact_tracking, st.dim_customer, st.dim_date)


def fulfilment_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, delivered and late orders, quantity, value and mean lateness per customer and
    year.
    """
    return K.fulfilment_kpis(_star(spark, source_dir).fact_tracking)


def stock_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stock value, units, volume, cost and running cost, idleness, pricing and damage per
    customer and date.
    """
    return K.stock_kpis(_star(spark, source_dir).fact_stock_snapshot)


def freight_vs_target(spark: SparkSession, source_dir: str) -> DataFrame:
    """Realised freight price per kg against target by region, destination type and band."""
    st = _star(spark, source_dir)
    return K.freight_vs_target(st.fact_freight, st.dim_freight_target)


def margin_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, taxes, cost, margin, margin % and ticket per customer and billing year."""
    return K.margin_breakdown(_star(spark, source_dir).fact_margin)


def period_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue per customer with month and year changes, share and rank."""
    return K.period_comparison(_star(spark, source_dir).fact_margin)


def phase_duration_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hours per phase: count, mean, approximate median and 90th percentile."""
    st = _star(spark, source_dir)
    hours = K.phase_hours(P.phase_intervals(st.c["order_phase"]), st.c.order_head,
                          st.settings.window_start, st.settings.window_end)
    return K.phase_duration_quantiles(hours)


# ------------------------------------------------------------------ business rules

def rate_freight(spark: SparkSession, source_dir: str) -> DataFrame:
    """Freight of each delivered order from chargeable weight, tariff, minimum and state tax."""
    s = _src(spark, source_dir)
    return R.rate_freight(s.order_head, FX.order_totals(s.order_line, s.sku), s.city)


def operation_costs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Carrier freight costs of rated orders and return costs of returned orders."""
    s = _src(spark, source_dir)
    totals = FX.order_totals(s.order_line, s.sku)
    rated = R.rate_freight(s.order_head, totals, s.city)
    return R.operation_costs(rated, s.order_head, s.delivery, s.freight_invoice, totals)


def consolidate_manifests(spark: SparkSession, source_dir: str, capacity: int = 22) -> DataFrame:
    """Delivered vehicle orders packed into fixed-capacity manifests per month."""
    return R.consolidate_manifests(_src(spark, source_dir).order_head, capacity)


def promised_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer promise and internal deadline from the agreed service levels and cut-off hours."""
    s, agreed = _src(spark, source_dir), spark.read.parquet(table_path(source_dir, "setting"))
    return R.promised_date(s.order_head, s.city, agreed.filter("kind = 'HANDLING_SLA'"), agreed.filter("kind = 'TRANSIT_SLA'"))


def current_stock_position(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stock position on the as-of date with reserved and in-quota quantities."""
    return R.current_stock_position(_src(spark, source_dir).stock_snapshot, DEFAULT.as_of)


def derive_stock_movements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ledger implied by receipts and by orders of items that are stocked (have snapshots)."""
    s = _src(spark, source_dir)
    stocked = s.stock_snapshot.select("sku_id").distinct()
    return R.derive_stock_movements(s.order_line, s.order_head, s.order_phase, stocked, *[
        spark.read.parquet(table_path(source_dir, name)) for name in ("receipt_line", "appointment")])


def trace_ledger_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Periods in which the stock ledger of an item and its snapshots part, and by how much."""
    s = _src(spark, source_dir)
    return S.trace_ledger_drift(s.stock_move, s.stock_snapshot)


def findings_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """The data-quality findings with their measure on the data and the action taken."""
    s = _src(spark, source_dir)
    return Q.findings_catalog(s.all())


# ------------------------------------------------------------------ further reports

def empty_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each source table, its rows and whether it is empty."""
    return Q.empty_tables(_src(spark, source_dir).all())


def commercial_region_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cities whose stored commercial region disagrees with the region rule."""
    return R.commercial_region_audit(_src(spark, source_dir).city)


def otif_by_carrier(spark: SparkSession, source_dir: str) -> DataFrame:
    """On-time rate per manifest carrier and promise year."""
    st = _star(spark, source_dir)
    return K.otif_by_carrier(st.fact_tracking, st.dim_carrier, st.dim_date)


def phase_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders per current phase of their history, and how many headers disagree."""
    s = _src(spark, source_dir)
    return Q.phase_backlog(s.order_head, s.order_phase)


def late_orders_by_reason(spark: SparkSession, source_dir: str) -> DataFrame:
    """Late orders per promise year and delay reason, with each reason's share."""
    st = _star(spark, source_dir)
    return K.late_orders_by_reason(st.fact_tracking, st.dim_date)


def return_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders shipped and returned per customer and billing year."""
    return K.return_rate(_src(spark, source_dir).freight_invoice)
