"""Profiling and data-quality audits of the raw layer.

Each audit scans a table once with a single aggregate holding all of its counters, and
returns (check, n) rows. Anti- and semi-joins answer the referential questions.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from freightlake.constants import DELIVERED_PHASES, PICKUP_MODE
from freightlake.functions.columns import in_window, ratio
from freightlake.operators.deliveries import current_deliveries
from freightlake.operators.frames import as_rows, count_if, side_by_side
from freightlake.operators.phases import ranked_events
from freightlake.operators.stock import ledger_balance, ledger_vs_latest
from freightlake.settings import DEFAULT
from freightlake.sources.schemas import CONSTRAINTS, DATE_COLUMNS


def table_census(tables: Mapping[str, DataFrame],
                 date_columns: Mapping[str, str | None] = DATE_COLUMNS) -> DataFrame:
    """Rows and first/last date of every table, largest first."""
    parts = []
    for name, df in tables.items():
        col = date_columns.get(name)
        d = F.to_date(F.col(col)) if col else F.lit(None).cast("date")
        parts.append(df.agg(F.lit(name).alias("table"), F.count(F.lit(1)).alias("rows"),
                            F.min(d).alias("first_date"), F.max(d).alias("last_date")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy(F.desc("rows"), "table")


def empty_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Every table with its row count and whether it is empty."""
    census = table_census(tables)
    return census.select("table", "rows", (F.col("rows") == 0).alias("empty"))


def _render(c: F.Column, dtype: T.DataType) -> F.Column:
    """A value as profile text: plain decimals, ISO dates, timestamps without zero fraction."""
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        frac = F.date_format(c, "SSSSSS")
        base = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
        return F.when(frac == "000000", base).otherwise(
            F.concat(base, F.lit("."), F.regexp_replace(frac, "0+$", "")))
    if isinstance(dtype, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    return c.cast("string")


def profile_columns(df: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Per column: type, null %, approximate distinct count, min and max as text.

    One wide aggregate computes every column's counters in a single scan; the result is
    unpivoted with ``inline``.
    """
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, f in enumerate(df.schema.fields):
        c = F.col(f"`{f.name}`")
        aggs += [F.count(c).alias(f"n{i}"), F.approx_count_distinct(c, rsd).alias(f"d{i}")]
        if not isinstance(f.dataType, (T.BinaryType, T.ArrayType, T.MapType, T.StructType)):
            aggs += [_render(F.min(c), f.dataType).alias(f"lo{i}"),
                     _render(F.max(c), f.dataType).alias(f"hi{i}")]
        else:
            aggs += [F.lit(None).cast("string").alias(f"lo{i}"),
                     F.lit(None).cast("string").alias(f"hi{i}")]
    wide = df.agg(*aggs)
    rows = [F.struct(F.lit(f.name).alias("column"),
                     F.lit(f.dataType.simpleString()).alias("data_type"),
                     (F.try_divide((F.col("__rows") - F.col(f"n{i}")) * 100.0, F.col("__rows")))
                     .cast("double").alias("null_pct"),
                     F.col(f"d{i}").cast("bigint").alias("approx_distinct"),
                     F.col(f"lo{i}").alias("min_value"), F.col(f"hi{i}").alias("max_value"))
            for i, f in enumerate(df.schema.fields)]
    return wide.select(F.inline(F.array(*rows)))


def missing_value_rate(df: DataFrame, column: str = "unit_price") -> DataFrame:
    """Rows, rows with a null ``column`` and their percentage."""
    return df.agg(F.count(F.lit(1)).alias("items"),
                  F.count_if(F.col(column).isNull()).alias("missing")).select(
        "items", "missing", (ratio("missing", "items") * 100).alias("pct"))


_FOURTEEN_DIGITS = r"\A[0-9]{14}\z"
_EIGHT_DIGITS = r"\A[0-9]{8}\z"


def domain_violations(party: DataFrame, sku: DataFrame, order_head: DataFrame) -> DataFrame:
    """Values outside their domain; nulls never count; text is tested as stored."""
    p = party.agg(
        count_if(~F.col("tax_id").rlike(_FOURTEEN_DIGITS)).alias("tax_id_not_14_digits"),
        count_if((F.col("contract_otif") < 0) | (F.col("contract_otif") > 1))
        .alias("contract_otif_out_of_range"))
    o = order_head.agg(
        count_if(~F.col("postcode").rlike(_EIGHT_DIGITS)).alias("postcode_not_8_digits"))
    s = sku.agg(count_if(
        (F.col("height_cm") <= 0) | (F.col("width_cm") <= 0) | (F.col("length_cm") <= 0)
        | (F.col("weight_kg") <= 0)).alias("measure_not_positive"))
    return as_rows(side_by_side(p, o, s), ["tax_id_not_14_digits", "postcode_not_8_digits",
                                           "contract_otif_out_of_range", "measure_not_positive"])


def excess_rows(df: DataFrame, keys: list[str]) -> F.Column:
    """Rows minus distinct key tuples; a struct key treats nulls as ordinary values."""
    key = F.struct(*keys) if len(keys) > 1 else F.col(keys[0])
    if len(keys) == 1:
        # A null single key is one distinct value of its own.
        return F.count(F.lit(1)) - (F.count_distinct(key) + F.max(key.isNull().cast("int")))
    return F.count(F.lit(1)) - F.count_distinct(key)


def duplicate_keys(party: DataFrame, sku: DataFrame) -> DataFrame:
    """Excess rows over distinct keys: party code, party tax id, item code within owner."""
    p = party.agg(F.coalesce(excess_rows(party, ["code"]), F.lit(0)).alias("party_code"),
                  F.coalesce(excess_rows(party, ["tax_id"]), F.lit(0)).alias("party_tax_id"))
    s = sku.agg(F.coalesce(excess_rows(sku, ["owner_id", "sku_code"]), F.lit(0))
                .alias("sku_owner_code"))
    return as_rows(side_by_side(p, s), ["party_code", "party_tax_id", "sku_owner_code"],
                   value="excess")


def orphans(child: DataFrame, parent: DataFrame, child_col: str, parent_col: str) -> DataFrame:
    """Child rows whose non-null reference has no parent row (repeats counted)."""
    keys = parent.select(F.col(parent_col).alias(child_col))
    return child.filter(F.col(child_col).isNotNull()).join(keys, child_col, "left_anti")


def orphan_rows(party: DataFrame, city: DataFrame, sku: DataFrame, order_head: DataFrame,
                order_line: DataFrame, order_phase: DataFrame) -> DataFrame:
    checks = {
        "sku_without_owner": (sku, party, "owner_id", "party_id"),
        "line_without_sku": (order_line, sku, "sku_id", "sku_id"),
        "line_without_order": (order_line, order_head, "order_id", "order_id"),
        "order_without_city": (order_head, city, "dest_city_id", "city_id"),
        "phase_without_order": (order_phase, order_head, "order_id", "order_id"),
    }
    counts = [orphans(c, p, cc, pc).agg(F.count(F.lit(1)).alias(name))
              for name, (c, p, cc, pc) in checks.items()]
    return as_rows(side_by_side(*counts), list(checks))


def forbidden_links(party: DataFrame, sku: DataFrame, order_head: DataFrame,
                    manifest_order: DataFrame) -> DataFrame:
    """Pickup orders found on a manifest; items owned by a party that is not a customer."""
    pickups = order_head.filter(F.col("mode") == PICKUP_MODE).select("order_id")
    on_manifest = (manifest_order.select("order_id").join(pickups, "order_id", "left_semi")
                   .agg(F.count_distinct("order_id").alias("pickup_on_manifest")))
    non_customers = party.filter(F.col("party_type") != "CUSTOMER").select(
        F.col("party_id").alias("owner_id"))
    owned = (sku.join(F.broadcast(non_customers), "owner_id", "left_semi")
             .agg(F.count(F.lit(1)).alias("sku_owned_by_non_customer")))
    return as_rows(side_by_side(on_manifest, owned),
                   ["pickup_on_manifest", "sku_owned_by_non_customer"])


def implausible_dates(delivery: DataFrame, start: date = DEFAULT.window_start,
                      end: date = DEFAULT.window_end) -> DataFrame:
    """Each current delivery date outside the window, with its share of non-null dates."""
    cur = current_deliveries(delivery).select(F.to_date("delivered_at").alias("delivery_date"))
    counted = cur.filter(F.col("delivery_date").isNotNull()).groupBy("delivery_date").agg(
        F.count(F.lit(1)).alias("n"))
    # One row per distinct date: a small, bounded set for the overall total.
    total = F.sum("n").over(Window.partitionBy())
    return (counted.withColumn("pct", ratio(F.col("n") * 100, total))
            .filter(~F.col("delivery_date").between(F.lit(start), F.lit(end))))


def violation_attribution(order_phase: DataFrame, delivery: DataFrame,
                          start: date = DEFAULT.window_start,
                          end: date = DEFAULT.window_end) -> DataFrame:
    broken = (ranked_events(order_phase).groupBy("order_id")
              .agg(F.bool_or("violation").alias("broken")).filter("broken"))
    cur = current_deliveries(delivery).select("order_id", "delivered_at")
    rows = broken.join(cur, "order_id", "left")
    inside = in_window("delivered_at", start, end)
    return rows.agg(F.count(F.lit(1)).alias("orders_out_of_order"),
                    count_if(F.col("delivered_at").isNotNull() & ~inside)
                    .alias("with_implausible_date"),
                    count_if(inside).alias("with_plausible_date"))


def conditional_completeness(delivery: DataFrame, start: date = DEFAULT.window_start,
                             end: date = DEFAULT.window_end) -> DataFrame:
    cur = current_deliveries(delivery)
    d = F.to_date("delivered_at")
    plausible = d.between(F.lit(start), F.lit(end))
    no_reason = F.col("delay_reason").isNull()
    one = cur.agg(
        count_if(plausible & F.col("promised_date").isNull()).alias("plausible_without_promise"),
        count_if(plausible & (d > F.col("promised_date")) & no_reason).alias("late_without_reason"),
        count_if(plausible & (d <= F.col("promised_date")) & ~no_reason)
        .alias("on_time_with_reason"),
        count_if((d > F.lit(end)) & no_reason).alias("future_sentinel_without_reason"))
    return as_rows(one, ["plausible_without_promise", "late_without_reason",
                         "on_time_with_reason", "future_sentinel_without_reason"])


def delivered_orders(order_head: DataFrame) -> DataFrame:
    return order_head.filter(F.col("phase").isin(*DELIVERED_PHASES))


def flow_gaps(order_head: DataFrame, delivery: DataFrame, manifest_order: DataFrame) -> DataFrame:
    done = delivered_orders(order_head).select("order_id", "mode")
    no_delivery = (done.join(delivery.select("order_id"), "order_id", "left_anti")
                   .agg(F.count_distinct("order_id").alias("delivered_without_delivery")))
    by_vehicle = done.filter(F.coalesce(F.col("mode") != PICKUP_MODE, F.lit(True)))
    no_manifest = (by_vehicle.join(manifest_order.select("order_id"), "order_id", "left_anti")
                   .agg(F.count_distinct("order_id").alias("vehicle_delivery_without_manifest")))
    return as_rows(side_by_side(no_delivery, no_manifest),
                   ["delivered_without_delivery", "vehicle_delivery_without_manifest"])


def snapshot_coverage(stock_snapshot: DataFrame) -> DataFrame:
    d = F.col("snapshot_date")
    return stock_snapshot.agg(F.count_distinct(d).alias("dates"), F.min(d).alias("first_date"),
                              F.max(d).alias("last_date"),
                              F.count_distinct(F.trunc(d, "month")).alias("months"))


def negative_balances(stock_move: DataFrame) -> DataFrame:
    per_item = ledger_balance(stock_move)
    return per_item.agg(F.count(F.lit(1)).alias("items"),
                        F.count_if(F.col("ledger") < 0).alias("negative")).select(
        "items", "negative", (ratio("negative", "items") * 100).alias("pct"))


def ledger_vs_snapshot(stock_move: DataFrame, stock_snapshot: DataFrame) -> DataFrame:
    both = ledger_vs_latest(stock_move, stock_snapshot)
    return both.agg(F.count(F.lit(1)).alias("items"),
                    F.count_if("divergent").alias("divergent")).select(
        "items", "divergent", (ratio("divergent", "items") * 100).alias("pct"))


def token_amount_impact(freight_invoice: DataFrame,
                        threshold: Decimal = DEFAULT.token_threshold) -> DataFrame:
    g = F.col("gross_freight")
    token = g <= F.lit(threshold)
    return freight_invoice.agg(
        F.count(F.lit(1)).alias("invoices"), count_if(token).alias("token"),
        F.avg(g.cast("double")).alias("mean_ticket"),
        F.avg(F.when(~token, g.cast("double"))).alias("mean_ticket_non_token"),
    ).select("invoices", "token", (ratio("token", "invoices") * 100).alias("token_pct"),
             "mean_ticket", "mean_ticket_non_token")


def cost_by_category(cost_entry: DataFrame) -> DataFrame:
    return cost_entry.groupBy("category").agg(
        F.count(F.lit(1)).alias("entries"), F.sum("amount").cast("decimal(24,2)").alias("total"))


def constraint_audit(tables: Mapping[str, DataFrame], constraints=CONSTRAINTS) -> DataFrame:
    """Violations of every declared not-null, key, unique, foreign-key and domain rule.

    One aggregate per table covers its row-level rules. A key that other tables refer to is counted
    together with all references to it, in one grouped pass that gives its excess rows and the
    orphans of every foreign key. The audit is a single statement, so it is analysed once.
    Output: (table, constraint, kind, n).
    """
    references: dict[tuple[str, str], list[tuple[str, str]]] = {}
    for name, rules in constraints.items():
        for column, parent, parent_column in rules.foreign_keys:
            references.setdefault((parent, parent_column), []).append((name, column))
    parts = []

    def add(found: list[tuple[str, str]], source: str) -> None:
        """Rows of a one-row query whose columns n0, n1, ... belong to (table, constraint)."""
        rows = ", ".join(f"'{table}', '{constraint}', cast(n{i} as bigint)" for i, (table, constraint) in enumerate(found))
        parts.append(f"select stack({len(found)}, {rows}) as (table, constraint, n) from ({source})")

    for name, rules in constraints.items():
        checks = {f"not_null({c})": f"{c} is null" for c in rules.not_null}
        checks |= {f"domain({c})": f"{c} not in ({', '.join(map(repr, values))})" for c, values in rules.domains}
        if checks:
            counts = ", ".join(f"count_if({condition}) as n{i}" for i, condition in enumerate(checks.values()))
            add([(name, c) for c in checks], f"select {counts} from {{{name}}}")
        for keys in ([rules.primary_key] if rules.primary_key else []) + list(rules.unique):
            columns = ",".join(keys)
            own = (name, ("primary_key" if keys == rules.primary_key else "unique") + f"({columns})")
            if children := references.pop((name, columns), []):
                add([own, *[(child, f"foreign_key({c}->{name}.{columns})") for child, c in children]], _key_use(name, columns, children))
            else:
                add([own], f"select coalesce(sum(n - 1), 0) as n0 from (select count(*) as n from {{{name}}} group by {columns})")
    if references:
        raise ValueError(f"foreign keys must refer to declared keys: {references}")
    audit = next(iter(tables.values())).sparkSession.sql(" union all ".join(parts), **{name: tables[name] for name in constraints})
    return audit.select("table", "constraint", F.regexp_extract("constraint", r"^([a-z_]+)\(", 1).alias("kind"), "n")


def _key_use(parent: str, key: str, children: list[tuple[str, str]]) -> str:
    """One row: n0, the parent's rows beyond one for each key, and n1, n2, ..., each child's rows without a parent.

    Keys and references are counted within the tasks first, so a key that many rows refer to is
    shuffled as a few counts."""
    uses = [f"select {key} as key, 0 as place from {{{parent}}}"]
    uses += [f"select {column}, {i} from {{{child}}} where {column} is not null" for i, (child, column) in enumerate(children, 1)]
    counts = ", ".join(f"count_if(place = {i}) as u{i}" for i in range(len(uses)))
    orphans = ", ".join(f"coalesce(sum(if(u0 = 0, u{i}, 0)), 0) as n{i}" for i in range(1, len(uses)))
    return f"select coalesce(sum(greatest(u0 - 1, 0)), 0) as n0, {orphans} from (select {counts} from ({' union all '.join(uses)}) group by key)"


# What the audits find in the raw layer and what becomes of it: (audit or cleaning rule, finding, action).
FINDINGS: list[tuple[str, str, str]] = [
    ("tax_id_format", "parties whose tax id does not have 14 digits", "reported, kept as entered"),
    ("missing_price", "items of the catalogue that have no price", "flagged, never priced by guess"),
    ("dead_columns", "columns of the catalogue that are always empty", "left out of the cleaned catalogue"),
    ("delivery_date", "current deliveries on a date that cannot be", "date set to null, kept beside it"),
    ("broken_timeline", "orders that entered a phase before the one it follows", "flagged, left out of phase durations"),
    ("broken_timeline_by_date", "of these, orders whose delivery date cannot be either", "explained by delivery_date"),
    ("negative_ledger", "items that moved out more often than in", "reported, the snapshot counts"),
    ("unreconciled_ledger", "items whose movements do not add up to their latest balance", "movements flagged; see trace_ledger_drift"),
    ("token_freight", "freight billed at a token amount", "flagged, left out of prices per kg"),
    ("cost_period", "costs billed in a month that cannot be", "month and date set to null, kept beside them"),
    ("late_without_reason", "late deliveries that give no reason", "reported"),
]


def findings_catalog(t: Mapping[str, DataFrame], settings=DEFAULT) -> DataFrame:
    """Each finding with its measure on the data, computed in one job of small aggregates."""
    s, e = settings.window_start, settings.window_end
    sku = t["sku"]
    dead = sku.agg(*[F.count(F.col(c)).alias(c) for c in sku.columns],
                   F.count(F.lit(1)).alias("__rows"))
    dead_n = dead.select(sum((F.when((F.col(c) == 0) & (F.col("__rows") > 0), 1).otherwise(0)
                              for c in sku.columns), F.lit(0)).alias("dead_columns"))
    cur = current_deliveries(t["delivery"])
    broken = (ranked_events(t["order_phase"]).groupBy("order_id")
              .agg(F.bool_or("violation").alias("b")).filter("b"))
    attributed = broken.join(cur.select("order_id", "delivered_at"), "order_id", "left")
    parts = [
        t["party"].agg(count_if(~F.col("tax_id").rlike(_FOURTEEN_DIGITS)).alias("tax_id_format")),
        sku.agg(F.count_if(F.col("unit_price").isNull()).alias("missing_price")),
        dead_n,
        cur.agg(count_if(F.col("delivered_at").isNotNull() & ~in_window("delivered_at", s, e))
                .alias("delivery_date"),
                count_if((F.to_date("delivered_at") > F.col("promised_date")) & in_window("delivered_at", s, e) & F.col("delay_reason").isNull())
                .alias("late_without_reason")),
        attributed.agg(F.count(F.lit(1)).alias("broken_timeline"),
                       count_if(F.col("delivered_at").isNotNull()
                                & ~in_window("delivered_at", s, e)).alias("broken_timeline_by_date")),
        ledger_balance(t["stock_move"]).agg(F.count_if(F.col("ledger") < 0).alias("negative_ledger")),
        ledger_vs_latest(t["stock_move"], t["stock_snapshot"]).agg(
            F.count_if("divergent").alias("unreconciled_ledger")),
        t["freight_invoice"].agg(count_if(F.col("gross_freight") <= F.lit(settings.token_threshold))
                                 .alias("token_freight")),
        t["cost_entry"].agg(count_if(~in_window("billing_month", s, e)).alias("cost_period")),
    ]
    measures = side_by_side(*parts)
    rows = [F.struct(F.lit(code).alias("code"), F.lit(text).alias("finding"),
                     F.col(f"`{code}`").cast("bigint").alias("measure"), F.lit(action).alias("action"))
            for code, text, action in FINDINGS]
    return measures.select(F.inline(F.array(*rows)))


def phase_backlog(order_head: DataFrame, order_phase: DataFrame) -> DataFrame:
    """Orders per current phase, the current phase being the highest-ranked phase in the
    order's history, with how many of those orders carry a different phase on their
    header (the header is saved separately and can lag the history)."""
    from freightlake.operators.phases import current_phase_by_history
    current = current_phase_by_history(order_phase).select("order_id", "current_phase")
    heads = order_head.select("order_id", F.col("phase").alias("header_phase"))
    rows = current.join(heads, "order_id", "left")
    return rows.groupBy(F.col("current_phase").alias("phase")).agg(
        F.count(F.lit(1)).alias("orders"),
        count_if(~F.col("header_phase").eqNullSafe(F.col("current_phase")))
        .alias("header_disagrees"))
