"""Fixed catalogues of the business domain."""

from __future__ import annotations

from decimal import Decimal

# Order phases in catalogue order: (code, rank, name, optional).
PHASES: list[tuple[str, int, str, bool]] = [
    ("OPN", 1, "opened", False),
    ("CHK", 2, "checked", False),
    ("CRD", 3, "credit hold", True),
    ("PLN", 4, "planned", False),
    ("EXC", 5, "exception", True),
    ("CNF", 6, "confirmed", False),
    ("DSP", 7, "dispatch dock", False),
    ("RTE", 8, "en route", False),
    ("DLV", 9, "delivered", False),
    ("CLS", 10, "closed", False),
]

# Phases in which an order counts as delivered.
DELIVERED_PHASES = ("DLV", "CLS")

PICKUP_MODE = "PICKUP"

# Billed-weight bands in kg: (band_key, label, min_kg, max_kg); the last is open-ended.
WEIGHT_BANDS: list[tuple[int, str, Decimal, Decimal | None]] = [
    (1, "up to 30 kg", Decimal("0"), Decimal("30")),
    (2, "30 to 100 kg", Decimal("30"), Decimal("100")),
    (3, "100 to 300 kg", Decimal("100"), Decimal("300")),
    (4, "300 to 1,000 kg", Decimal("300"), Decimal("1000")),
    (5, "over 1,000 kg", Decimal("1000"), None),
]

# Freight price targets: base price per kg of each commercial region, in this order,
# and the factor of each destination type, in this order.
REGION_TARGET_BASES: list[tuple[str, Decimal]] = [
    ("SP_CAPITAL", Decimal("0.9")),
    ("SP_INTERIOR", Decimal("1.1")),
    ("SOUTHEAST", Decimal("1.4")),
    ("SOUTH", Decimal("1.8")),
    ("NORTHEAST", Decimal("2.6")),
    ("NORTH_CENTER", Decimal("3.2")),
]
DESTINATION_FACTORS: list[tuple[str, Decimal]] = [
    ("STORE", Decimal("1.15")),
    ("BASE", Decimal("0.85")),
    ("DISTRIBUTOR", Decimal("0.95")),
    ("REP", Decimal("1.05")),
]

# Operation types of the margin fact.
OPERATION_TYPES: list[tuple[int, str]] = [
    (1, "transport"),
    (2, "storage"),
    (3, "collection"),
    (4, "in-store service"),
    (5, "complementary service"),
]

# Cost categories charged against transport revenue.
TRANSPORT_COST_CATEGORIES = ("FREIGHT_COST", "RETURN_REDELIVERY")

# Service modes of an order and what each means.
SERVICE_MODES: list[tuple[str, str]] = [
    ("PICKUP", "collected by the customer at the warehouse"),
    ("ROAD_LTL", "road, shared load"),
    ("ROAD_FTL", "road, full truckload"),
    ("AIR", "air freight"),
    ("DEDICATED", "dedicated vehicle"),
    ("REDISPATCH", "handed over to a partner carrier"),
    ("LOCAL", "local delivery"),
    ("BASE_TRANSFER", "transfer to a partner base"),
    ("RETURN", "return to origin"),
]
