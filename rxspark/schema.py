"""Declared schemas and integrity metadata of the pharmacy tables.

Eight stored tables form the core model (pharmacy, purchase, prescription, drug,
insurer, purchase_item, stock, coverage). Four more are incoming feeds that the jobs
read but never store as such (coverage_feed, membership, stock_request, line_intake).

Every stored column is mandatory and the first column is the primary key. The
limits below are the declared column sizes: text limits count UTF-8 bytes, digit
limits count the digits of an integer's absolute value.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(10, 2)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


@dataclass(frozen=True)
class ForeignKey:
    """A reference from `column` of a child table to the first column of `parent`."""

    table: str
    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: StructType
    key: str
    required: tuple[str, ...] = ()
    text_limits: dict[str, int] = field(default_factory=dict)
    digit_limits: dict[str, int] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    def text_columns(self) -> list[str]:
        return [f.name for f in self.schema.fields if isinstance(f.dataType, StringType)]


PHARMACY = TableSpec(
    "pharmacy",
    _struct(
        ("pharmacy_id", LongType()),
        ("pharmacy_name", StringType()),
        ("owner_name", StringType()),
        ("street", StringType()),
        ("postal_code", LongType()),
        ("city", StringType()),
        ("country", StringType()),
    ),
    key="pharmacy_id",
    required=("pharmacy_id", "pharmacy_name", "owner_name", "street", "postal_code", "city", "country"),
    text_limits={"pharmacy_name": 50, "owner_name": 50, "street": 50, "city": 50, "country": 50},
    digit_limits={"postal_code": 10},
)

# recorded_at is when the sale reached the system; it is carried along but not required.
PURCHASE = TableSpec(
    "purchase",
    _struct(
        ("purchase_id", LongType()),
        ("purchased_at", TimestampNTZType()),
        ("total", MONEY),
        ("pharmacy_id", LongType()),
        ("recorded_at", TimestampNTZType()),
    ),
    key="purchase_id",
    required=("purchase_id", "purchased_at", "total", "pharmacy_id"),
)

PRESCRIPTION = TableSpec(
    "prescription",
    _struct(("purchase_id", LongType()), ("birth_number", StringType())),
    key="purchase_id",
    required=("purchase_id", "birth_number"),
    text_limits={"birth_number": 11},
)

DRUG = TableSpec(
    "drug",
    _struct(
        ("drug_id", LongType()),
        ("drug_name", StringType()),
        ("price", MONEY),
        ("rx_only", IntegerType()),
    ),
    key="drug_id",
    required=("drug_id", "drug_name", "price", "rx_only"),
    text_limits={"drug_name": 50},
    digit_limits={"rx_only": 1},
)

INSURER = TableSpec(
    "insurer",
    _struct(("insurer_id", LongType()), ("insurer_name", StringType()), ("seat", StringType())),
    key="insurer_id",
    required=("insurer_id", "insurer_name", "seat"),
    text_limits={"insurer_name": 50, "seat": 50},
)

PURCHASE_ITEM = TableSpec(
    "purchase_item",
    _struct(
        ("item_id", LongType()),
        ("purchase_id", LongType()),
        ("drug_id", LongType()),
        ("quantity", IntegerType()),
    ),
    key="item_id",
    required=("item_id", "purchase_id", "drug_id", "quantity"),
    digit_limits={"quantity": 5},
)

STOCK = TableSpec(
    "stock",
    _struct(
        ("stock_id", LongType()),
        ("pharmacy_id", LongType()),
        ("drug_id", LongType()),
        ("quantity", LongType()),
    ),
    key="stock_id",
    required=("stock_id", "pharmacy_id", "drug_id", "quantity"),
    digit_limits={"quantity": 10},
)

COVERAGE = TableSpec(
    "coverage",
    _struct(
        ("coverage_id", LongType()),
        ("insurer_id", LongType()),
        ("drug_id", LongType()),
        ("amount", MONEY),
    ),
    key="coverage_id",
    required=("coverage_id", "insurer_id", "drug_id", "amount"),
)

COVERAGE_FEED = TableSpec(
    "coverage_feed",
    _struct(
        ("seq", LongType()),
        ("insurer_id", LongType()),
        ("drug_id", LongType()),
        ("amount", MONEY),
        ("sent_at", TimestampNTZType()),
    ),
    key="seq",
)

MEMBERSHIP = TableSpec(
    "membership",
    _struct(("birth_number", StringType()), ("insurer_id", LongType())),
    key="birth_number",
)

STOCK_REQUEST = TableSpec(
    "stock_request",
    _struct(
        ("request_id", LongType()),
        ("pharmacy_id", LongType()),
        ("drug_id", LongType()),
        ("drug_name", StringType()),
        ("quantity", IntegerType()),
        ("asked_at", TimestampNTZType()),
    ),
    key="request_id",
)

LINE_INTAKE = TableSpec(
    "line_intake",
    _struct(
        ("intake_id", LongType()),
        ("purchase_date", StringType()),
        ("purchase_total", StringType()),
        ("drug_name", StringType()),
        ("quantity", IntegerType()),
        ("arrived_at", TimestampNTZType()),
    ),
    key="intake_id",
)

# Parents come before children: the order in which a full load writes the tables.
STORED_TABLES: tuple[TableSpec, ...] = (
    DRUG,
    INSURER,
    PHARMACY,
    PURCHASE,
    PRESCRIPTION,
    PURCHASE_ITEM,
    STOCK,
    COVERAGE,
)
FEEDS: tuple[TableSpec, ...] = (COVERAGE_FEED, MEMBERSHIP, STOCK_REQUEST, LINE_INTAKE)
SPECS: dict[str, TableSpec] = {s.name: s for s in STORED_TABLES + FEEDS}

# The eight references of the model, each to the parent's first column.
FOREIGN_KEYS: tuple[ForeignKey, ...] = (
    ForeignKey("purchase", "pharmacy_id", "pharmacy", "pharmacy_id"),
    ForeignKey("prescription", "purchase_id", "purchase", "purchase_id"),
    ForeignKey("purchase_item", "purchase_id", "purchase", "purchase_id"),
    ForeignKey("purchase_item", "drug_id", "drug", "drug_id"),
    ForeignKey("stock", "drug_id", "drug", "drug_id"),
    ForeignKey("coverage", "drug_id", "drug", "drug_id"),
    ForeignKey("stock", "pharmacy_id", "pharmacy", "pharmacy_id"),
    ForeignKey("coverage", "insurer_id", "insurer", "insurer_id"),
)
