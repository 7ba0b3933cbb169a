"""Schema of the order-entry database: tables, primary keys, foreign keys and change feeds."""

from typing import NamedTuple

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
INT = IntegerType()
TEXT = StringType()
FLAG = BooleanType()
TIME = TimestampNTZType()
MONEY = DecimalType(19, 4)
MONEY_TOTAL = DecimalType(38, 4)
RATE = DecimalType(5, 4)

# Order statuses. Values in between are neither pending nor shipped; a cancelled order is deleted.
PENDING = 1
SHIPPED = 5

# Change feed operation types. An update is two rows: the before image, then the after image.
INSERT = "insert"
UPDATE_BEFORE = "update_before"
UPDATE_AFTER = "update_after"
DELETE = "delete"
OPS = (INSERT, UPDATE_BEFORE, UPDATE_AFTER, DELETE)


def _struct(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


TABLE_SCHEMAS = {
    "customer_profiles": _struct(
        customer_id=ID,
        name_style=FLAG,
        title=TEXT,
        first_name=TEXT,
        middle_name=TEXT,
        last_name=TEXT,
        company_name=TEXT,
        sales_person=TEXT,
        email_address=TEXT,
        phone=TEXT,
        password_hash=TEXT,
        password_salt=TEXT,
        modified_date=TIME,
    ),
    "addresses": _struct(
        address_id=ID,
        address_line1=TEXT,
        city=TEXT,
        state_province=TEXT,
        country_region=TEXT,
        postal_code=TEXT,
        modified_date=TIME,
    ),
    "customer_addresses": _struct(
        customer_id=ID, address_id=ID, address_type=TEXT, modified_date=TIME
    ),
    "product_categories": _struct(
        product_category_id=ID, parent_product_category_id=ID, category_name=TEXT
    ),
    "products": _struct(
        product_id=ID, product_name=TEXT, product_category_id=ID, list_price=MONEY
    ),
    "order_headers": _struct(
        sales_order_id=ID,
        revision_number=INT,
        order_date=TIME,
        due_date=TIME,
        ship_date=TIME,
        status=INT,
        online_order_flag=FLAG,
        purchase_order_number=TEXT,
        account_number=TEXT,
        customer_id=ID,
        ship_to_address_id=ID,
        bill_to_address_id=ID,
        ship_method=TEXT,
        credit_card_approval_code=TEXT,
        sub_total=MONEY,
        tax_amt=MONEY,
        freight=MONEY,
        order_comment=TEXT,
        modified_date=TIME,
    ),
    "order_details": _struct(
        sales_order_detail_id=ID,
        sales_order_id=ID,
        order_qty=ShortType(),
        product_id=ID,
        unit_price=MONEY,
        unit_price_discount=RATE,
        modified_date=TIME,
    ),
}

PRIMARY_KEYS = {
    "customer_profiles": ["customer_id"],
    "addresses": ["address_id"],
    "customer_addresses": ["customer_id", "address_id"],
    "product_categories": ["product_category_id"],
    "products": ["product_id"],
    "order_headers": ["sales_order_id"],
    "order_details": ["sales_order_detail_id"],
}

MUTABLE_TABLES = (
    "customer_profiles",
    "addresses",
    "customer_addresses",
    "order_headers",
    "order_details",
)


class ForeignKey(NamedTuple):
    """A column of `child` that references the primary key of `parent`."""

    child: str
    column: str
    parent: str


FOREIGN_KEYS = (
    ForeignKey(
        "product_categories", "parent_product_category_id", "product_categories"
    ),
    ForeignKey("products", "product_category_id", "product_categories"),
    ForeignKey("customer_addresses", "customer_id", "customer_profiles"),
    ForeignKey("customer_addresses", "address_id", "addresses"),
    ForeignKey("order_headers", "customer_id", "customer_profiles"),
    ForeignKey("order_headers", "ship_to_address_id", "addresses"),
    ForeignKey("order_headers", "bill_to_address_id", "addresses"),
    ForeignKey("order_details", "product_id", "products"),
    ForeignKey("order_details", "sales_order_id", "order_headers"),
)

# Maps each CDC feed to its source table.
FEEDS = {
    "customer_feed": "customer_profiles",
    "order_header_feed": "order_headers",
    "order_detail_feed": "order_details",
}

# Metadata columns that precede the table's columns in a feed row. `change_id` is the position in
# the database log: higher is later, and rows with the same value are duplicates.
ENVELOPE_SCHEMA = _struct(
    change_id=ID, op=TEXT, job_seq=ID, changed_at=TIME, captured_at=TIME
)


def feed_schema(table: str) -> StructType:
    """Return the change feed schema for `table`."""
    return StructType(ENVELOPE_SCHEMA.fields + TABLE_SCHEMAS[table].fields)


SCHEMAS = {
    **TABLE_SCHEMAS,
    **{feed: feed_schema(table) for feed, table in FEEDS.items()},
    "address_messages": _struct(change_id=ID, captured_at=TIME, payload=TEXT),
    "order_requests": _struct(request_id=ID, requested_at=TIME, order_count=INT),
}


def changes_of(table: str) -> str:
    """Return the name of the feed where jobs record their changes to `table`."""
    return f"{table}_changes"


class SchemaError(ValueError):
    """A declared column is missing from a stored table or has the wrong data type."""


def check_schema(name: str, actual: StructType) -> None:
    """Raise `SchemaError` if `actual` has missing or mistyped columns; extra columns are allowed."""
    types = {field.name: field.dataType for field in actual}
    mismatches = [
        f"{field.name} is {types[field.name].simpleString() if field.name in types else 'missing'}"
        f" (expected {field.dataType.simpleString()})"
        for field in SCHEMAS[name]
        if types.get(field.name) != field.dataType
    ]
    if mismatches:
        raise SchemaError(f"{name}: {'; '.join(mismatches)}")
