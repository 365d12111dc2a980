"""Marketplace table schemas: the single source of truth for reading, casting, validation and database DDL."""

from dataclasses import dataclass, replace

MONEY = "decimal(10,2)"
TIMESTAMP = "timestamp_ntz"

# The shop issues a new customer_id for every order; this column identifies a customer across orders.
CUSTOMER_KEY = "customer_unique_id"


@dataclass(frozen=True)
class Field:
    """A column with its Spark type and the constraints that a loaded table must meet."""

    name: str
    type: str = "string"
    required: bool = False
    references: str | None = None
    max_length: int | None = None
    between: tuple[int, int] | None = None


@dataclass(frozen=True)
class TableSpec:
    """A table's columns and primary key. A foreign key has the same name as the primary key it references."""

    name: str
    key: tuple[str, ...]
    fields: tuple[Field, ...]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def optional_columns(self) -> list[str]:
        """The columns that a CSV file may omit."""
        return [field.name for field in self.fields if not field.required]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    @property
    def foreign_keys(self) -> list[Field]:
        return [field for field in self.fields if field.references]


def _build_address_fields(prefix: str) -> tuple[Field, ...]:
    return (
        Field(f"{prefix}_zip_code_prefix", max_length=5),
        Field(f"{prefix}_city"),
        Field(f"{prefix}_state", max_length=2),
    )


CUSTOMERS = TableSpec(
    "shop_customers",
    key=("customer_id",),
    fields=(
        Field("customer_id", required=True),
        Field(CUSTOMER_KEY, required=True),
        *_build_address_fields("customer"),
    ),
)

SELLERS = TableSpec(
    "shop_sellers",
    key=("seller_id",),
    fields=(Field("seller_id", required=True), *_build_address_fields("seller")),
)

PRODUCT_MEASURES = (
    "product_name_length",
    "product_description_length",
    "product_photos_qty",
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)

# Maps corrected product column names to the source system's misspelled headers.
RAW_PRODUCT_HEADERS = {
    "product_name_length": "product_name_lenght",
    "product_description_length": "product_description_lenght",
}

PRODUCTS = TableSpec(
    "shop_products",
    key=("product_id",),
    fields=(
        Field("product_id", required=True),
        Field("product_category_name", required=True),
        *(Field(measure, "int") for measure in PRODUCT_MEASURES),
        Field("product_category_name_english", required=True),
    ),
)


def _build_raw_products_spec(measure_type: str) -> TableSpec:
    measures = (
        Field(RAW_PRODUCT_HEADERS.get(name, name), measure_type)
        for name in PRODUCT_MEASURES
    )
    return replace(
        PRODUCTS, fields=(PRODUCTS.fields[0], Field("product_category_name"), *measures)
    )


RAW_PRODUCTS = _build_raw_products_spec("double")

ORDERS = TableSpec(
    "shop_orders",
    key=("order_id",),
    fields=(
        Field("order_id", required=True),
        Field("customer_id", required=True, references=CUSTOMERS.name),
        Field("order_status", required=True),
        Field("order_purchase_timestamp", TIMESTAMP, required=True),
        Field("order_approved_at", TIMESTAMP),
        Field("order_delivered_carrier_date", TIMESTAMP),
        Field("order_delivered_customer_date", TIMESTAMP),
        Field("order_estimated_delivery_date", TIMESTAMP),
    ),
)

_ORDER_FOREIGN_KEY = Field("order_id", required=True, references=ORDERS.name)

ITEMS = TableSpec(
    "order_items",
    key=("order_id", "order_item_id"),
    fields=(
        _ORDER_FOREIGN_KEY,
        Field("order_item_id", "bigint", required=True),
        Field("product_id", required=True, references=PRODUCTS.name),
        Field("seller_id", required=True, references=SELLERS.name),
        Field("shipping_limit_date", TIMESTAMP),
        Field("price", MONEY, required=True),
        Field("freight_value", MONEY, required=True),
    ),
)

PAYMENTS = TableSpec(
    "order_payments",
    key=("order_id", "payment_sequential"),
    fields=(
        _ORDER_FOREIGN_KEY,
        Field("payment_sequential", "bigint", required=True),
        Field("payment_type", required=True),
        Field("payment_installments", "int", required=True),
        Field("payment_value", MONEY, required=True),
    ),
)

REVIEW_SCORE_RANGE = (1, 5)

REVIEWS = TableSpec(
    "order_reviews",
    key=("review_id", "order_id"),
    fields=(
        Field("review_id", required=True),
        _ORDER_FOREIGN_KEY,
        Field("review_score", "smallint", required=True, between=REVIEW_SCORE_RANGE),
        Field("review_comment_title"),
        Field("review_comment_message"),
        Field("review_creation_date", TIMESTAMP),
        Field("review_answer_timestamp", TIMESTAMP),
    ),
)

TRANSLATION = TableSpec(
    "category_translation",
    key=("line_no",),
    fields=(
        Field("line_no", "bigint"),
        Field("product_category_name"),
        Field("product_category_name_english"),
    ),
)

CSV_RECORDS = TableSpec(
    "csv_records",
    key=("record_id",),
    fields=(
        Field("record_id", "bigint", required=True),
        Field("source_table", required=True),
        Field("csv_text"),
    ),
)

ORDER_UPDATES = TableSpec(
    "order_updates",
    key=("update_id",),
    fields=(
        Field("update_id", "bigint", required=True),
        *ORDERS.fields,
        Field("updated_at", TIMESTAMP, required=True),
        Field("received_at", TIMESTAMP, required=True),
    ),
)

CAMPAIGN_CONTACTS = TableSpec(
    "campaign_contacts",
    key=(),
    fields=(
        Field(CUSTOMER_KEY),
        Field("campaign", required=True),
        Field("arm"),
        Field("assigned_at", TIMESTAMP),
    ),
)


def _index_by_name(*specs: TableSpec) -> dict[str, TableSpec]:
    return {spec.name: spec for spec in specs}


# Cleaned entity tables in dependency order. Foreign keys only reference tables in earlier levels.
LOAD_LEVELS = ((CUSTOMERS, SELLERS, PRODUCTS), (ORDERS,), (ITEMS, PAYMENTS, REVIEWS))
CLEAN_TABLES = _index_by_name(*(spec for level in LOAD_LEVELS for spec in level))

# The eight raw tables in a source system export.
RAW_TABLES = CLEAN_TABLES | _index_by_name(RAW_PRODUCTS, TRANSLATION)

# Schemas for unparsed records: the raw columns with the types required at load time.
RECORD_TABLES = CLEAN_TABLES | _index_by_name(_build_raw_products_spec("int"))

INPUT_TABLES = RAW_TABLES | _index_by_name(
    CSV_RECORDS, ORDER_UPDATES, CAMPAIGN_CONTACTS
)
