"""Declarative specs for the nine tables of the marketplace export.

Every column arrives as a string. A spec defines the target types and which rows are valid.
Cleaning, audits and streams all use these specs, so a new column is declared only once.
"""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from enum import Enum, auto

from pyspark.sql.types import StringType, StructField, StructType


class ColumnType(Enum):
    """The logical type of a raw string column."""

    TEXT = auto()
    INT = auto()  # any fractional part is truncated
    WHOLE_INT = auto()  # a fractional part makes the value malformed
    DOUBLE = auto()
    TIME = auto()  # timestamp without a time zone

    @property
    def data_type(self) -> str:
        """The Spark type of the column after casting."""
        return {
            ColumnType.TEXT: "string",
            ColumnType.INT: "int",
            ColumnType.WHOLE_INT: "int",
            ColumnType.DOUBLE: "double",
            ColumnType.TIME: "timestamp_ntz",
        }[self]


def table_name(file_name: str) -> str:
    """Derive the table name from an export file name."""
    return file_name.removesuffix(".csv").removesuffix("_dataset")


@dataclass(frozen=True)
class TableSpec:
    """The schema and cleaning rules of an export table.

    Attributes:
        file_name: name of the table's CSV file in an export.
        columns: ordered mapping of column names to types.
        key: the column checked for missing keys. It need not be unique.
        grain: the columns expected to uniquely identify a row.
        required: columns that must be non-null after casting for a row to be kept.
        keeps_unknown_columns: whether cleaning preserves columns that are not in the spec.
        always_lenient: whether malformed values become null even under strict typing.
    """

    file_name: str
    columns: Mapping[str, ColumnType]
    key: str | None = None
    grain: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    keeps_unknown_columns: bool = False
    always_lenient: bool = False

    @property
    def name(self) -> str:
        return table_name(self.file_name)

    @property
    def typed_columns(self) -> dict[str, ColumnType]:
        """The columns that are cast to a non-string type."""
        return {
            name: column_type
            for name, column_type in self.columns.items()
            if column_type is not ColumnType.TEXT
        }

    @property
    def raw_schema(self) -> StructType:
        """The all-string schema of the raw table."""
        return StructType([StructField(name, StringType()) for name in self.columns])

    def keeping_unknown_columns(self) -> "TableSpec":
        """Return a copy of this spec that preserves extra columns, such as the source file path."""
        return replace(self, keeps_unknown_columns=True)


CUSTOMERS = TableSpec(
    "shop_customers_dataset.csv",
    {
        "customer_id": ColumnType.TEXT,
        "customer_unique_id": ColumnType.TEXT,
        "customer_zip_code_prefix": ColumnType.TEXT,
        "customer_city": ColumnType.TEXT,
        "customer_state": ColumnType.TEXT,
    },
    key="customer_id",
    grain=("customer_id",),
)

GEOLOCATION = TableSpec(
    "shop_geolocation_dataset.csv",
    {
        "geolocation_zip_code_prefix": ColumnType.TEXT,
        "geolocation_lat": ColumnType.DOUBLE,
        "geolocation_lng": ColumnType.DOUBLE,
        "geolocation_city": ColumnType.TEXT,
        "geolocation_state": ColumnType.TEXT,
    },
    grain=("geolocation_zip_code_prefix",),
    required=("geolocation_lat", "geolocation_lng"),
    keeps_unknown_columns=True,
)

ORDER_ITEMS = TableSpec(
    "shop_order_items_dataset.csv",
    {
        "order_id": ColumnType.TEXT,
        "order_item_id": ColumnType.TEXT,
        "product_id": ColumnType.TEXT,
        "seller_id": ColumnType.TEXT,
        "shipping_limit_date": ColumnType.TEXT,
        "price": ColumnType.DOUBLE,
        "freight_value": ColumnType.DOUBLE,
    },
    key="order_id",
    grain=("order_id", "order_item_id"),
)

PAYMENTS = TableSpec(
    "shop_order_payments_dataset.csv",
    {
        "order_id": ColumnType.TEXT,
        "payment_sequential": ColumnType.INT,
        "payment_type": ColumnType.TEXT,
        "payment_installments": ColumnType.INT,
        "payment_value": ColumnType.DOUBLE,
    },
    key="order_id",
    grain=("order_id", "payment_sequential"),
)

REVIEWS = TableSpec(
    "shop_order_reviews_dataset.csv",
    {
        "review_id": ColumnType.TEXT,
        "order_id": ColumnType.TEXT,
        "review_score": ColumnType.WHOLE_INT,
        "review_comment_title": ColumnType.TEXT,
        "review_comment_message": ColumnType.TEXT,
        "review_creation_date": ColumnType.TIME,
        "review_answer_timestamp": ColumnType.TIME,
    },
    key="order_id",
    grain=("review_id",),
    always_lenient=True,
)

ORDERS = TableSpec(
    "shop_orders_dataset.csv",
    {
        "order_id": ColumnType.TEXT,
        "customer_id": ColumnType.TEXT,
        "order_status": ColumnType.TEXT,
        "order_purchase_timestamp": ColumnType.TIME,
        "order_approved_at": ColumnType.TIME,
        "order_delivered_carrier_date": ColumnType.TIME,
        "order_delivered_customer_date": ColumnType.TIME,
        "order_estimated_delivery_date": ColumnType.TIME,
    },
    key="order_id",
    grain=("order_id",),
)

# The misspelling "lenght" comes from the export, and warehouse queries depend on it.
PRODUCTS = TableSpec(
    "shop_products_dataset.csv",
    {
        "product_id": ColumnType.TEXT,
        "product_category_name": ColumnType.TEXT,
        "product_name_lenght": ColumnType.INT,
        "product_description_lenght": ColumnType.INT,
        "product_photos_qty": ColumnType.INT,
        "product_weight_g": ColumnType.DOUBLE,
        "product_length_cm": ColumnType.DOUBLE,
        "product_height_cm": ColumnType.DOUBLE,
        "product_width_cm": ColumnType.DOUBLE,
    },
    key="product_id",
    grain=("product_id",),
)

SELLERS = TableSpec(
    "shop_sellers_dataset.csv",
    {
        "seller_id": ColumnType.TEXT,
        "seller_zip_code_prefix": ColumnType.TEXT,
        "seller_city": ColumnType.TEXT,
        "seller_state": ColumnType.TEXT,
    },
    key="seller_id",
    grain=("seller_id",),
)

CATEGORY_TRANSLATION = TableSpec(
    "category_translation.csv",
    {
        "product_category_name": ColumnType.TEXT,
        "product_category_name_english": ColumnType.TEXT,
    },
    grain=("product_category_name",),
    keeps_unknown_columns=True,
)

SHOP_TABLES = (
    CUSTOMERS,
    GEOLOCATION,
    ORDER_ITEMS,
    PAYMENTS,
    REVIEWS,
    ORDERS,
    PRODUCTS,
    SELLERS,
)
EXPORT_TABLES = (*SHOP_TABLES, CATEGORY_TRANSLATION)

# Maps table name to file name for every file in a complete export.
MANIFEST = {spec.name: spec.file_name for spec in EXPORT_TABLES}
FILE_PREFIX = "shop_"


def get_table_spec(table: str) -> TableSpec:
    """Look up an export table's spec by name."""
    for spec in EXPORT_TABLES:
        if spec.name == table:
            return spec
    raise ValueError(
        f"the export has no table {table}; its tables are: {', '.join(MANIFEST)}"
    )


def build_manifest(file_prefix: str, overrides: Mapping[str, str]) -> dict[str, str]:
    """Build an export manifest with a custom file prefix and per-table file name overrides."""
    prefixed = {
        spec.name: spec.file_name.replace(FILE_PREFIX, file_prefix)
        for spec in SHOP_TABLES
    }
    return (
        MANIFEST
        | prefixed
        | {get_table_spec(table).name: name for table, name in overrides.items()}
    )
