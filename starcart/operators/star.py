"""The star schema: four facts and five dimensions, each built from one processed table."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcart import tables
from starcart.functions.casts import not_null_flag
from starcart.operators.cleaning import clean
from starcart.tables import TableSpec

LAST_ORDER_DATE = "last_order_date"
PROCESSED_TABLES = (*tables.MANIFEST, LAST_ORDER_DATE)


def last_order_dates(
    orders: DataFrame,
    customer_col: str = "customer_id",
    time_col: str = "order_purchase_timestamp",
) -> DataFrame:
    """Return each customer's latest purchase time over all statuses. Null IDs form one group."""
    return orders.groupBy(customer_col).agg(F.max(time_col).alias(LAST_ORDER_DATE))


def build_processed(raw_dfs: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Build all ten processed tables from the raw tables, both keyed by table name."""
    cleaned_dfs = {
        spec.name: clean(raw_dfs[spec.name], spec) for spec in tables.EXPORT_TABLES
    }
    return cleaned_dfs | {
        LAST_ORDER_DATE: last_order_dates(cleaned_dfs[tables.ORDERS.name])
    }


@dataclass(frozen=True)
class StarTable:
    """A fact or dimension table definition. All rows of its processed table are preserved.

    Attributes:
        source: the source export table.
        columns: the output columns, in order.
        flags: maps each added 0/1 flag to the column it checks for a non-null value.
        aggregate: the processed table to build from, if not the cleaned source table.
    """

    name: str
    source: TableSpec
    columns: tuple[str, ...]
    flags: Mapping[str, str] = field(default_factory=dict)
    aggregate: str | None = None

    @property
    def processed_table(self) -> str:
        return self.aggregate or self.source.name

    def with_flags(self, processed_df: DataFrame) -> DataFrame:
        """Append the flag columns, preserving any columns that are not in the star schema."""
        return processed_df.withColumns(
            {flag: not_null_flag(column) for flag, column in self.flags.items()}
        )

    def build(self, processed_df: DataFrame) -> DataFrame:
        return self.with_flags(processed_df).select(*self.columns)


FACT_ORDERS = StarTable(
    "fact_orders",
    tables.ORDERS,
    (*tables.ORDERS.columns, "is_delivered"),
    flags={"is_delivered": "order_delivered_customer_date"},
)
FACT_ORDER_ITEMS = StarTable(
    "fact_order_items", tables.ORDER_ITEMS, (*tables.ORDER_ITEMS.columns,)
)
FACT_PAYMENTS = StarTable("fact_payments", tables.PAYMENTS, (*tables.PAYMENTS.columns,))
FACT_REVIEWS = StarTable(
    "fact_reviews",
    tables.REVIEWS,
    (
        "review_id",
        "order_id",
        "has_review",
        "review_score",
        "review_comment_title",
        "review_comment_message",
        "review_creation_date",
        "review_answer_timestamp",
    ),
    flags={"has_review": "review_comment_message"},
)
DIM_CUSTOMERS = StarTable(
    "dim_customers", tables.CUSTOMERS, (*tables.CUSTOMERS.columns,)
)
DIM_PRODUCTS = StarTable("dim_products", tables.PRODUCTS, (*tables.PRODUCTS.columns,))
DIM_SELLERS = StarTable("dim_sellers", tables.SELLERS, (*tables.SELLERS.columns,))
DIM_GEOLOCATION = StarTable(
    "dim_geolocation", tables.GEOLOCATION, (*tables.GEOLOCATION.columns,)
)
DIM_LAST_ORDER_DATE = StarTable(
    "dim_last_order_date",
    tables.ORDERS,
    ("customer_id", LAST_ORDER_DATE),
    aggregate=LAST_ORDER_DATE,
)

STAR_TABLES = (
    FACT_ORDERS,
    FACT_ORDER_ITEMS,
    FACT_PAYMENTS,
    FACT_REVIEWS,
    DIM_CUSTOMERS,
    DIM_PRODUCTS,
    DIM_SELLERS,
    DIM_GEOLOCATION,
    DIM_LAST_ORDER_DATE,
)


def build_star(processed_dfs: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Build all nine star schema tables from the processed tables, both keyed by table name."""
    return {
        table.name: table.build(processed_dfs[table.processed_table])
        for table in STAR_TABLES
    }
