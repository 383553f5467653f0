"""Identity resolution: group the accounts that belong to the same customer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from starcart import tables
from starcart.functions.casts import not_null_flag
from starcart.operators.components import connected_components
from starcart.operators.joins import lookup_join
from starcart.shop import CUSTOMER_UNIQUE_ID, Shop
from starcart.sources.scratch import materialize


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts that are transitively linked by shared person ids.

    A group's id is its minimum account id. Connected components run on person ids, so only the few
    accounts with several person ids add edges. Such an account links each of them to its minimum
    person id, so n persons produce n - 1 edges rather than all pairs.
    """
    customers = (
        Shop(spark, data_dir)
        .cleaned(tables.CUSTOMERS)
        .select("customer_id", CUSTOMER_UNIQUE_ID)
    )
    accounts = materialize(
        customers.groupBy("customer_id").agg(
            F.min(CUSTOMER_UNIQUE_ID).alias("node"),
            (F.min(CUSTOMER_UNIQUE_ID) < F.max(CUSTOMER_UNIQUE_ID)).alias("is_shared"),
        )
    )
    edges = lookup_join(customers, accounts.filter("is_shared"), "customer_id", "inner")
    components = materialize(
        connected_components(edges.select(CUSTOMER_UNIQUE_ID, "node"))
    )

    # An account without a person id has a null component, so it becomes a singleton group.
    members = lookup_join(accounts, components, "node").select(
        "customer_id", coalesce("component", "node").alias("component")
    )
    groups = (
        members.groupBy("component")
        .agg(F.min("customer_id").alias("least"), count("*").alias("accounts"))
        .join(
            components.groupBy("component").agg(count("*").alias("persons")),
            "component",
            "left",
        )
    )
    return lookup_join(members, groups, "component").select(
        "customer_id",
        coalesce("least", "customer_id").alias("group_id"),
        coalesce("accounts", lit(1)).alias("account_count"),
        coalesce("persons", not_null_flag("component")).alias("person_count"),
    )
