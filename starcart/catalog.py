"""Registry of the jobs that can be run by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starcart.geo import centres, cities, distances, zones
from starcart.graph import baskets, centrality, identity
from starcart.models import (
    categories,
    clusters,
    demand,
    freight,
    recommendations,
    sentiment,
    topics,
)
from starcart.models import delivery as delivery_models
from starcart.plans import order_changes, publish, reporting
from starcart.quality import (
    anomalies,
    completeness,
    consistency,
    conversions,
    drops,
    keys,
    links,
    profile,
    typing_loss,
)
from starcart.reports import (
    customers,
    delivery,
    orders,
    products,
    reviews,
    sales,
    sellers,
    views,
)
from starcart.streaming import alerts, facts, monitors

_JOBS = (
    publish.clean_customers,
    publish.clean_geolocation,
    publish.clean_order_items,
    publish.clean_order_payments,
    publish.clean_order_reviews,
    publish.clean_orders,
    publish.clean_products,
    publish.clean_sellers,
    publish.category_translation_passthrough,
    publish.last_order_date,
    publish.fact_orders,
    publish.fact_order_items,
    publish.fact_payments,
    publish.fact_reviews,
    publish.dim_customers,
    publish.dim_products,
    publish.dim_sellers,
    publish.dim_geolocation,
    publish.dim_last_order_date,
    publish.key_presence_flag,
    reporting.conformed_dimensions,
    order_changes.orders_upsert,
    order_changes.last_order_date_upsert,
    order_changes.orders_snapshot_diff,
    order_changes.order_status_history,
    drops.csv_scan,
    drops.header_check,
    drops.ingest_manifest,
    drops.drop_changes,
    completeness.row_counts,
    completeness.schema_report,
    completeness.null_audit,
    completeness.null_audit_total,
    completeness.approx_column_cardinality,
    conversions.cast_double,
    conversions.cast_int,
    conversions.cast_timestamp,
    conversions.try_cast_int,
    conversions.try_cast_timestamp,
    typing_loss.cast_loss_report,
    typing_loss.quarantine_rejects,
    typing_loss.strict_cast_gate,
    profile.column_profile,
    keys.duplicate_key_audit,
    keys.approx_hot_keys,
    links.orphan_key_audit,
    links.repairable_links,
    consistency.order_timeline_audit,
    consistency.payment_reconciliation,
    anomalies.daily_volume_anomalies,
    anomalies.price_outliers,
    views.address_book,
    views.completed_orders,
    views.order_milestones,
    orders.order_summary,
    orders.order_lines_wide,
    orders.order_funnel,
    sales.monthly_revenue,
    sales.revenue_cube,
    sales.payment_mix,
    products.products_translated,
    products.top_products_per_category,
    products.product_abc,
    sellers.seller_scorecard,
    sellers.seller_rolling_revenue,
    sellers.payment_allocation,
    customers.customer_rfm,
    customers.cohort_retention,
    customers.last_order_per_person,
    customers.approx_buyers,
    delivery.delivery_lanes,
    delivery.approx_delivery_quantiles,
    delivery.open_order_backlog,
    reviews.latest_review_per_order,
    reviews.review_score_by_delay,
    reviews.complaint_terms,
    centres.zip_centres,
    centres.geolocation_outliers,
    cities.city_spellings,
    distances.freight_by_distance,
    distances.nearest_seller,
    zones.delivery_zones,
    identity.customer_identity_groups,
    baskets.product_pairs,
    baskets.frequent_category_sets,
    centrality.product_rank,
    delivery_models.delivery_days_model,
    delivery_models.late_delivery_model,
    freight.freight_model,
    sentiment.review_sentiment_model,
    topics.complaint_topics,
    categories.category_imputation,
    recommendations.product_recommendations,
    demand.demand_forecast,
    clusters.depot_placement,
    clusters.customer_segments,
)

# Each batch job takes a SparkSession and a data directory, followed by job-specific settings.
JOBS: dict[str, Callable[..., DataFrame]] = {job.__name__: job for job in _JOBS}

# Maps each streaming job name to its start function and the source types it reads.
STREAMS: dict[str, tuple[Callable[..., list[StreamingQuery]], list[str]]] = {
    "fact_order_items": (facts.append_order_items, ["lines"]),
    "landed_orders": (facts.append_landed_orders, ["drops"]),
    "last_order_date": (facts.track_last_order_dates, ["orders"]),
    "order_state": (facts.track_order_state, ["updates"]),
    "null_audit": (monitors.audit_updates, ["updates"]),
    "hourly_status": (monitors.count_hourly_status, ["updates"]),
    "stalled_orders": (alerts.alert_on_stalled_orders, ["updates"]),
    "bad_review_alerts": (alerts.alert_on_bad_reviews, ["orders", "reviews"]),
}
