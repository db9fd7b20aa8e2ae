"""Every analysis run over a folder of Parquet tables.

Each function takes ``(spark, base)``, where ``base`` holds ``<table>.parquet`` for the
tables ``shop_orders``, ``order_items``, ``products``, ``categories``, ``customers``,
``crime_lines`` and ``text_lines``, and returns the lazy result DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.plans import baskets, customers, incidents, patterns, retail, text
from quarry.sources import incidents as incident_lines
from quarry.sources.tables import read_table


def _orders(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "shop_orders")


def _items(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "order_items")


def _products(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "products")


def _categories(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "categories")


def _customers(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "customers")


def _crime_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "crime_lines")


def _text_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "text_lines")


# Retail -------------------------------------------------------------------------------


def daily_revenue_complete(spark: SparkSession, base: str) -> DataFrame:
    return retail.daily_revenue_complete(_orders(spark, base), _items(spark, base))


def daily_revenue_all(spark: SparkSession, base: str) -> DataFrame:
    return retail.daily_revenue_all(_orders(spark, base), _items(spark, base))


def daily_product_revenue(spark: SparkSession, base: str) -> DataFrame:
    return retail.daily_product_revenue(_orders(spark, base), _items(spark, base), _products(spark, base))


def inactive_customers(spark: SparkSession, base: str) -> DataFrame:
    return retail.inactive_customers(_customers(spark, base), _orders(spark, base))


def inactive_customers_since(spark: SparkSession, base: str) -> DataFrame:
    return retail.inactive_customers_since(_customers(spark, base), _orders(spark, base))


def dedupe_orders(spark: SparkSession, base: str) -> DataFrame:
    return retail.dedupe_orders(_orders(spark, base))


def duplicate_orders(spark: SparkSession, base: str) -> DataFrame:
    return retail.duplicate_orders(_orders(spark, base))


def orphan_order_items(spark: SparkSession, base: str) -> DataFrame:
    return retail.orphan_order_items(_items(spark, base), _orders(spark, base))


def daily_revenue_by_status(spark: SparkSession, base: str) -> DataFrame:
    return retail.daily_revenue_by_status(_orders(spark, base), _items(spark, base))


def product_revenue_by_id(spark: SparkSession, base: str) -> DataFrame:
    return retail.product_revenue_by_id(_orders(spark, base), _items(spark, base), _products(spark, base))


def top_n_products_daily(spark: SparkSession, base: str) -> DataFrame:
    return retail.top_n_products_daily(_orders(spark, base), _items(spark, base))


def category_revenue_monthly(spark: SparkSession, base: str) -> DataFrame:
    return retail.category_revenue_monthly(
        _orders(spark, base), _items(spark, base), _products(spark, base), _categories(spark, base)
    )


def department_revenue(spark: SparkSession, base: str) -> DataFrame:
    return retail.department_revenue(
        _orders(spark, base), _items(spark, base), _products(spark, base), _categories(spark, base)
    )


def customer_lifetime_value(spark: SparkSession, base: str) -> DataFrame:
    return retail.customer_lifetime_value(_customers(spark, base), _orders(spark, base), _items(spark, base))


def orders_without_items(spark: SparkSession, base: str) -> DataFrame:
    return retail.orders_without_items(_orders(spark, base), _items(spark, base))


def unknown_product_items(spark: SparkSession, base: str) -> DataFrame:
    return retail.unknown_product_items(_items(spark, base), _products(spark, base))


def subtotal_mismatches(spark: SparkSession, base: str) -> DataFrame:
    return retail.subtotal_mismatches(_items(spark, base))


def daily_order_counts_by_status(spark: SparkSession, base: str) -> DataFrame:
    return retail.daily_order_counts_by_status(_orders(spark, base))


def monthly_revenue(spark: SparkSession, base: str) -> DataFrame:
    return retail.monthly_revenue(_orders(spark, base), _items(spark, base))


def revenue_by_customer_state(spark: SparkSession, base: str) -> DataFrame:
    return retail.revenue_by_customer_state(_orders(spark, base), _items(spark, base), _customers(spark, base))


def order_status_totals(spark: SparkSession, base: str) -> DataFrame:
    return retail.order_status_totals(_orders(spark, base))


def duplicate_customers(spark: SparkSession, base: str) -> DataFrame:
    return retail.duplicate_customers(_customers(spark, base))


def customer_identity_groups(spark: SparkSession, base: str) -> DataFrame:
    return retail.customer_identity_groups(_customers(spark, base))


def distinct_customers_daily_approx(spark: SparkSession, base: str) -> DataFrame:
    return retail.distinct_customers_daily_approx(_orders(spark, base))


def monthly_new_customers(spark: SparkSession, base: str) -> DataFrame:
    return retail.monthly_new_customers(_orders(spark, base))


def order_value_quantiles_approx(spark: SparkSession, base: str) -> DataFrame:
    return retail.order_value_quantiles_approx(_orders(spark, base), _items(spark, base))


def product_name_collisions(spark: SparkSession, base: str) -> DataFrame:
    return retail.product_name_collisions(_products(spark, base))


def products_bought_together(spark: SparkSession, base: str) -> DataFrame:
    return baskets.products_bought_together(_orders(spark, base), _items(spark, base))


def product_recommendations(spark: SparkSession, base: str) -> DataFrame:
    return baskets.product_recommendations(_orders(spark, base), _items(spark, base), _products(spark, base))


def customer_rfm_scores(spark: SparkSession, base: str) -> DataFrame:
    return customers.customer_rfm_scores(_orders(spark, base), _items(spark, base))


def repeat_purchase_rate(spark: SparkSession, base: str) -> DataFrame:
    return customers.repeat_purchase_rate(_orders(spark, base))


def rolling_active_customers(spark: SparkSession, base: str) -> DataFrame:
    return customers.rolling_active_customers(_orders(spark, base))


def misspelled_customers(spark: SparkSession, base: str) -> DataFrame:
    return customers.misspelled_customers(_customers(spark, base))


# Incidents ----------------------------------------------------------------------------


def monthly_crime_counts(spark: SparkSession, base: str) -> DataFrame:
    return incidents.monthly_crime_counts(_crime_lines(spark, base))


def top_crime_types_ranked(spark: SparkSession, base: str) -> DataFrame:
    return incidents.top_crime_types_ranked(_crime_lines(spark, base))


def top_crime_types_limit(spark: SparkSession, base: str) -> DataFrame:
    return incidents.top_crime_types_limit(_crime_lines(spark, base))


def crime_lines_parse(spark: SparkSession, base: str) -> DataFrame:
    return incident_lines.typed_records(_crime_lines(spark, base))


def crime_line_rejects(spark: SparkSession, base: str) -> DataFrame:
    return incident_lines.rejected_lines(_crime_lines(spark, base))


def crime_header_drop_exact(spark: SparkSession, base: str) -> DataFrame:
    return incident_lines.drop_header_exact(_crime_lines(spark, base)).select("src_file", "line_no", "line")


def crime_header_drop_prefix(spark: SparkSession, base: str) -> DataFrame:
    return incident_lines.drop_header_prefix(_crime_lines(spark, base)).select("src_file", "line_no", "line")


def latest_crime_records(spark: SparkSession, base: str) -> DataFrame:
    return incidents.latest_crime_records(_crime_lines(spark, base))


def monthly_crime_counts_by_location(spark: SparkSession, base: str) -> DataFrame:
    return incidents.monthly_crime_counts_by_location(_crime_lines(spark, base))


def crime_type_location_counts(spark: SparkSession, base: str) -> DataFrame:
    return incidents.crime_type_location_counts(_crime_lines(spark, base))


def top_crime_types_per_location(spark: SparkSession, base: str) -> DataFrame:
    return incidents.top_crime_types_per_location(_crime_lines(spark, base))


def yearly_crime_counts(spark: SparkSession, base: str) -> DataFrame:
    return incidents.yearly_crime_counts(_crime_lines(spark, base))


def arrest_counts_by_type(spark: SparkSession, base: str) -> DataFrame:
    return incidents.arrest_counts_by_type(_crime_lines(spark, base))


def crime_counts_by_district_month(spark: SparkSession, base: str) -> DataFrame:
    return incidents.crime_counts_by_district_month(_crime_lines(spark, base))


def crime_daily_counts(spark: SparkSession, base: str) -> DataFrame:
    return incidents.crime_daily_counts(_crime_lines(spark, base))


def crime_hour_counts(spark: SparkSession, base: str) -> DataFrame:
    return incidents.crime_hour_counts(_crime_lines(spark, base))


def crime_type_counts_normalized(spark: SparkSession, base: str) -> DataFrame:
    return incidents.crime_type_counts_normalized(_crime_lines(spark, base))


def crime_field_completeness(spark: SparkSession, base: str) -> DataFrame:
    return incidents.crime_field_completeness(_crime_lines(spark, base))


def late_crime_updates(spark: SparkSession, base: str) -> DataFrame:
    return incidents.late_crime_updates(_crime_lines(spark, base))


def domestic_crime_monthly(spark: SparkSession, base: str) -> DataFrame:
    return incidents.domestic_crime_monthly(_crime_lines(spark, base))


def crime_description_counts(spark: SparkSession, base: str) -> DataFrame:
    return incidents.crime_description_counts(_crime_lines(spark, base))


def top_crime_blocks(spark: SparkSession, base: str) -> DataFrame:
    return incidents.top_crime_blocks(_crime_lines(spark, base))


def incident_reclassifications(spark: SparkSession, base: str) -> DataFrame:
    return incidents.incident_reclassifications(_crime_lines(spark, base))


def near_repeat_incidents(spark: SparkSession, base: str) -> DataFrame:
    return patterns.near_repeat_incidents(_crime_lines(spark, base))


def incident_hotspots(spark: SparkSession, base: str) -> DataFrame:
    return patterns.incident_hotspots(_crime_lines(spark, base))


def incident_surges(spark: SparkSession, base: str) -> DataFrame:
    return patterns.incident_surges(_crime_lines(spark, base))


# Text ---------------------------------------------------------------------------------


def word_count(spark: SparkSession, base: str) -> DataFrame:
    return text.word_count(_text_lines(spark, base))


def word_count_normalized(spark: SparkSession, base: str) -> DataFrame:
    return text.word_count_normalized(_text_lines(spark, base))


def top_words(spark: SparkSession, base: str) -> DataFrame:
    return text.top_words(_text_lines(spark, base))


def word_count_per_file(spark: SparkSession, base: str) -> DataFrame:
    return text.word_count_per_file(_text_lines(spark, base))


def word_file_frequency(spark: SparkSession, base: str) -> DataFrame:
    return text.word_file_frequency(_text_lines(spark, base))


def line_stats_per_file(spark: SparkSession, base: str) -> DataFrame:
    return text.line_stats_per_file(_text_lines(spark, base))


def distinct_words_approx(spark: SparkSession, base: str) -> DataFrame:
    return text.distinct_words_approx(_text_lines(spark, base))


def top_words_approx(spark: SparkSession, base: str) -> DataFrame:
    return text.top_words_approx(_text_lines(spark, base))


def file_keywords(spark: SparkSession, base: str) -> DataFrame:
    return text.file_keywords(_text_lines(spark, base))
