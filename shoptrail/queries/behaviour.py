"""Queries on sessions, pages, products, campaign attribution and traffic anomalies."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.plans import attribution, navigation, products, sessions, traffic
from shoptrail.sources.messages import MessageTables


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's duration, event counts, entry and exit pages, orders and revenue."""
    tables = MessageTables(spark, data_dir)
    return sessions.session_summary(tables.events, tables.orders)


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily sessions reaching each funnel step: product view, cart, checkout and order."""
    tables = MessageTables(spark, data_dir)
    return sessions.purchase_funnel(tables.tracks, tables.orders)


def landing_page_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the session count, bounce rate and conversion rate per landing page."""
    tables = MessageTables(spark, data_dir)
    return sessions.landing_page_conversion(tables.pages, tables.orders)


def search_term_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the search-to-order conversion rate per search term."""
    tables = MessageTables(spark, data_dir)
    return sessions.search_term_conversion(tables.tracks, tables.orders)


def top_pages_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most viewed pages per day."""
    return navigation.top_pages_daily(MessageTables(spark, data_dir).pages)


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate visitors' page-to-page transitions."""
    return navigation.page_transitions(MessageTables(spark, data_dir).pages)


def page_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank pages by PageRank over the navigation graph."""
    return navigation.page_importance(MessageTables(spark, data_dir).pages)


def product_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions reaching the view, cart and order steps for each product."""
    tables = MessageTables(spark, data_dir)
    return products.product_funnel(tables.tracks, tables.orders)


def products_viewed_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs viewed in the same sessions, with their lift."""
    return products.viewed_together(MessageTables(spark, data_dir).tracks)


def frequent_event_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sequences of two to four actions that occur in at least 1% of sessions."""
    return products.frequent_action_sequences(MessageTables(spark, data_dir).tracks)


def first_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute users and their subsequent revenue to their first campaign source."""
    tables = MessageTables(spark, data_dir)
    return attribution.attribute_first_touch(tables.pages, tables.orders)


def last_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each order to the buyer's last campaign touchpoint in the preceding week."""
    tables = MessageTables(spark, data_dir)
    return attribution.attribute_last_touch(tables.pages, tables.orders)


def linear_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split orders and revenue equally across the preceding week's touchpoints, by campaign source."""
    tables = MessageTables(spark, data_dir)
    return attribution.attribute_linear(tables.pages, tables.orders)


def markov_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each campaign source's removal effect on the probability of a first order."""
    tables = MessageTables(spark, data_dir)
    return attribution.attribute_markov(tables.pages, tables.orders)


def burst_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find devices with 30 or more page views within a minute."""
    return traffic.burst_visitors(MessageTables(spark, data_dir).pages)


def hourly_traffic_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each hour's event count against the same hour over the previous two weeks."""
    return traffic.hourly_anomalies(MessageTables(spark, data_dir).events)
