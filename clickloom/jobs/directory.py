"""Streaming job registry and query discovery, for looking up jobs by name."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from clickloom import jobs
from clickloom.jobs.behavior import items, visitors
from clickloom.jobs.logs import web_log
from clickloom.jobs.marketing import ad_clicks, app_events
from clickloom.jobs.payments import orders, receipts
from clickloom.jobs.risk import logins
from clickloom.jobs.sensors import alerts, readings
from clickloom.jobs.words import counts, recent

Query = Callable[[SparkSession, str], DataFrame]

# Placeholder table name for jobs that read raw text lines.
LINES = "lines"

# Streaming jobs that need only inputs and simple parameters, as name -> (start function, input tables).
STREAMING_JOBS = {
    "hot_items": (items.start_hot_items, ["user_behavior"]),
    "page_views": (visitors.start_page_views, ["user_behavior"]),
    "unique_visitors": (visitors.start_unique_visitors, ["user_behavior"]),
    "bitmap_visitors": (visitors.start_bitmap_visitors, ["user_behavior"]),
    "hot_urls": (web_log.start_hot_urls, [LINES]),
    "blacklist_filter": (web_log.start_blacklist_filter, [LINES]),
    "marketing_total": (app_events.start_total, ["marketing_events"]),
    "marketing_by_channel": (app_events.start_by_channel, ["marketing_events"]),
    "click_screening": (ad_clicks.start_click_screening, ["ad_clicks"]),
    "clicks_by_province": (ad_clicks.start_by_province, ["ad_clicks"]),
    "login_failures": (logins.start_failure_alerts, ["login_events"]),
    "order_timeouts": (orders.start_order_timeouts, ["order_events"]),
    "order_statuses": (orders.start_order_statuses, ["order_events"]),
    "receipt_join": (receipts.start_receipt_join, ["order_events", "receipts"]),
    "reconciliation": (receipts.start_reconciliation, ["order_events", "receipts"]),
    "rising_temperatures": (alerts.start_rising_alerts, ["sensor_readings"]),
    "temperature_jumps": (alerts.start_jump_alerts, ["sensor_readings"]),
    "freezing_temperatures": (alerts.start_freezing_alerts, ["sensor_readings"]),
    "sensor_statuses": (alerts.start_statuses, ["sensor_readings"]),
    "min_temperatures": (readings.start_min_temperatures, ["sensor_readings"]),
    "temperature_trends": (readings.start_trends, ["sensor_readings"]),
    "search_words": (recent.start_recent_search_words, ["visit_actions"]),
    "recent_words": (recent.start_recently_arrived_words, [LINES]),
    "word_totals": (counts.start_running_counts, [LINES]),
}


def discover_queries() -> dict[str, Query]:
    """Return the queries from all job subpackages, keyed by name."""
    packages = (
        module_info.name
        for module_info in pkgutil.iter_modules(jobs.__path__)
        if module_info.ispkg
    )
    modules = (
        import_module(f"{jobs.__name__}.{package}.queries") for package in packages
    )
    return {
        name: query
        for module in modules
        for name, query in get_module_queries(module).items()
    }


def get_module_queries(module: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in a ``queries`` module."""
    functions = inspect.getmembers(module, inspect.isfunction)
    return {
        name: func
        for name, func in functions
        if func.__module__ == module.__name__ and name[0] != "_"
    }
