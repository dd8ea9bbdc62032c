"""Registry of feeds by name. Feeds that look up a dimension read it from the target warehouse's marts."""

from collections.abc import Callable

from pyspark.sql.streaming import DataStreamWriter

from staranise.plans.model import get_model_table
from staranise.storage.warehouse import Warehouse
from staranise.streaming.dimensions import flavour_history_feed, provider_feed
from staranise.streaming.feeds import Inbox
from staranise.streaming.recipes import recipe_feed
from staranise.streaming.sales import (
    daily_totals_feed,
    distinct_sales_feed,
    sales_fact_feed,
)


def _make_sales_fact_feed(warehouse: Warehouse, inbox: Inbox) -> DataStreamWriter:
    return sales_fact_feed(
        warehouse, inbox, get_model_table(warehouse, "dim_customers").read()
    )


def _make_recipe_feed(warehouse: Warehouse, inbox: Inbox) -> DataStreamWriter:
    return recipe_feed(
        warehouse, inbox, get_model_table(warehouse, "dim_ingredients").read()
    )


FEEDS: dict[str, Callable[[Warehouse, Inbox], DataStreamWriter]] = {
    "sales_fact": _make_sales_fact_feed,
    "distinct_sales": distinct_sales_feed,
    "daily_totals": daily_totals_feed,
    "providers": provider_feed,
    "flavour_history": flavour_history_feed,
    "recipes": _make_recipe_feed,
}
