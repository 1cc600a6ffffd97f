"""Declared schemas of the raw restaurant and delivery tables.

Every column is nullable in storage; which ones are promised to be filled is a
property of the data checked by the loaders, not of the schema.
"""

from __future__ import annotations

from pyspark.sql import types as T

_STR = T.StringType()
_LONG = T.LongType()
_INT = T.IntegerType()
_DATE = T.DateType()
_TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RESTAURANT_SALES = _schema(("customer_id", _STR), ("order_date", _DATE), ("product_id", _LONG))
LOYALTY_MEMBERS = _schema(("customer_id", _STR), ("join_date", _DATE))
MENU = _schema(("product_id", _LONG), ("product_name", _STR), ("price", _INT))

CUSTOMER_ORDERS = _schema(
    ("order_id", _LONG),
    ("customer_id", _LONG),
    ("pizza_id", _INT),
    ("exclusions", _STR),
    ("extras", _STR),
    ("order_time", _TS),
)
RUNNER_ORDERS = _schema(
    ("order_id", _LONG),
    ("runner_id", _LONG),
    ("pickup_time", _STR),
    ("distance", _STR),
    ("duration", _STR),
    ("cancellation", _STR),
)
# What the ordering app knew about an order when it was sent to a courier.
DISPATCH_CONTEXT = _schema(
    ("order_id", _LONG),
    ("quoted_minutes", _INT),
    ("waiting_orders", _INT),
    ("payment", _STR),
    ("known_address", T.BooleanType()),
)
RUNNERS = _schema(("runner_id", _LONG), ("registration_date", _DATE))
PIZZA_NAMES = _schema(("pizza_id", _INT), ("pizza_name", _STR))
PIZZA_RECIPES = _schema(("pizza_id", _INT), ("toppings", _STR))
PIZZA_TOPPINGS = _schema(("topping_id", _INT), ("topping_name", _STR))

# Typed dispatch rows, one per order, as produced by cleaning the courier app's text.
DISPATCH = _schema(
    ("order_id", _LONG),
    ("runner_id", _LONG),
    ("pickup_time", _TS),
    ("distance_km", T.DoubleType()),
    ("duration_min", _INT),
    ("cancelled", T.BooleanType()),
)

RAW_TABLES: dict[str, T.StructType] = {
    "restaurant_sales": RESTAURANT_SALES,
    "loyalty_members": LOYALTY_MEMBERS,
    "menu": MENU,
    "customer_orders": CUSTOMER_ORDERS,
    "runner_orders": RUNNER_ORDERS,
    "dispatch_context": DISPATCH_CONTEXT,
    "runners": RUNNERS,
    "pizza_names": PIZZA_NAMES,
    "pizza_recipes": PIZZA_RECIPES,
    "pizza_toppings": PIZZA_TOPPINGS,
}
