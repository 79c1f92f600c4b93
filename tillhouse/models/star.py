"""Read interfaces for the star schema, either stored in the gold layer or derived from silver on the fly.

Besides the four models, both implementations expose these views of the fact table:

* `sales_lines`: line-level sales, not guaranteed to include the payment columns.
* `order_sales`: sales aggregated by order.
* `order_sums`: `order_sales` without the dimension keys.
* `paid_order_sales`: `order_sales` with the payment columns.
* `product_sales`: sales aggregated by order and product attributes.

Tables are loaded lazily on first access.
"""

from collections.abc import Callable
from functools import cache, partial

from pyspark.sql import DataFrame

from tillhouse.functions.keys import surrogate_key
from tillhouse.models import gold
from tillhouse.operators.joins import lookup_join
from tillhouse.shop import CUSTOMERS, ORDER_ITEMS, ORDERS, PAYMENTS, PRODUCTS, Entity
from tillhouse.storage.lakehouse import GOLD, Lakehouse


class DerivedStar:
    """The star schema as queries over the silver model of each entity."""

    def __init__(
        self,
        load_silver: Callable[[Entity], DataFrame],
        key: gold.KeyResolver = surrogate_key,
    ):
        self._silver = cache(load_silver)
        self._key = key

    @property
    def dim_customer(self) -> DataFrame:
        return gold.dim_customer(self._silver(CUSTOMERS), key=self._key)

    @property
    def dim_product(self) -> DataFrame:
        return gold.dim_product(self._silver(PRODUCTS), key=self._key)

    @property
    def dim_date(self) -> DataFrame:
        return gold.dim_date(self._silver(ORDERS))

    @property
    def fact_sales(self) -> DataFrame:
        return gold.fact_sales(
            self._silver(ORDER_ITEMS),
            self._silver(ORDERS),
            self._silver(PAYMENTS),
            key=self._key,
        )

    @property
    def sales_lines(self) -> DataFrame:
        return gold.sales_lines(
            self._silver(ORDER_ITEMS), self._silver(ORDERS), key=self._key
        )

    @property
    def order_sales(self) -> DataFrame:
        return gold.order_sales(
            self._silver(ORDER_ITEMS), self._silver(ORDERS), key=self._key
        )

    @property
    def order_sums(self) -> DataFrame:
        return self.order_sales.drop("customer_key", "date_key")

    @property
    def paid_order_sales(self) -> DataFrame:
        return gold.join_payments(self.order_sales, self._silver(PAYMENTS))

    def product_sales(self, *attributes: str) -> DataFrame:
        return gold.product_sales(
            self._silver(ORDER_ITEMS),
            self._silver(ORDERS),
            self.dim_product,
            *attributes
        )


class StoredStar:
    """The star schema in the gold layer of a lakehouse."""

    def __init__(self, lakehouse: Lakehouse):
        self._gold = cache(partial(lakehouse.scan_table, GOLD))

    @property
    def dim_customer(self) -> DataFrame:
        return self._gold("dim_customer")

    @property
    def dim_product(self) -> DataFrame:
        return self._gold("dim_product")

    @property
    def dim_date(self) -> DataFrame:
        return self._gold("dim_date")

    @property
    def fact_sales(self) -> DataFrame:
        return self._gold("fact_sales")

    sales_lines = fact_sales

    @property
    def order_sales(self) -> DataFrame:
        return gold.aggregate_lines_by_order(
            self.fact_sales, "customer_key", "date_key"
        )

    @property
    def order_sums(self) -> DataFrame:
        return gold.aggregate_lines_by_order(self.fact_sales)

    @property
    def paid_order_sales(self) -> DataFrame:
        return gold.aggregate_lines_by_order(
            self.fact_sales,
            "customer_key",
            "date_key",
            "payment_method",
            "payment_status",
        )

    def product_sales(self, *attributes: str) -> DataFrame:
        return gold.aggregate_lines_by_order(
            lookup_join(self.fact_sales, self.dim_product, "product_key"),
            "date_key",
            *attributes
        )


Star = DerivedStar | StoredStar
