"""Star schema built from a directory of raw tables."""

from pyspark.sql import DataFrame

from ordermart.plans.dimensions import customer_dimension, product_dimension
from ordermart.plans.facts import (
    day_sales,
    line_sales,
    order_fact,
    order_sales,
    sales_star,
    scaled_sales,
)
from ordermart.sources.tables import ShopTables


class StarSchema(ShopTables):
    """Raw tables and the dimensions, fact table and sales views derived directly from them."""

    @property
    def dim_customer(self) -> DataFrame:
        """Cleaned customer dimension, with one row per ID."""
        return customer_dimension(self.customers)

    @property
    def dim_product(self) -> DataFrame:
        """Dimension of valid products, with one row per ID."""
        return product_dimension(self.products)

    @property
    def fact(self) -> DataFrame:
        """Fact table containing the lines of completed orders."""
        return order_fact(self.orders, self.order_items)

    @property
    def line_sales(self) -> DataFrame:
        """Fact table with each line's order day and exact amount."""
        return line_sales(self.fact)

    def scaled_sales(self, *order_columns: str) -> DataFrame:
        """Return weighted sales line quantities and amounts, with only the given order columns."""
        return scaled_sales(self.orders, self.order_items, order_columns)

    @property
    def order_sales(self) -> DataFrame:
        """Completed orders with their order day and exact amount."""
        return order_sales(self.orders, self.order_items)

    @property
    def day_sales(self) -> DataFrame:
        """Partial daily aggregates of order counts and exact amounts."""
        return day_sales(self.orders, self.order_items)

    @property
    def sales_star(self) -> DataFrame:
        """Fact table enriched with customer and product attributes."""
        return sales_star(
            self.orders, self.order_items, self.dim_customer, self.dim_product
        )
