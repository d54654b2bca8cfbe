"""Generate synthetic extracts of any size for demos and load tests.

Every value is derived from a hash of the seed and row ID. The output is therefore independent of partitioning,
and an order's customer ID or a line item's product price can be computed without a join.
"""

from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    date_sub,
    explode,
    get,
    lit,
    md5,
    pmod,
    regexp_replace,
    sequence,
    timestamp_add,
    xxhash64,
)

from ordermart.functions.dates import SECONDS_PER_DAY
from ordermart.schemas import CANCELLED, COMPLETED, RETURNED, Extract

# Product categories in the demo catalogue.
CATEGORIES = (
    "Electronics",
    "Home & Kitchen",
    "Apparel",
    "Books",
    "Sports",
    "Toys",
    "Beauty",
)

# Percentage of orders in each status.
STATUS_SHARES = {COMPLETED: 88, CANCELLED: 7, RETURNED: 5}

# Inclusive ranges for generated values.
SIGNUP_AGE_DAYS = (1, 3 * 365)
ORDER_AGE_DAYS = (0, 90)
PRICE_CENTS = (500, 50_000)
LINES_PER_ORDER = (1, 5)
QUANTITY = (1, 4)

_FIRST_NAMES = (
    "Ada",
    "Bruno",
    "Chiara",
    "Dev",
    "Elif",
    "Femi",
    "Greta",
    "Hiro",
    "Ines",
    "Jonas",
    "Kira",
    "Luis",
)
_LAST_NAMES = (
    "Abara",
    "Berg",
    "Costa",
    "Dubois",
    "Evans",
    "Fischer",
    "Gupta",
    "Haddad",
    "Ito",
    "Novak",
    "Silva",
)
_COUNTRIES = (
    "Brazil",
    "Canada",
    "France",
    "Germany",
    "India",
    "Japan",
    "Kenya",
    "Mexico",
    "Norway",
    "Spain",
)
_ADJECTIVES = (
    "Amber",
    "Bold",
    "Classic",
    "Compact",
    "Everyday",
    "Gentle",
    "Modern",
    "Rustic",
    "Sleek",
    "Solid",
)
_NOUNS = (
    "Backpack",
    "Brush",
    "Jacket",
    "Kettle",
    "Lamp",
    "Notebook",
    "Puzzle",
    "Racket",
    "Speaker",
    "Towel",
)


@dataclass(frozen=True)
class SyntheticShop:
    """A seeded generator of shop data with unique primary keys and referential integrity."""

    num_customers: int = 500
    num_products: int = 200
    num_orders: int = 5_000
    seed: int = 0
    today: date = field(default_factory=date.today)

    def __post_init__(self):
        if min(self.num_customers, self.num_products) < 1 or self.num_orders < 0:
            raise ValueError(
                "A shop needs at least one customer and one product, and no negative number of orders"
            )

    def extract(self, spark: SparkSession) -> Extract:
        """Generate all four datasets as an ``Extract``."""
        return Extract(
            self.customers(spark),
            self.products(spark),
            self.orders(spark),
            self.order_items(spark),
        )

    def customers(self, spark: SparkSession) -> DataFrame:
        """Generate customers with unique emails and signup dates in the last three years."""
        row_id = col("id")
        first_name = self._pick("first name", _FIRST_NAMES, row_id)
        last_name = self._pick("last name", _LAST_NAMES, row_id)
        signup_age_days = self._draw("signup", SIGNUP_AGE_DAYS, row_id).cast("int")
        return spark.range(self.num_customers).select(
            self._uuid("customer", row_id).alias("customer_id"),
            first_name.alias("first_name"),
            last_name.alias("last_name"),
            F.lower(
                concat(
                    concat_ws(".", first_name, last_name, row_id), lit("@example.com")
                )
            ).alias("email"),
            self._pick("country", _COUNTRIES, row_id).alias("country"),
            date_sub(lit(self.today), signup_age_days).alias("signup_date"),
        )

    def products(self, spark: SparkSession) -> DataFrame:
        """Generate products with two-word names and uniformly distributed prices."""
        row_id = col("id")
        name_parts = self._pick("adjective", _ADJECTIVES, row_id), self._pick(
            "noun", _NOUNS, row_id
        )
        return spark.range(self.num_products).select(
            self._uuid("product", row_id).alias("product_id"),
            concat_ws(" ", *name_parts).alias("product_name"),
            self._pick("category", CATEGORIES, row_id).alias("category"),
            self._price(row_id).alias("unit_price"),
        )

    def orders(self, spark: SparkSession) -> DataFrame:
        """Generate orders for random customers over the last 90 days, with string timestamps as in a raw extract."""
        row_id = col("id")
        order_day = date_sub(
            lit(self.today), self._draw("order day", ORDER_AGE_DAYS, row_id).cast("int")
        )
        second_of_day = self._draw("order time", (0, SECONDS_PER_DAY - 1), row_id)
        weighted_statuses = [
            status for status, share in STATUS_SHARES.items() for _ in range(share)
        ]
        return spark.range(self.num_orders).select(
            self._uuid("order", row_id).alias("order_id"),
            self._uuid(
                "customer", self._draw("buyer", (0, self.num_customers - 1), row_id)
            ).alias("customer_id"),
            timestamp_add("SECOND", second_of_day, order_day.cast("timestamp_ntz"))
            .cast("string")
            .alias("order_date"),
            self._pick("status", tuple(weighted_statuses), row_id).alias(
                "order_status"
            ),
        )

    def order_items(self, spark: SparkSession) -> DataFrame:
        """Generate line items for each order, charged at the product's list price."""
        order_row_id = col("id")
        line_number = col("line")
        line_numbers = sequence(
            lit(1), self._draw("lines", LINES_PER_ORDER, order_row_id)
        )
        lines_df = spark.range(self.num_orders).withColumn(
            "line", explode(line_numbers)
        )
        product_row_id = self._draw(
            "line product", (0, self.num_products - 1), order_row_id, line_number
        )
        return lines_df.select(
            self._uuid("line", order_row_id, line_number).alias("order_item_id"),
            self._uuid("order", order_row_id).alias("order_id"),
            self._uuid("product", product_row_id).alias("product_id"),
            self._draw("quantity", QUANTITY, order_row_id, line_number)
            .cast("int")
            .alias("quantity"),
            self._price(product_row_id).alias("unit_price"),
        )

    def _draw(self, salt: str, bounds: tuple[int, int], *key_columns: Column) -> Column:
        lower, upper = bounds
        return (
            pmod(
                xxhash64(lit(f"{self.seed} {salt}"), *key_columns),
                lit(upper - lower + 1),
            )
            + lower
        )

    def _pick(self, salt: str, choices: tuple[str, ...], row_id: Column) -> Column:
        return get(
            lit(list(choices)),
            self._draw(salt, (0, len(choices) - 1), row_id).cast("int"),
        )

    def _price(self, product_row_id: Column) -> Column:
        return self._draw("price", PRICE_CENTS, product_row_id) / 100

    def _uuid(self, entity_type: str, *key_columns: Column) -> Column:
        digest = md5(concat_ws(" ", lit(f"{self.seed} {entity_type}"), *key_columns))
        return regexp_replace(
            digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-4$3-8$4-$5"
        )
