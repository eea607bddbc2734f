"""Validate and repair the sales amount, quantity and price of an order line.

The amount should equal quantity times price. The price takes precedence: it is only derived from
the amount when it is missing.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesmart.functions.numbers import divide_rounded


class LineMeasures:
    """The raw measures of an order line, widened to 64 bits to avoid multiplication overflow."""

    def __init__(
        self,
        sales: str = "sls_sales",
        quantity: str = "sls_quantity",
        price: str = "sls_price",
    ) -> None:
        self.sales = F.col(sales).cast("long")
        self.quantity = F.col(quantity).cast("long")
        self.price = F.col(price).cast("long")

    def expected_sales(self) -> Column:
        """Return quantity times price, preserving the source signs."""
        return self.quantity * self.price

    def is_faulty(self) -> Column:
        """Check whether any measure is null or non-positive, or the three are inconsistent."""
        is_valid = (
            (self.quantity > 0)
            & (self.price > 0)
            & (self.sales == self.expected_sales())
        )
        return ~F.coalesce(is_valid, F.lit(False))

    def exact_price(self) -> Column:
        """Return the absolute price, or amount divided by quantity if the price is null or 0."""
        # Adding 0.0 normalizes the -0.0 produced by a zero amount and a negative quantity.
        return self._price_or(F.try_divide(self.sales, self.quantity) + 0.0)

    def repaired_price(self) -> Column:
        """Return the exact price as an integer, rounding half away from zero."""
        return self._price_or(divide_rounded(self.sales, self.quantity))

    def repaired_sales(self) -> Column:
        """Return quantity times the absolute exact price, falling back to a positive raw amount.

        When the price is derived, the quantity cancels out except for its sign, so the amount
        remains an integer.
        """
        return (
            F.when(
                (self.price != 0) & self.quantity.isNotNull(),
                self.quantity * F.abs(self.price),
            )
            .when(self.quantity > 0, F.abs(self.sales))
            .when(self.quantity < 0, -F.abs(self.sales))
            .when(self.sales > 0, self.sales)
        )

    def _price_or(self, derived_price: Column) -> Column:
        return F.when(self.price != 0, F.abs(self.price)).otherwise(derived_price)
