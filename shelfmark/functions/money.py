"""Price calculation and cost parsing."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, greatest, lit, when

from shelfmark.functions.draws import draw
from shelfmark.schemas import MONEY_TYPE, MONEY_TOTAL_TYPE

CENT = Decimal("0.01")

# The strikethrough list price is 1.2 times the sale price plus 1 to 5 dollars.
LIST_PRICE_FACTOR = Decimal("1.2")
LIST_PRICE_EXTRA_CENTS = range(100, 501)


def round_to_cents(amount: Column) -> Column:
    """Round a double's exact binary value to cents using half-even rounding; null if it overflows ``MONEY_TYPE``.

    ``round`` and ``bround`` use the shortest decimal representation, so they treat some values as ties that are not.
    ``format_number`` avoids this.
    """
    return call_function("format_number", amount, lit("0.00")).try_cast(MONEY_TYPE)


def compute_sale_price(cost: Column, rate: Column, margin: Column) -> Column:
    """Return the greater of ``rate * cost`` and ``cost + margin``.

    A cost of null (never crawled) or 0 (unavailable) is passed through unchanged.
    """
    amount = cost.cast("double")
    return when(cost == 0, cost).otherwise(
        round_to_cents(greatest(amount * rate, amount + margin))
    )


def compare_at_price(price: Column, variant_id: Column) -> Column:
    """Compute the list price for a sale price, including an extra amount derived from the variant id."""
    extra_cents = (
        draw("list price", variant_id, len(LIST_PRICE_EXTRA_CENTS))
        + LIST_PRICE_EXTRA_CENTS.start
    )
    return (price * LIST_PRICE_FACTOR + extra_cents * CENT).try_cast(MONEY_TYPE)


def is_valid_cost(raw_cost: Column) -> Column:
    """Check whether a crawled cost is a plain amount or an unavailability marker (null, blank or 'None')."""
    return raw_cost.isNull() | raw_cost.rlike(
        r"\A *+(?:None|-?[0-9]{1,8}(?:\.[0-9]{1,2})?)? *\z"
    )


def parse_cost(raw_cost: Column) -> Column:
    """Cast a string that passes ``is_valid_cost`` to ``MONEY_TYPE``, using 0 if the book is unavailable."""
    return coalesce(
        when(raw_cost != "None", raw_cost.try_cast(MONEY_TYPE)), lit(0).cast(MONEY_TYPE)
    )


def sum_money(amount: Column) -> Column:
    """Return the exact sum of a group's amounts, or 0 if it has none."""
    return coalesce(F.sum(amount), lit(0)).cast(MONEY_TOTAL_TYPE)
