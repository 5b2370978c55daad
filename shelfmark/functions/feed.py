"""Ids, availability labels and JSON entries in the shopping feed's format."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    concat,
    from_json,
    get,
    length,
    lit,
    size,
    struct,
    substr,
    substring,
    substring_index,
    to_json,
    when,
)

# Constants defined by the feed format.
CHANNEL = "online"
LANGUAGE = "en"
COUNTRY = "US"
CURRENCY = "USD"
IN_STOCK = "in stock"
OUT_OF_STOCK = "out of stock"
FREE_SHIPPING = "Free Shipping"
STANDARD_SHIPPING = "standard shipping"
VARIANT_PARAMETER = "?variant="
MAX_ADDITIONAL_IMAGES = 9
REQUEST_BATCH_SIZE = 250


def offer_id(
    product_id: Column, variant_id: Column, variant_grain: Column, offer_prefix: Column
) -> Column:
    """Build the store's offer id at variant or product grain, depending on how the store publishes."""
    variant_offer_id = concat(
        offer_prefix, product_id.cast("string"), lit("_"), variant_id.cast("string")
    )
    return when(variant_grain, variant_offer_id).otherwise(product_id.cast("string"))


def feed_id(offer_key: Column) -> Column:
    """Build the fully qualified id that identifies an offer in the feed."""
    return concat(lit(f"{CHANNEL}:{LANGUAGE}:{COUNTRY}:"), offer_key)


def extract_offer_id(feed_key: Column) -> Column:
    """Extract the offer id from a feed id."""
    return substring_index(feed_key, ":", -1)


def extract_product_id(
    feed_key: Column, variant_grain: Column, offer_prefix: Column
) -> Column:
    """Extract the product id from a feed id, or null if there is none at the position the store's id format expects."""
    prefix = feed_id(when(variant_grain, offer_prefix).otherwise(""))
    return substring_index(substr(feed_key, length(prefix) + 1), "_", 1).try_cast(
        "bigint"
    )


def build_variant_url(product_url: Column, variant_id: Column) -> Column:
    """Build the product page URL with the given variant selected."""
    return concat(product_url, lit(VARIANT_PARAMETER), variant_id.cast("string"))


def availability(in_stock: Column) -> Column:
    """Return the feed's availability label. Null is treated as out of stock."""
    return when(in_stock, IN_STOCK).otherwise(OUT_OF_STOCK)


def members(**fields: Column | str) -> Column:
    """Build a struct from columns and string literals, for serialization as a JSON object."""
    return struct(*(lit(value).alias(name) for name, value in fields.items()))


def to_json_object(**fields: Column | str) -> Column:
    """Serialize the fields as a JSON object, omitting null fields at every nesting level."""
    return to_json(members(**fields), {"ignoreNullFields": "true"})


def append_json_field(object_json: Column, name: str, value_json: Column) -> Column:
    """Append an already serialized field to a non-empty JSON object, without parsing either."""
    unclosed_json = substring(object_json, 1, length(object_json) - 1)
    return concat(unclosed_json, lit(f',"{name}":'), value_json, lit("}"))


def build_price_struct(amount: Column) -> Column:
    """Build a struct of the amount and its currency."""
    return members(value=amount, currency=CURRENCY)


def build_insert_entry(
    batch_id: Column, merchant_id: Column, product_json: Column
) -> Column:
    """Build the request entry that upserts an offer."""
    envelope = to_json_object(batchId=batch_id, merchantId=merchant_id, method="insert")
    return append_json_field(envelope, "product", product_json)


def build_inventory_entry(
    batch_id: Column,
    merchant_id: Column,
    feed_key: Column,
    price: Column,
    stock_status: Column,
) -> Column:
    """Build the request entry that updates a published offer's price and availability."""
    inventory = members(availability=stock_status, price=build_price_struct(price))
    return to_json_object(
        batchId=batch_id,
        merchantId=merchant_id,
        storeCode=CHANNEL,
        productId=feed_key,
        inventory=inventory,
    )


def build_delete_entry(
    batch_id: Column, merchant_id: Column, feed_key: Column
) -> Column:
    """Build the request entry that deletes an offer."""
    return to_json_object(
        batchId=batch_id, merchantId=merchant_id, method="delete", productId=feed_key
    )


def request_body(entries: Column) -> Column:
    """Build a batch request body from an array of JSON-serialized entries."""
    return concat(lit('{"entries":['), array_join(entries, ","), lit("]}"))


def parse_json_strict(text: Column, fields_ddl: str) -> Column:
    """Parse a JSON object into a struct of ``fields_ddl``, or null unless the entire string is valid JSON.

    On its own, ``from_json`` returns partial results for malformed input and ignores anything after the first value.
    Nesting the input in a wrapper object that must be parsed to the end detects both cases.
    """
    schema = f"body array<struct<{fields_ddl}>>, complete boolean, fault string"
    options = {
        "allowSingleQuotes": "false",
        "allowNonNumericNumbers": "false",
        "columnNameOfCorruptRecord": "fault",
    }
    parsed = from_json(
        concat(lit('{"body":['), text, lit('],"complete":true}')), schema, options
    )
    valid = F.filter(
        array(parsed), lambda x: x.complete & x.fault.isNull() & (size(x.body) == 1)
    )
    return get(get(valid, 0).body, 0)
