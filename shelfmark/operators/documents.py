"""Serialize offers to the JSON documents that the feed expects."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, struct, when
from pyspark.sql.types import StructType

from shelfmark.functions import feed
from shelfmark.schemas import TABLE_SCHEMAS

MAX_TAX_ENTRIES = 10_000


@dataclass(frozen=True)
class RenderedTaxes:
    """The tax entries shared by every document, serialized to JSON once."""

    count: int
    json: str

    @classmethod
    def of(cls, tax_rates: DataFrame) -> RenderedTaxes:
        """Serialize a tax table in ``seq`` order.

        Raises:
            ValueError: the table has too many rows to embed in every document.
        """
        entry = feed.to_json_object(
            country=col("country"),
            taxShip=col("tax_ship"),
            rate=col("rate"),
            region=col("region_code"),
        )
        entries = tax_rates.orderBy("seq").select(entry).take(MAX_TAX_ENTRIES + 1)
        if len(entries) > MAX_TAX_ENTRIES:
            raise ValueError(
                f"An offer cannot carry more than {MAX_TAX_ENTRIES} tax entries."
            )
        return cls(len(entries), f"[{','.join(row[0] for row in entries)}]")

    def added_to(self, document: Column) -> Column:
        """Append the taxes to a document. They make up most of its size, so call this after the last shuffle."""
        return feed.append_json_field(document, "taxes", lit(self.json))


def with_documents(offers: DataFrame) -> DataFrame:
    """Add image links, ``shipping_label`` and the JSON ``document`` (excluding taxes) to built offers."""
    offers = offers.withColumns(
        {
            "image_link": expr("get(images, 0)"),
            "additional_image_links": expr(
                f"if(size(images) > 1, slice(images, 2, {feed.MAX_ADDITIONAL_IMAGES}), NULL)"
            ),
            "shipping_label": when(col("free_shipping"), feed.FREE_SHIPPING).otherwise(
                feed.STANDARD_SHIPPING
            ),
            "product_type": expr("nullif(product_type, '')"),
        }
    )
    document = feed.to_json_object(
        offerId=col("offer_id"),
        **{
            name: col(name)
            for name in ("title", "brand", "description", "link", "availability", "mpn")
        },
        condition=col("item_condition"),
        contentLanguage=feed.LANGUAGE,
        targetCountry=feed.COUNTRY,
        channel=feed.CHANNEL,
        price=feed.build_price_struct(col("price")),
        shippingWeight=feed.members(value=col("grams"), unit="grams"),
        shippingLabel=col("shipping_label"),
        imageLink=col("image_link"),
        additionalImageLinks=col("additional_image_links"),
        productType=col("product_type"),
    )
    return offers.withColumn("document", document)


def to_published_offer() -> Column:
    """Convert a ``with_documents`` row to a struct with the feed snapshot schema."""
    overrides = {
        "price": expr(f"named_struct('amount', price, 'currency', '{feed.CURRENCY}')"),
        "shipping_weight": expr("named_struct('amount', grams, 'unit', 'grams')"),
        "gtin": lit(None).cast("string"),
        "expiration_date": lit(None).cast("string"),
    }
    field_names = StructType.fromDDL(TABLE_SCHEMAS["feed_offers"]).names
    return struct(*(overrides.get(name, col(name)).alias(name) for name in field_names))


def build_published_document() -> Column:
    """Build the JSON document (excluding taxes) for an offer in the feed snapshot."""
    return feed.to_json_object(
        offerId=feed.extract_offer_id(col("feed_id")),
        **{
            name: col(name)
            for name in (
                "title",
                "brand",
                "description",
                "link",
                "availability",
                "mpn",
                "gtin",
            )
        },
        condition=col("item_condition"),
        contentLanguage=feed.LANGUAGE,
        targetCountry=feed.COUNTRY,
        channel=feed.CHANNEL,
        price=_rename_amount_to_value(col("price")),
        shippingWeight=_rename_amount_to_value(col("shipping_weight")),
        shippingLabel=col("shipping_label"),
        imageLink=col("image_link"),
        additionalImageLinks=col("additional_image_links"),
        productType=col("product_type"),
        expirationDate=col("expiration_date"),
    )


def _rename_amount_to_value(measure: Column) -> Column:
    return measure.withField("value", measure.amount).dropFields("amount")
