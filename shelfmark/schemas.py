"""Explicit input table schemas. Schema inference is avoided so that ids and ISBNs keep every digit."""

MONEY_TYPE = "decimal(12,2)"
MONEY_TOTAL_TYPE = "decimal(38,2)"

VARIANT_TYPE = f"""struct<id: bigint, product_id: bigint, title: string, price: {MONEY_TYPE}, compare_at_price: {MONEY_TYPE},
    sku: string, barcode: string, grams: int, weight: double, inventory_quantity: int>"""

TABLE_SCHEMAS = {
    "store_profiles": """store string, sites array<string>, brand string, rate double, margin double,
        variant_grain boolean, free_shipping boolean, sku_check boolean, sku_prefix string, mpn_prefix string,
        offer_prefix string, link_prefix string, placeholder_image string, merchant_id bigint""",
    "tax_rates": "seq bigint, country string, region_code string, rate decimal(6,3), tax_ship boolean",
    "crawl_quotes": """asin string, price string, sku string, crawl_time timestamp, store string,
        run_date date, file_name string""",
    "inventory_rows": f"""productid bigint, variantid bigint, price {MONEY_TYPE}, quantity int,
        asin_condition string, site string, run_date date, file_name string""",
    "pending_updates": f"""product_id bigint, variant_id bigint, basic_price {MONEY_TYPE}, sort_value {MONEY_TYPE},
        quantity int, store string""",
    "catalog_products": f"""id bigint, store string, title string, body_html string, handle string,
        vendor string, product_type string, tags string, images array<struct<src: string>>,
        variants array<{VARIANT_TYPE}>""",
    "product_metafields": "seq bigint, product_id bigint, meta_key string, meta_value string",
    "feed_offers": f"""feed_id string, store string, title string, description string, brand string,
        link string, availability string, item_condition string,
        price struct<amount: {MONEY_TYPE}, currency: string>, shipping_weight struct<amount: int, unit: string>,
        shipping_label string, mpn string, gtin string, image_link string,
        additional_image_links array<string>, product_type string, expiration_date string""",
    "feed_calls": """call_id bigint, store string, endpoint string, called_at timestamp, request_body string,
        response_body string, error_text string""",
    "page_log": """seq bigint, run_id bigint, store string, run_date date, product_count int, page int,
        end_page int, page_count int, note string, logged_at timestamp""",
    "price_log": """seq bigint, run_id bigint, store string, run_date date, tier int, last_id string,
        done_count int, tier_size int, note string, logged_at timestamp""",
    "edit_requests": f"""edit_id bigint, store string, edit_kind string, requested_at timestamp,
        product_id bigint, variant_id bigint, feed_id string, price {MONEY_TYPE}, quantity int,
        images array<string>""",
    "storefront_replies": """reply_id bigint, store string, variant_id bigint, attempt int, accepted boolean,
        error_text string, took_ms int""",
}

STORE_DAY_KEY = ["store", "run_date"]
STORE_TIER_KEY = ["store", "tier"]
BOOK_KEY = ["isbn10", "item_condition"]
PRODUCT_KEY = ["store", "product_id"]
VARIANT_KEY = ["store", "product_id", "variant_id"]
OFFER_KEY = ["store", "feed_id"]
RUN_KEY = ["store", "run_id"]
