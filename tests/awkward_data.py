"""Generators for small random input tables with many ties, duplicates, nulls and boundary values.

All data is synthetic, including the corrupted strings and malformed responses.
"""

from __future__ import annotations

import json
from datetime import timedelta
from itertools import count
from random import Random

from shelfmark.functions.errors import DAILY_LIMIT_TEXT, RATE_LIMIT_TEXT
from tests.support import (
    DAY,
    NOON,
    to_money,
    make_page_log_row,
    product,
    profile,
    quote,
    stock,
    update,
    variant,
)

STORES = ["AA", "AA", "BB", "CC", "DD", "ZZ"]
ISBNS = [
    "0809141809",
    "194175998X",
    "194175998x",
    "0000000000",
    "809141809",
    " 0809141809",
    "1234567890",
    "é",
]
COSTS = [
    None,
    0,
    0,
    -12,
    -3,
    0.01,
    5,
    10,
    10,
    24.01,
    24.13,
    24.15,
    100,
    100.01,
    150,
    200,
    200.01,
    9999,
]
PRICES = [None, 0, -1, 14, 20, 22, 22, 24, 24, 30, 32, 36.02, 160, 400]
QUANTITIES = [None, -1, 0, 0, 1, 3]
NOTES = [
    *["Done"] * 5,
    *["Processing"] * 3,
    None,
    "",
    " done ",
    "Daily variant creation limit reached",
    "Exceeded 2 calls per second for api client",
    "Exceeded 2 calls per second for api client {'Retry-After': '12.0'} {'Retry-After': '4.55'}",
    'tab\there "quoted" \\ back\\"slash\nnext line ünï',
    "#one\r\ntwo\rthree\n",
    '"',
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate all input tables, enforcing only the constraints the library assumes: non-null keys and unique IDs."""
    rng = Random(seed)
    catalog = _generate_catalog(rng)
    variant_keys = [
        (item["store"], item["id"], item_variant["id"])
        for item in catalog
        for item_variant in item["variants"]
    ]
    variant_keys += [
        ("AA", None, 1),
        ("AA", 1, None),
        ("AA", 999, 9999),
        ("BB", catalog[0]["id"], 5),
    ]
    feed_keys = sorted(
        {
            (store, _build_feed_id(store, product_id, variant_id))
            for store, product_id, variant_id in variant_keys
        }
    )
    return {
        "store_profiles": [
            profile(
                "AA",
                sites=["AA", "AX"],
                rate=1.5,
                margin=12.0,
                placeholder_image="https://img.example/none",
            ),
            profile(
                "BB",
                sites=["BB", "AX"],
                variant_grain=True,
                offer_prefix="b_2_",
                free_shipping=True,
            ),
            profile("CC", sku_check=False, mpn_prefix="", placeholder_image=""),
            profile("DD", sku_prefix="", offer_prefix="unused"),
            profile("EE", sites=[]),
        ],
        "tax_rates": [
            {
                "seq": 2,
                "country": "US",
                "region_code": "XA",
                "rate": to_money(6.25),
                "tax_ship": False,
            },
            {"seq": 1, "country": "XB", "rate": to_money(0), "tax_ship": True},
        ],
        "crawl_quotes": _with_duplicates(rng, _generate_quotes(rng)),
        "inventory_rows": _with_duplicates(rng, _generate_inventory(rng, variant_keys)),
        "pending_updates": _with_duplicates(rng, _updates(rng, variant_keys)),
        "catalog_products": catalog,
        "product_metafields": _generate_metafields(rng, len(catalog)),
        "feed_offers": _with_duplicates(rng, _generate_offers(rng, feed_keys)),
        "feed_calls": _with_duplicates(
            rng, [_generate_call(rng, call_id, feed_keys) for call_id in range(150)]
        ),
        "page_log": [_generate_log_row(rng, seq) for seq in range(200)],
        "price_log": [_generate_log_row(rng, seq) for seq in range(120)],
        "edit_requests": _with_duplicates(
            rng, [_generate_edit(rng, edit_id, variant_keys) for edit_id in range(1500)]
        ),
        "storefront_replies": _with_duplicates(
            rng,
            [_generate_reply(rng, reply_id, variant_keys) for reply_id in range(900)],
        ),
    }


def _generate_reply(rng: Random, reply_id: int, variant_keys: list[tuple]) -> dict:
    store, _, variant_id = rng.choice(variant_keys)
    error_text = _skewed_choice(
        rng, None, RATE_LIMIT_TEXT, RATE_LIMIT_TEXT, DAILY_LIMIT_TEXT, ""
    )
    return {
        "reply_id": reply_id,
        "store": store,
        "variant_id": variant_id,
        "attempt": rng.randint(1, 2),
        "accepted": (
            _skewed_choice(rng, True, False, None) if error_text is None else None
        ),
        "error_text": error_text,
        "took_ms": _skewed_choice(rng, 300, None, -5),
    }


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 8)
    rng.shuffle(rows)
    return rows


def _skewed_choice(rng: Random, common_value, *rare_values):
    return common_value if rng.random() < 0.85 else rng.choice(rare_values)


def _day(rng: Random):
    return DAY - timedelta(days=rng.choice([0, 0, 1, 2, 5]))


def _random_timestamp(rng: Random):
    return NOON + timedelta(
        seconds=rng.choice([-90_000, -43_200, 0, 0, 1, 300, 600, 600.5, 901, 43_199.9])
    )


def _build_feed_id(store: str, product_id, variant_id) -> str:
    return (
        f"online:en:US:b_2_{product_id}_{variant_id}"
        if store == "BB"
        else f"online:en:US:{product_id}"
    )


def _maybe_corrupt_file_name(rng: Random, row: dict) -> dict:
    name = row["file_name"]
    malformed_names = [
        name.upper(),
        f"{name}.tmp",
        f"{name}\n",
        name.replace("_a-", "").replace("_a.", "."),
        "_x_20240230_",
    ]
    return row | {
        "file_name": _skewed_choice(
            rng, name, *malformed_names, name.replace("_a", "\n")
        )
    }


def _generate_quotes(rng: Random) -> list[dict]:
    edge_case_prices = [
        None,
        "",
        " ",
        "None",
        " None ",
        "none",
        " 7 ",
        "7\n",
        "\t7",
        "1.",
        ".5",
        "1.234",
        "123456789",
        "$5",
    ]
    edge_case_prices += ["٣", "-0", "007.5", "99999999.99"]
    rows = []
    for _ in range(420):
        price = _skewed_choice(rng, str(rng.choice(COSTS)), *edge_case_prices)
        sku = _skewed_choice(
            rng,
            rng.choice(["A-00", "A-01"]),
            None,
            "",
            "A-0",
            "A-",
            "x0",
            "A-😀0",
            "A-0-é1",
        )
        row = quote(
            _skewed_choice(rng, rng.choice(ISBNS), None, ""),
            price,
            rng.choice(STORES),
            _day(rng),
        )
        rows.append(
            _maybe_corrupt_file_name(
                rng,
                row
                | {
                    "sku": sku,
                    "crawl_time": _skewed_choice(rng, _random_timestamp(rng), None),
                },
            )
        )
    return [
        row
        for row in rows
        if (row["store"], row["run_date"]) != ("CC", DAY - timedelta(days=1))
    ]


def _generate_inventory(rng: Random, variant_keys: list[tuple]) -> list[dict]:
    rows = []
    for store, product_id, variant_id in rng.choices(
        variant_keys[:90] + variant_keys[-4:], k=500
    ):
        isbn = rng.choice(ISBNS)
        key = _skewed_choice(
            rng,
            f"{isbn}_{rng.choice(['new', 'used'])}",
            None,
            isbn,
            "_new",
            f"{isbn}__new",
        )
        site = _skewed_choice(rng, store, "AX", "aa")
        row = stock(
            variant_id, rng.choice(PRICES), rng.choice(QUANTITIES), site, _day(rng)
        )
        key = _skewed_choice(rng, key, f"{isbn}_New", f"{isbn}_used_good")
        rows.append(
            _maybe_corrupt_file_name(
                rng, row | {"productid": product_id, "asin_condition": key}
            )
        )
    return [row for row in rows if (row["site"], row["run_date"]) != ("DD", DAY)]


def _updates(rng: Random, variant_keys: list[tuple]) -> list[dict]:
    urgencies = [None, -9, -2, 0, 0, 3, 3, 8, 8]
    return [
        update(
            product_id,
            variant_id,
            *map(rng.choice, [COSTS, urgencies, QUANTITIES]),
            store,
        )
        for store, product_id, variant_id in rng.choices(variant_keys, k=1500)
        + variant_keys[:2] * 20
    ]


def _generate_catalog(rng: Random) -> list[dict]:
    titles = [
        None,
        "",
        " ",
        "\t ",
        '"',
        '""',
        '"A ""b"""',
        ' "a"',
        'a""""b',
        "Café 😀",
        "é",
        "Tides (Vol 1)",
        " Tides ",
    ]
    titles += [
        "Tides (Paperback)",
        "Hardcover (tales)",
        *("t" * length for length in (190, 191, 225, 243, 244, 300)),
    ]
    handle_tokens = [
        "9780809141807",
        "0809141809",
        "194175998x",
        "123456789😀",
        "",
        "tides",
        "12345678901",
    ]
    barcodes = [
        None,
        "",
        "junk",
        "9791096085019",
        "978080914180X",
        "0809141809\n",
        " 0809141809",
        "٠809141809",
    ]
    sku_suffixes = [
        "U1",
        "N1",
        "",
        "01",
        "1",
        "0175536469534",
        "000694264034A",
        "1175536469532",
        "100694264034B",
    ]
    variant_titles = [
        "New",
        "Used",
        "used",
        "Paperback / USED\t",
        "Used/New",
        "Unused",
        "a/used\n",
    ]
    variant_ids = count(1)

    def generate_variant(store: str) -> dict:
        prefix = _skewed_choice(
            rng, "" if store == "DD" else store, "XX", store.lower()
        )
        sku = "-".join(
            [prefix, *["b"] * _skewed_choice(rng, 1, 0, 2, 3), rng.choice(sku_suffixes)]
        )
        isbn_body = rng.choice(
            [
                "080914180",
                "194175998",
                f"{rng.randrange(300):09}",
                f"{rng.randrange(300):09}",
            ]
        )
        return variant(
            next(variant_ids),
            rng.choice(PRICES),
            rng.choice(QUANTITIES),
            title=_skewed_choice(rng, rng.choice(variant_titles), None, "", "é"),
            sku=_skewed_choice(rng, sku, None, "", prefix, "0175536469534"),
            barcode=_skewed_choice(
                rng,
                rng.choice([f"{isbn_body}9", f"{isbn_body}x", f"978-{isbn_body}-7"]),
                *barcodes,
            ),
            grams=rng.choice([None, 0, 2, 454, -5, 2_000_000_000]),
            weight=rng.choice([None, 1.5]),
        )

    return [
        product(
            product_id,
            *(
                generate_variant(store)
                for _ in range(_skewed_choice(rng, 2, 0, 1, 3, 5))
            ),
            store=store,
            title=rng.choice(titles),
            handle="-".join(rng.choices(handle_tokens, k=rng.randint(1, 4))),
            body_html=rng.choice([None, "", "ü", '<p>"Plain" \\ text\n</p>']),
            product_type=rng.choice([None, "", "Art", "Law"]),
            images=[
                {"src": _skewed_choice(rng, f"i{n}", None, "")}
                for n in range(rng.choice([0, 1, 2, 13]))
            ],
        )
        for product_id, store in enumerate(rng.choices(STORES, k=300), start=1)
    ]


def _generate_metafields(rng: Random, num_products: int) -> list[dict]:
    values_by_key = {
        "author": [
            "A",
            "A,B",
            "A, B,C",
            ",,",
            "a" * 50,
            "a" * 51,
            "a" * 50 + ",b",
            "a" * 51 + ",b",
            "," + "b" * 60,
        ],
        "binding": ["Paperback", "CD", " "],
        "pubdate": ["2001", "May 2001", "1 May 2001", "first 1  2001", "  "],
        "Author": ["ignored"],
    }
    return [
        {
            "seq": seq,
            "product_id": rng.randint(1, num_products + 5),
            "meta_key": key,
            "meta_value": _skewed_choice(rng, rng.choice(values_by_key[key]), None, ""),
        }
        for seq, key in enumerate(rng.choices(list(values_by_key), k=num_products * 7))
    ]


def _generate_offers(rng: Random, feed_keys: list[tuple]) -> list[dict]:
    texts = [None, "", " ", "x"]
    return [
        {
            "store": store,
            "feed_id": feed_id,
            "brand": rng.choice(texts),
            "gtin": rng.choice(texts),
            "link": rng.choice(
                [
                    None,
                    "1",
                    "p",
                    "p?variant=1",
                    "p?variant=2&x",
                    "p?variant=1?variant=2",
                ]
            ),
            "availability": rng.choice([None, "in stock", "out of stock"]),
            "price": _skewed_choice(
                rng, {"amount": to_money(rng.choice(PRICES))}, None
            ),
            "image_link": rng.choice(texts),
            "additional_image_links": rng.choice([None, [], ["a", None]]),
            "expiration_date": rng.choice(texts),
        }
        for store, feed_id in [
            *rng.sample(feed_keys, len(feed_keys) * 2 // 3),
            ("AA", "bare"),
            ("AA", ""),
        ]
    ]


def _generate_call(rng: Random, call_id: int, feed_keys: list[tuple]) -> dict:
    store = rng.choice(STORES)
    feed_ids = [feed_id for feed_store, feed_id in feed_keys if feed_store == store][
        :25
    ]
    batch_endpoints = ["insert", "inventory", "inventory", "delete"]
    endpoint = rng.choice(
        [*batch_endpoints, "offer_list", "offer_status", "account_status"]
    )
    if endpoint in batch_endpoints:
        request, response = _generate_batch_payloads(
            rng, endpoint, rng.choices(feed_ids, k=rng.randint(1, 12))
        )
    else:
        request = {}
        response = {
            "resources": [
                _generate_resource(rng, feed_ids) for _ in range(rng.randrange(8))
            ]
        }
    payload = json.dumps(response, indent=rng.choice([None, 1]))
    malformed_payloads = [
        None,
        None,
        "",
        "{}",
        "<html>",
        payload[:-1],
        payload[:-3],
        f"{payload} x",
        f"{payload}}}",
        payload.replace('"', "'"),
    ]
    body = _skewed_choice(rng, payload, *malformed_payloads)
    return {
        "call_id": call_id,
        "store": store,
        "endpoint": endpoint,
        "called_at": _random_timestamp(rng),
        "request_body": json.dumps(request),
        "response_body": body,
        "error_text": rng.choice(NOTES) if body is None else None,
    }


def _generate_batch_payloads(
    rng: Random, endpoint: str, feed_ids: list[str]
) -> tuple[dict, dict]:
    errors = [
        None,
        {},
        {"message": "no"},
        {"code": 4, "message": "cannot update inventory of non-existing product"},
    ]
    request_entries = []
    response_entries = [{"batchId": 99}, {}]
    for batch_id, feed_id in enumerate(feed_ids):
        availability = rng.choice(["in stock", "out of stock"])
        values = {
            "availability": availability,
            "price": {"value": rng.randrange(99) / 4},
        }
        if endpoint == "insert":
            request_entries.append(
                {
                    "batchId": batch_id,
                    "product": {"offerId": feed_id.split(":")[-1], **values},
                }
            )
        else:
            request_entries.append(
                {"batchId": batch_id, "productId": feed_id, "inventory": values}
            )
        for _ in range(_skewed_choice(rng, 1, 0, 2)):
            response_entries.append(
                {"batchId": batch_id} | rng.choice([{}, {"errors": rng.choice(errors)}])
            )
    rng.shuffle(response_entries)
    kind = f"content#{'inventory' if endpoint == 'inventory' else 'products'}CustomBatchResponse"
    return {"entries": request_entries}, {
        "kind": _skewed_choice(rng, kind, kind, None, "other"),
        "entries": response_entries,
    }


def _generate_resource(rng: Random, feed_ids: list[str]) -> dict:
    def sample_fields(**fields) -> dict:
        return {name: value for name, value in fields.items() if rng.random() < 0.8}

    def generate_issue() -> dict:
        examples = [
            sample_fields(itemId="1", title="t") for _ in range(rng.randrange(3))
        ]
        return sample_fields(
            id="image", severity="error", numItems=2**40, exampleItems=examples
        )

    feed_id = rng.choice(feed_ids[:4])
    return sample_fields(
        id=feed_id,
        productId=feed_id,
        accountId="7",
        title=' "Ü"\n',
        price=sample_fields(
            value=rng.choice(["1.005", "-1.005", "7", "free", "", "1e2", "99999999999"])
        ),
        approvalStatus=rng.choice(["approved", "disapproved", "pending"]),
        dataQualityIssues=[generate_issue() for _ in range(rng.randrange(3))],
    )


def _generate_log_row(rng: Random, seq: int) -> dict:
    return make_page_log_row(
        seq,
        page=rng.randint(0, 2),
        note=rng.choice(NOTES),
        run_id=rng.randrange(8),
        store=rng.choice(["AA", "BB", "CC", "ZZ"]),
        run_date=_day(rng),
        logged_at=_random_timestamp(rng),
        end_page=rng.choice([1, 9]),
        tier=rng.randint(1, 3),
        last_id=rng.choice(["0", "1"]),
        done_count=rng.randrange(6),
        tier_size=9,
    )


def _generate_edit(rng: Random, edit_id: int, variant_keys: list[tuple]) -> dict:
    edit_kinds = [
        "set_variant",
        "delete_product",
        "placeholder",
        "republish",
        "sync_price",
        "set_image",
        "extend",
        "relink",
    ]
    store, product_id, variant_id = rng.choice(
        rng.choice([variant_keys, variant_keys[:20]])
    )
    return {
        "edit_id": edit_id,
        "store": _skewed_choice(rng, store, "AA"),
        "edit_kind": rng.choice(edit_kinds),
        "requested_at": _random_timestamp(rng),
        "product_id": product_id,
        "variant_id": rng.choice([variant_id, variant_id, None, 1, 2]),
        "feed_id": _skewed_choice(
            rng, _build_feed_id(store, product_id, variant_id), None
        ),
        "price": to_money(rng.choice([None, *PRICES[:4]])),
        "quantity": rng.choice([None, *QUANTITIES]),
        "images": rng.choice([None, [], [None, "a"], [""], ["b", "c"], ["d"]]),
    }
