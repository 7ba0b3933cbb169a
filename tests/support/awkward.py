"""Generate a small random edge-case dataset that respects only primary keys and required columns.

All values, including the malformed messages, are synthetic. Value ranges are narrow so that ties,
duplicates and collisions are common.
"""

import json
import random
from datetime import datetime, timedelta

from orderflow.schema import OPS

TEXTS = ["Ann", "ann", "ann  ", " ann", "änn", "", " ", 'a "b"\n', "雪 🙂", "Bo"]
EMAILS = [
    None,
    None,
    "",
    " ",
    *(f"{a}{n}@example.com{b}" for n in range(20) for a, b in ("a ", "A ")),
]
PHONES = [
    None,
    "",
    "unknown",
    "000-000",
    *(f"{a}{n}" for n in range(15) for a in ("(5) 0", "5-0")),
]
PRICES = ["0", "-10", "1.0005", "0.0625", "33.99", "100", "999999999.9999"]

# Timestamps around a daylight-saving gap, at the jobs' cutoff times, and in between.
PAST_TIMESTAMPS = [
    datetime(2023, 12, 31, 23, 59, 59, 999999),
    datetime(2024, 3, 10, 1, 45),
    datetime(2024, 3, 10, 2, 30, 0, 123456),
    datetime(2024, 9, 30, 12),
    datetime(2024, 10, 1),
    datetime(2024, 11, 3, 1, 30),
    datetime(2024, 11, 28, 8),
    datetime(2024, 12, 1),
    datetime(2024, 12, 5, 9),
    datetime(2024, 12, 20),
    datetime(2024, 12, 29, 5),
]
JANUARY_TIMESTAMPS = [
    datetime(2024, 12, 31, 23),
    *(datetime(2025, 1, day) for day in (1, 8, 11, 18, 20, 21, 29)),
    datetime(2025, 1, 15, 12),
    datetime(2025, 2, 1),
    datetime(2025, 3, 9, 2, 10),
]
TIME_OFFSETS = [timedelta(microseconds=n) for n in (0, 0, 0, 1, -1, 1500, -1500)] + [
    timedelta(minutes=n) for n in (3, 5, -5, 65, 66)
]


class _EdgeCaseGenerator:
    def __init__(self, seed):
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.customers = [-7, 0, *range(1, 30), 2**60, 2**60 + 1]
        self.addresses = [-1, 0, *range(1, 45), 2**40]
        self.products = list(range(-2, 70))
        self.orders = [
            -5,
            -3,
            *self.random.sample(range(150), 90),
            2**54,
            2**54 + 1,
            2**54 + 9,
        ]

    def some(self, ids):
        return [key for key in ids if self.random.random() < 0.85]

    def hot(self, ids):
        return ids[3] if self.random.random() < 0.33 else self.pick(ids)

    def time(self, timestamps):
        return self.pick(timestamps) + self.pick(TIME_OFFSETS)

    def maybe(self, values):
        return self.pick([None, *values])

    def customer(self, key, timestamps=PAST_TIMESTAMPS):
        return {
            "customer_id": key,
            "name_style": self.pick([True, False]),
            "title": self.maybe(["Ms.", ""]),
            "first_name": self.pick(TEXTS),
            "last_name": self.pick(TEXTS),
            "company_name": self.maybe(TEXTS),
            "sales_person": self.maybe(TEXTS),
            "email_address": self.pick(EMAILS),
            "phone": self.pick(PHONES),
            "modified_date": self.time(timestamps),
        }

    def address(self, key):
        return {
            "address_id": key,
            "address_line1": self.pick(TEXTS),
            "city": self.pick([*TEXTS, "(unknown)"]),
            "state_province": self.pick(["North", "NORTH ", "(unknown)"]),
            "country_region": self.pick(["Here", "here", "", "(Unknown)"]),
            "postal_code": self.pick(["00123", "9"]),
            "modified_date": self.time(PAST_TIMESTAMPS),
        }

    def link(self, customer_id, address_id):
        return {
            "customer_id": customer_id,
            "address_id": address_id,
            "address_type": self.pick(
                ["Main Office", "MAIN OFFICE  ", " Main Office", "Billing"]
            ),
            "modified_date": self.pick(PAST_TIMESTAMPS[3:8]),
        }

    def header(self, key, timestamps=PAST_TIMESTAMPS):
        order_date = self.time(timestamps)
        ship_delay = timedelta(
            seconds=self.pick([-1, 0, 59.9, 7200, 12 * 86400, 20 * 86400])
        )
        return {
            "sales_order_id": key,
            "revision_number": self.pick([0, 1]),
            "order_date": order_date,
            "due_date": order_date + timedelta(days=self.pick([12, 12, 7, 0])),
            "ship_date": self.maybe([order_date + ship_delay] * 4),
            "status": self.pick([1, 1, 1, 2, 5, 5, 5, 9]),
            "online_order_flag": self.pick([True, False]),
            "purchase_order_number": self.maybe(TEXTS),
            "account_number": self.maybe(["007", "7"]),
            "customer_id": self.hot(self.customers),
            "ship_to_address_id": self.maybe([self.hot(self.addresses)] * 4),
            "bill_to_address_id": self.maybe([self.hot(self.addresses)]),
            "ship_method": self.pick(["AIR", "air ", "Rail", ""]),
            "sub_total": self.pick(PRICES),
            "order_comment": self.maybe([*TEXTS, "long " * 9000]),
            "modified_date": self.time(timestamps),
        }

    def line(self, key, timestamps=PAST_TIMESTAMPS):
        return {
            "sales_order_detail_id": key,
            "sales_order_id": self.hot([*self.orders[:60], -99, 2**55]),
            "order_qty": self.pick([-2, 0, 1, 1, 3, 10, 11, 32767]),
            "product_id": self.hot(self.products),
            "unit_price": self.pick(PRICES),
            "unit_price_discount": self.pick(
                ["0", "0", "0.1", "0.3333", "1", "1.5", "-0.05"]
            ),
            "modified_date": self.time(timestamps),
        }

    def categories(self):
        parents = {
            1: None,
            **{n: n - 1 for n in range(2, 12)},
            12: 12,
            13: 14,
            14: 15,
            15: 13,
        }
        parents.update({16: 13, 17: 404, 18: 17, 19: None, 20: 3, 21: 3})
        return [
            {
                "product_category_id": key,
                "parent_product_category_id": parent,
                "category_name": self.pick(TEXTS),
            }
            for key, parent in parents.items()
        ]

    def delivered(self, rows):
        """Assign change IDs in log order, duplicate some rows (one of them heavily), and shuffle."""
        change_ids = sorted(self.random.sample(range(-50, 2**62), len(rows)))
        rows = [
            {**row, "change_id": change_id} for change_id, row in zip(change_ids, rows)
        ]
        rows += self.random.sample(rows, len(rows) // 8) + [self.pick(rows)] * (
            len(rows) // 3
        )
        return self.random.sample(rows, len(rows))

    def feed(self, base_rows, key, ids, make_row, num_changes):
        current_by_key = {row[key]: row for row in base_rows}
        rows = []
        for index in range(num_changes):
            row_id = self.hot(ids)
            changed_at = self.time(JANUARY_TIMESTAMPS)
            random_row = make_row(row_id, JANUARY_TIMESTAMPS)
            old_row = current_by_key.get(row_id, random_row)
            updated_columns = self.random.sample(
                sorted(random_row), self.pick([0, 1, 3, len(random_row)])
            )
            new_row = current_by_key[row_id] = {
                **old_row,
                **{name: random_row[name] for name in updated_columns},
            }
            ops = self.pick(
                [OPS[1:3]] * 4 + [["insert"]] * 3 + [[op] for op in (*OPS, "truncate")]
            )
            for op in ops:
                envelope = {"op": op, "job_seq": index // 3, "changed_at": changed_at}
                row_image = old_row if op in ("update_before", "delete") else new_row
                rows.append(
                    {
                        **row_image,
                        **envelope,
                        "captured_at": changed_at + self.pick(TIME_OFFSETS),
                    }
                )
        return self.delivered(rows)

    def payload(self):
        table = self.pick(
            ["addresses", "customer_addresses"] * 5 + ["Addresses", None, 7]
        )
        address_id = self.hot(self.addresses)
        customer_address = self.link(self.hot(self.customers), address_id)
        row = self.address(address_id) if table == "addresses" else customer_address
        if self.random.random() < 0.4:
            edge_values = [
                None,
                "7",
                7.0,
                1e30,
                2**63,
                12,
                True,
                [1],
                {"address_id": 1},
            ]
            row[self.pick([*row, "City", "a.b", ""])] = self.pick(edge_values)
        message = {
            "table": table,
            "op": self.pick([*OPS] * 3 + ["INSERT", None]),
            "changed_at": self.pick(
                [self.time(JANUARY_TIMESTAMPS).isoformat()] * 4 + ["soon", None]
            ),
            "row": self.pick([row] * 12 + [None, [], "text"]),
        }
        text = json.dumps(message, default=datetime.isoformat, indent=self.maybe([1]))
        malformed_payloads = [
            None,
            "",
            "[]",
            "null",
            text[:-1],
            f"{text} x",
            text * 2,
            f"{text},1]",
            f"[{text}]",
        ]
        return self.pick(
            [text] * 30 + [f" {text}\n", text.replace('"', "'"), *malformed_payloads]
        )


def make_edge_case_tables(seed):
    """Return generated rows for all twelve tables, keyed by table name."""
    gen = _EdgeCaseGenerator(seed)
    customers = [gen.customer(key) for key in gen.some(gen.customers)]
    headers = [gen.header(key) for key in gen.some(gen.orders)]
    lines = [gen.line(key) for key in range(-3, 200)]
    for order_id, line_count in zip(gen.orders[5:], (70, 70, 60, 50, 40, 33)):
        for product_id in gen.random.sample(gen.products, line_count):
            line = gen.line(2**33 + len(lines))
            lines.append({**line, "sales_order_id": order_id, "product_id": product_id})
    customer_address_keys = {
        (gen.hot(gen.customers), gen.hot(gen.addresses)) for _ in range(70)
    }
    messages = [
        {"captured_at": gen.time(JANUARY_TIMESTAMPS), "payload": gen.payload()}
        for _ in range(250)
    ]
    requests = [
        {
            "request_id": n,
            "requested_at": gen.time(JANUARY_TIMESTAMPS),
            "order_count": gen.maybe([-1, 0, 1, 7]),
        }
        for n in range(-2, 15)
    ]
    return {
        "customer_profiles": customers,
        "addresses": [gen.address(key) for key in gen.some(gen.addresses)],
        "customer_addresses": [
            gen.link(*pair) for pair in sorted(customer_address_keys)
        ],
        "product_categories": gen.categories(),
        "products": [
            {
                "product_id": key,
                "product_name": gen.pick(TEXTS),
                "product_category_id": gen.maybe([*range(1, 22), 404, 11, 11, 11, 11]),
                "list_price": gen.pick(PRICES),
            }
            for key in gen.some(gen.products)
        ],
        "order_headers": headers,
        "order_details": lines,
        "customer_feed": gen.feed(
            customers, "customer_id", gen.customers, gen.customer, 150
        ),
        "order_header_feed": gen.feed(
            headers, "sales_order_id", gen.orders, gen.header, 300
        ),
        "order_detail_feed": gen.feed(
            lines, "sales_order_detail_id", range(250), gen.line, 300
        ),
        "address_messages": gen.delivered(messages),
        "order_requests": gen.random.sample(requests * 2, 2 * len(requests)),
    }
