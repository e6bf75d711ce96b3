"""Generate small tables of edge-case rows. All data, including the corrupt text, is synthetic.

Values are drawn from small pools to produce duplicate keys, tied timestamps and timestamps on
boundaries. The first ID of each key type is a hot key.
"""

from __future__ import annotations

import json
import math
import random
from datetime import date, timedelta
from pathlib import Path

from lakeshore.schemas import FLAT_FIELDS
from lakeshore.sources.exports import TABLES
from tests.support import at, write_table

MISSING = object()

SEGMENTS = [
    "CONSUMER",
    "CONSUMER",
    "SMALL_BIZ",
    "SMALL_BIZ",
    "consumer",
    " CORPORATE",
    "",
    None,
]
COUNTRIES = ["XA", "XA", "XB", "XC", "xa", "XA\n", "ZZ", None]
SKUS = ["S1", "S2", "S3", "S4", "s1", "", "\uffee", "😀", None]
INVALID_TIMESTAMPS = [
    MISSING,
    None,
    "soon",
    "2025-02-30T10:00:00Z",
    "2025-11-02",
    "2025-11-02 10:00:00",
    "2025-11-02T10:00:00Z\n",
    1762077600,
]
DAYS_AGO = [0, 1, 2, 7, 8, 32, 33, 62, 63]
WORDS = [
    "pump",
    "Pump,",
    "válvula",
    "va\u0301lvula",
    "E-355",
    "ñu",
    "😀",
    "a_b",
    "½",
    "x" * 90,
]


class EdgeCaseRowGenerator:
    """Seeded row generator. Each table is generated by the method of the same name."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def pick(self, *values):
        return self.random.choice(values)

    def mostly(self, default, *edge_cases, share=0.1):
        return self.pick(*edge_cases) if self.random.random() < share else default

    def key(self, prefix, cardinality):
        index = (
            0 if self.random.random() < 1 / 3 else self.random.randrange(cardinality)
        )
        return self.mostly(
            f"{prefix}{index}", None, "", f"{prefix.lower()}1", share=0.08
        )

    def instant(self, days=4):
        time_of_day = timedelta(minutes=30 * self.pick(0, 0, 1, 2, 3, 20, 46, 47))
        jitter = timedelta(microseconds=self.pick(0, 0, 0, 1, -1))
        return (
            at("2025-10-31")
            + timedelta(self.random.randrange(days))
            + time_of_day
            + jitter
        )

    def time_text(self, days=4):
        text = self.instant(days).replace(tzinfo=None).isoformat()
        return self.mostly(
            text + self.pick("Z", "Z", "Z", "", "+05:30", "-11:00"), *INVALID_TIMESTAMPS
        )

    def flat(self):
        return {
            "transaction_id": self.key("T", 40),
            "event_ts": self.mostly(self.instant(), None, at("1969-12-31T23:59:59.5")),
            "customer_id": self.key("C", 25),
            "customer_segment": self.pick(*SEGMENTS),
            "customer_country": self.pick(*COUNTRIES),
            "item_sku": self.pick(*SKUS),
            "item_qty": self.pick(1, 2, 7, 0, -3, None),
            "item_unit_price": self.pick(0.25, 19.99, 100.0, 0.0, -4.5, None),
            "meta_source_app": self.pick("web", "Web", 'till "2", left', " ", None),
            "meta_ip_address": self.pick("192.0.2.1", None),
        }

    def record(self):
        row = self.flat()
        quantities = (2.7, -2.7, "3", "-4", "2.7", "", True, MISSING, [1], 2**63, 1e30)
        prices = ("1.5", "1e2", "1,5", "NaN", "1d", False, MISSING, {"a": 1}, 7)
        items = [
            self.mostly(
                _drop_missing_fields(
                    sku=self.mostly(self.pick(*SKUS), 12, MISSING),
                    qty=self.mostly(self.flat()["item_qty"], *quantities, share=0.2),
                    unit_price=self.mostly(
                        self.flat()["item_unit_price"], *prices, share=0.2
                    ),
                ),
                None,
                "S1",
                share=0.03,
            )
            for _ in range(self.random.randrange(5))
        ]
        customer = {
            "id": self.mostly(row["customer_id"], 7, True, {"n": [1]}),
            "segment": row["customer_segment"],
            "country": row["customer_country"],
        }
        record = _drop_missing_fields(
            transaction_id=self.mostly(row["transaction_id"], 31, MISSING),
            timestamp=self.time_text(),
            customer=self.mostly(customer, None, "C1", [], {}, MISSING),
            items=self.mostly(items, None, {}, "", 0, MISSING),
            metadata=self.mostly(
                {"source_app": row["meta_source_app"]}, None, [1], MISSING
            ),
            Extra=self.mostly(
                MISSING, [[{"a.b": {"c": [[{"d": {"e": [[[[None]]]]}}]]}}]], {"": 1}
            ),
        )
        return self.mostly(record, None, 5, "T1", [record], share=0.04)

    def api_responses(self):
        requests = [
            (run_id, page, attempt)
            for run_id in range(1, 15)
            for page in range(self.mostly(1, 0, 2), 12 if run_id == 1 else 5)
            if self.random.random() > 0.05
            for attempt in self.mostly(
                [1], [1, 2], [2, 3], [1, 2, 3, 4, 5, 6], [6], share=0.4
            )
        ]
        self.random.shuffle(requests)
        for response_id, (run_id, page, attempt) in enumerate(requests):
            data = [self.record() for _ in range(self.random.randint(1, 6))]
            envelope = _drop_missing_fields(
                status=self.mostly("success", "Success", None, MISSING, share=0.05),
                data=self.mostly(data, [], None, {"a": 1}, MISSING),
            )
            body = json.dumps(envelope, indent=self.pick(None, 1))
            malformed_bodies = (
                body[:-2],
                body + "]",
                body + body,
                "null",
                "[]",
                "",
                "<html>",
                None,
            )
            yield {
                "response_id": response_id,
                "run_id": run_id,
                "page": page,
                "attempt": attempt,
                "fetched_at": self.instant(),
                "http_status": self.mostly(
                    200, 399, 400, 429, 429, 429, None, share=0.3
                ),
                "retry_after": self.pick(
                    None, "1", "30", "1234567890", " 5", "٣", "tomorrow"
                ),
                "body": self.mostly(body, *malformed_bodies, share=0.15),
            }

    def drop_line(self, suffix):
        row = self.flat() | {"event_ts": self.time_text()}
        row["item_qty"] = self.mostly(
            row["item_qty"], 2.0, "3", " 3", "+3", 2**63, True
        )
        row["item_unit_price"] = self.mostly(
            row["item_unit_price"], "NaN", "1e3", ".5", 4, False
        )
        if "json" in suffix:
            row["item_sku"] = self.mostly(row["item_sku"], 5, ["S1"], MISSING)
            line = json.dumps(
                _drop_missing_fields(**row, Item_Qty="extra"), ensure_ascii=False
            )
        else:
            fields = [
                "" if value in (None, MISSING) else str(value) for value in row.values()
            ]
            quoted = ['"' + field.replace('"', '""') + '"' for field in fields]
            line = ",".join(
                q if '"' in f else self.mostly(f, q) for f, q in zip(fields, quoted)
            )
        malformed_lines = (
            line[:25],
            line + ",",
            '"' + line,
            line + "\r\r",
            "",
            " ",
            "[]",
            "null",
        )
        return self.mostly(line, *malformed_lines, share=0.15)

    def file_drops(self):
        first_content_by_suffix = {}
        for file_id in self.random.sample(range(100), 30):
            suffix = self.mostly(self.pick(".csv", ".json"), ".CSV", ".json.tmp")
            header = [] if "json" in suffix else [",".join(FLAT_FIELDS.names)]
            lines = header + [
                self.drop_line(suffix) for _ in range(self.random.randrange(25))
            ]
            line_ending = self.pick("\n", "\r\n")
            bom = self.mostly("", "\ufeff", share=0.3)
            content = bom + line_ending.join(lines) + self.pick("", line_ending)
            duplicate = first_content_by_suffix.setdefault(suffix, content)
            yield {
                "file_id": file_id,
                "sender": self.pick("north", "south"),
                "file_path": f"landing/{file_id}{suffix}",
                "landed_at": self.pick(at("2025-10-31"), at("2025-11-01")),
                "content": self.mostly(
                    content, duplicate, duplicate, duplicate, "", None, share=0.4
                ),
            }

    def web_events(self):
        event_types = ("product_view", "add_to_cart", "checkout", "purchase")
        for message_id in self.random.sample(range(1000), 600):
            visitor_id = self.key("V", 30)
            event = _drop_missing_fields(
                event_id=self.mostly(
                    f"E{message_id}",
                    "E1",
                    "E2",
                    f"E{message_id // 2}",
                    7,
                    None,
                    share=0.2,
                ),
                event_time=self.time_text(self.pick(3, 3, 9)),
                visitor_id=visitor_id,
                customer_id=self.mostly(
                    MISSING, self.key("C", 25), visitor_id, 3, share=0.15
                ),
                event_type=self.mostly(
                    self.pick(*event_types), "PURCHASE", "search", None
                ),
                sku=self.pick(*SKUS),
                channel=self.mostly(MISSING, "mail", "ads", "", ["ads"], share=0.25),
                transaction_id=self.key("T", 60),
            )
            payload = json.dumps(event)
            payload = self.mostly(
                payload, None, "", payload[:-1], f"[{payload}]", share=0.05
            )
            row = {
                "message_id": message_id,
                "published_at": self.instant(),
                "payload": payload,
            }
            yield from [row] * self.mostly(1, 2, 3)

    def staged_items(self):
        existing_rows = list(EdgeCaseRowGenerator(0).transaction_items())[:8]
        for row_id in range(200):
            row = self.mostly(self.flat(), *existing_rows, share=0.3)
            yield row | {
                "row_id": row_id,
                "batch_id": self.mostly(self.random.randrange(6), row_id, share=0.2),
                "ingested_at": self.instant(),
            }

    def transaction_items(self):
        for _ in range(200):
            row = self.flat() | {
                "ingested_at": self.pick(at("2025-11-02"), at("2025-11-03"))
            }
            yield from [row] * self.mostly(1, 2, 3)

    def stg_customers(self):
        for _ in range(200):
            yield {
                "customer_id": self.key("C", 35),
                "segment": self.pick("CONSUMER", "CONSUMER", "consumer", None),
                "country": self.pick("XA", "XA", "XB", None),
                "event_ts": self.mostly(self.instant(6), None),
            }

    def dim_customers(self):
        def pick_boundary_timestamp():
            year = self.pick(2023, 2024, 2025, 2025)
            month = self.random.randint(9, 12)
            month_start = at(f"{year}-{month:02}-01")
            return self.pick(
                month_start, month_start + timedelta(microseconds=1), self.instant()
            )

        for surrogate_id in self.random.sample(range(1000), 180):
            start, end = sorted(
                [pick_boundary_timestamp(), pick_boundary_timestamp()],
                reverse=self.mostly(False, True),
            )
            yield {
                "customer_sk": f"K{surrogate_id}",
                "customer_id": self.key("C", 30),
                "segment": self.pick("CONSUMER", "CONSUMER", "SMALL_BIZ", None),
                "country": self.pick("XA", "XA", "XA", "XB", None),
                "is_active": self.random.random() < 0.4,
                "start_date": start,
                "end_date": self.mostly(end, None, None, at("9999-12-30"), share=0.25),
            }

    def fact_sales(self):
        for _ in range(300):
            row = self.flat()
            yield from self.mostly(1, 2) * [
                {
                    "sale_id": f"{row['transaction_id']}:{row['item_sku']}",
                    "sale_date": date(2025, 11, 2) - timedelta(self.pick(*DAYS_AGO)),
                    "customer_id": row["customer_id"] or "C99",
                    "region_id": self.pick(1, 1, 2, 9),
                    "customer_segment": row["customer_segment"] or "",
                    "product_sku": row["item_sku"] or f"P{self.random.randrange(30)}",
                    "quantity": row["item_qty"],
                    "unit_price": self.mostly(
                        row["item_unit_price"], math.nan, math.inf
                    ),
                    "total_amount": self.mostly(
                        row["item_unit_price"], math.inf, share=0.005
                    ),
                    "created_at": row["event_ts"],
                }
            ]

    def country_regions(self):
        for country, region_id in [("XA", 1), ("XB", 1), ("XC", 2)]:
            name = "Costa Brumal" if region_id == 1 else "Interior"
            yield {"country": country, "region_id": region_id, "region_name": name}

    def text(self, n_words):
        separators = (
            "\n",
            "\n\n",
            "\n\n\n",
            "\n" * 6,
            "\r\n",
            "  ",
            "\t",
            "\u00a0",
            "",
        )
        share = self.pick(0.01, 0.2)
        return "".join(
            self.mostly(self.pick(*WORDS), "y😀" * 450, share=0.003)
            + self.mostly(" ", *separators, share=share)
            for _ in range(n_words)
        )

    def manual(self):
        directory = self.pick(
            "manuals/a/1", "manuals/a/1", "manuals/a/2", "manuals/b/1", "manuals//1"
        )
        return self.mostly(
            f"{directory}/{self.pick('guía v1.2.txt', 'notes', 'x.txt')}", "loose.txt"
        )

    def support_docs(self):
        for upload_id in self.random.sample(range(100), 30):
            body = self.text(self.pick(3, 60, 400))
            yield {
                "upload_id": upload_id,
                "source_uri": self.manual(),
                "uploaded_at": self.instant(),
                "body": self.mostly(
                    body, None, "", " ", "\n" * 901, "pump", "pump", share=0.4
                ),
            }

    def vector(self):
        cluster_rng = random.Random(self.random.randrange(4))
        centroid = [cluster_rng.gauss(0, 1) for _ in range(64)]
        noisy_vector = [value + self.random.gauss(0, 0.45) for value in centroid]
        invalid_vectors = (
            [invalid_value, *noisy_vector[1:]]
            for invalid_value in (None, math.nan, -math.inf)
        )
        valid_vector = self.pick(
            noisy_vector, noisy_vector, centroid, [3 * value for value in centroid]
        )
        return self.mostly(
            valid_vector,
            None,
            [],
            [0.0] * 64,
            noisy_vector[:32],
            *invalid_vectors,
            share=0.15,
        )

    def doc_embeddings(self):
        for vector_id in self.random.sample(range(1000), 160):
            source_uri = self.manual()
            chunk_index = self.mostly(self.random.randrange(6), None, 11, -1)
            file_name = source_uri.rpartition("/")[2]
            yield {
                "vector_id": vector_id,
                "chunk_id": f"{file_name}_chunk_{chunk_index}",
                "doc_id": self.mostly(file_name, "other.md"),
                "source_uri": self.mostly(source_uri, None, "manuals/gone/1/old.txt"),
                "chunk_index": chunk_index,
                "content": self.mostly(
                    self.text(8), None, "", '"?"\u2028\x00', share=0.15
                ),
                "embedding": self.vector(),
                "loaded_at": self.pick(at("2025-11-01"), at("2025-11-02")),
            }

    def support_questions(self):
        for query_id in range(25):
            yield {
                "query_id": query_id,
                "content": self.mostly(
                    self.text(3), None, "", "¿?", "42", "unheard", share=0.3
                ),
                "customer_id": self.key("C", 35),
                "asked_at": self.instant(),
                "area": self.pick("a", "b", "A", "", "gone", None),
                "embedding": self.vector(),
            }


def write_edge_case_tables(data_dir: Path, seed: int = 0) -> str:
    for table_name in TABLES:
        rows = list(getattr(EdgeCaseRowGenerator(seed), table_name)())
        for part in range(2):
            write_table(data_dir, table_name, rows[part::2], part)
    return str(data_dir)


def _drop_missing_fields(**fields):
    return {name: value for name, value in fields.items() if value is not MISSING}
