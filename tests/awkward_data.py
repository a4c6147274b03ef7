"""Generate small edge-case tables with ties, skewed keys, boundary values and malformed text.

All names, records and corrupted lines are synthetic test data.
"""

import csv
import io
import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

from ledgerward.plans.bank.preparation import CODEBOOK
from ledgerward.plans.patients.codebooks import MODEL_CODES
from ledgerward.sources import datasets
from tests.helpers import write_dataset

FILES_PER_TABLE = 3
NON_FINITE_VALUES = [math.nan, math.inf, -math.inf]
EDGE_CASE_STRINGS = [
    "",
    " ",
    "a,b",
    'say "hi"',
    "a-b",
    "\u00e9",
    "e\u0301",
    "\uff5e",
    "\U00020bb7",
    "\tx",
]
VALID_TIMES = [
    "12/4/22 8:05",
    "12/04/22 08:05",
    "1/4/23 17:59",
    "1/31/23 18:00",
    " 2/29/24 23:59 ",
]
EDGE_CASE_TIMES = [
    "3/12/23 2:30",
    "1/1/99 0:00",
    "2/29/23 1:00",
    "1/1/23 24:00",
    "1/1/23 1:60",
    "0/0/00 0:00",
    "001/1/23 1:00",
    "1/1/2023 1:00",
    "1/1/23  1:00",
    "1/1/23 1:5",
    "1/1/23 1:00\t",
    "\u0661/1/23 1:00",
    "",
]


class ValueGenerator(random.Random):
    def value(self, typical_values, edge_cases=(), odd_rate=0.04):
        """Sample an edge case or null with probability `odd_rate`, else a typical value, favoring the first."""
        if self.random() < odd_rate:
            return self.choice([None, *edge_cases])
        return (
            typical_values[0] if self.random() < 0.33 else self.choice(typical_values)
        )

    def category(self, codes):
        categories = list(codes)
        return self.value(
            categories,
            [categories[0].lower(), f"{categories[0]} ", "", "Unknown", "Other"],
        )

    def measure(self, min_value, max_value, boundary_values=()):
        typical_values = [
            *boundary_values,
            *(round(self.uniform(min_value, max_value), 2) for _ in range(12)),
        ]
        return self.value(
            [float(number) for number in typical_values],
            [*NON_FINITE_VALUES, -12.5, 0.0],
        )


def write_edge_case_tables(folder: Path, n_rows: int, seed: int = 0) -> str:
    """Write each dataset as several Parquet files and return the data folder."""
    rng = ValueGenerator(seed)
    customers = [_make_bank_customer(rng, index) for index in range(n_rows)]
    record_factories = [
        (
            datasets.CARD_SALES,
            lambda index: {"sale_id": -index * 7 % 1009, **_make_sale(rng)},
        ),
        (datasets.SALES_EXPORT_LINES, lambda index: _make_export_line(rng, index)),
        (datasets.BANK_CUSTOMERS, lambda index: rng.value(customers, odd_rate=0)),
        (
            datasets.PATIENT_REGISTER,
            lambda index: _make_register_patient(rng, 2**62 + index),
        ),
        (
            datasets.PATIENT_DEMOGRAPHICS,
            lambda index: _make_demographic_health_record(rng),
        ),
        (datasets.PATIENT_HEALTH, lambda index: _make_demographic_health_record(rng)),
        (datasets.PATIENT_UPLOADS, lambda index: _make_upload(rng, index)),
        (datasets.ENCODED_PATIENTS, lambda index: _make_encoded_patient(rng)),
        (datasets.PATIENT_FEED, lambda index: _make_feed_line(rng, index)),
    ]
    for dataset, make_record in record_factories:
        records = [make_record(index) for index in range(n_rows)]
        for part in range(FILES_PER_TABLE):
            write_dataset(folder, dataset, records[part::FILES_PER_TABLE], part)
    return str(folder)


def _make_sale(rng: ValueGenerator) -> dict:
    def sample_text(*values):
        return rng.value(
            [*values, f" {values[0]}  ", values[0].upper()], EDGE_CASE_STRINGS, 0.25
        )

    def sample_timestamp():
        return rng.value(VALID_TIMES, EDGE_CASE_TIMES, 0.15)

    return {
        "transaction_date": sample_timestamp(),
        "product": sample_text("Quill", "Lantern"),
        "price": rng.value([100, 200, -100, 0], [3_000_000_000], 0.1),
        "payment_type": sample_text("Visa", "Amex", "Diners"),
        "name": sample_text("Ana", "Bo", f"Rare {rng.randrange(200)}"),
        "city": sample_text("Ana", "Saint-Denis", f"Town {rng.randrange(200)}"),
        "state": sample_text("North", "South", f"State {rng.randrange(40)}"),
        "country": sample_text("United Austland", "Faust", f"Isle {rng.randrange(60)}"),
        "account_created": sample_timestamp(),
        "last_login": sample_timestamp(),
        "latitude": rng.value([0.1, -0.1, 3.0, 3.0 + 1e-11], NON_FINITE_VALUES),
        "longitude": rng.value([0.0, 4.0, -4.0], NON_FINITE_VALUES),
    }


def _make_export_line(rng: ValueGenerator, line_id: int) -> dict:
    sale = _make_sale(rng)
    edge_case_prices = [
        "16,200",
        "$900",
        "+5",
        "1.0",
        "9" * 18,
        "9" * 19,
        " Price ",
        "price",
    ]
    sale["price"] = rng.value([sale["price"]], edge_case_prices, 0.1)
    sale["latitude"] = rng.value(
        [sale["latitude"]], ["12.5N", "1e3", ".5", "5.", "-7"], 0.1
    )
    buffer = io.StringIO()
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(sale.values())
    line = buffer.getvalue()
    truncated = line[: rng.randrange(len(line))]
    line = (
        rng.value(
            [line], ["   ", truncated, truncated, line[:-1], f"{line},", "," * 11], 0.2
        )
        or ""
    )
    return {"line_id": line_id, "file_name": f"export-{line_id % 2}.csv", "line": line}


def _make_bank_customer(rng: ValueGenerator, index: int) -> dict:
    customer = {
        name: (
            rng.measure(0, 9000)
            if dtype == "double"
            else rng.value(range(20, 36), [-7, 0])
        )
        for name, dtype in datasets.BANK_CUSTOMERS.types.items()
    }
    customer.update({name: rng.category(codes) for name, codes in CODEBOOK.items()})
    customer["avg_utilization_ratio"] = rng.measure(
        0, 1, [0.099, 0.1, 0.29, 1, -0.005, -0.05]
    )
    customer["total_ct_chng_q4_q1"] = rng.value([0.1], NON_FINITE_VALUES)
    return {**customer, "clientnum": index * 7919 % 10_007 - 5_000}


def _make_patient_attributes(rng: ValueGenerator) -> dict:
    flags = {name: rng.value([0, 1], [2]) for name in ("hypertension", "heart_disease")}
    return {
        **{name: rng.category(codes) for name, codes in MODEL_CODES.items()},
        **flags,
        "stroke": rng.value([1, 0, 0], [2, -1, rng.randrange(3, 30)]),
        "avg_glucose_level": rng.measure(50, 200, [70, 126, 140]),
    }


def _make_register_patient(rng: ValueGenerator, patient_id: int) -> dict:
    typical_bmis = [
        "25",
        "30.0",
        "18.5",
        "18.55",
        "27.15",
        " 25.04 ",
        f"{rng.uniform(15, 45):.2f}",
    ]
    edge_case_bmis = [
        "N/A",
        "NaN",
        "",
        "27,4",
        "-5",
        "1e1",
        "28.",
        "28\n",
        "27.14999999999999999999",
        "007",
    ]
    age = rng.measure(
        0, 90, [60, 0, 6, 11.5, 12, 18, 18.49, 20, 25, 59.5, 100, 100.5, 400]
    )
    return {
        **_make_patient_attributes(rng),
        "id": patient_id,
        "age": age,
        "bmi": rng.value(typical_bmis, edge_case_bmis, 0.15),
    }


def _make_demographic_health_record(rng: ValueGenerator) -> dict:
    return {
        **_make_patient_attributes(rng),
        "id": rng.value(range(2**62, 2**62 + 500), odd_rate=0),
        "age": rng.value([60, 10, 11, 17, 18, 19, 26, 27, 59], [-3, 0]),
        "bmi": rng.measure(15, 45),
    }


def _make_upload(rng: ValueGenerator, file_id: int) -> dict:
    def make_record():
        values = {
            k: v
            for k, v in _make_demographic_health_record(rng).items()
            if v not in NON_FINITE_VALUES
        }
        invalid_values = ["1", 1.0, 1e20, True, [1], {"id": 1}, 2**31, 2**63, 7]
        key_mapping = {
            key: rng.value([key], [key.upper()]) or "audit" for key in values
        }
        return {
            key_mapping[key]: rng.value([value], invalid_values)
            for key, value in values.items()
        }

    records = [make_record() for _ in range(rng.randrange(4))]
    record_json = json.dumps(make_record())
    body = json.dumps(records, indent=2)
    invalid_bodies = [
        body[:-1],
        body * 2,
        f"{record_json},{record_json}",
        f"{body} x",
        "7",
        "null",
        f"[{record_json},1]",
        "[null]",
    ]
    body = rng.value([body, f"\n {record_json}\n"], invalid_bodies, 0.2) or ""
    record_type = rng.value(["demographic", "health", "health"]) or "other"
    return {"file_id": file_id, "half": record_type, "body": body}


def _make_encoded_patient(rng: ValueGenerator) -> dict:
    codes = {
        name: rng.value(list(codes.values()), [9])
        for name, codes in MODEL_CODES.items()
    }
    patient = {
        **_make_demographic_health_record(rng),
        **codes,
        "age_range": rng.randrange(5),
    }
    return {**patient, "bmi": rng.value([patient["bmi"]], [1.25e-7, -3e15, 12345678.9])}


def _make_feed_line(rng: ValueGenerator, line_id: int) -> dict:
    patient = _make_encoded_patient(rng)
    edge_cases = [
        "",
        "N/A",
        "1e2",
        "+1",
        "-0.9",
        "54.9",
        '"1"',
        str(2**31),
        "1\t",
        ".5",
    ]
    fields = [
        rng.value(
            [patient[name], f" {patient[name]} "],
            [f"{patient[name]}.0"] * 9 + edge_cases,
        )
        for name in datasets.ENCODED_PATIENTS.columns[:-1]
    ]
    line = ",".join(map(str, fields))
    start_time = datetime(2023, 3, 12, 2, 29, 57)
    return {
        "line_id": line_id,
        "feed": rng.value(["file", "database"]) or "fax",
        "received_at": start_time
        + timedelta(milliseconds=rng.randrange(0, 6_000, 250)),
        "sent_at": rng.value(
            [start_time - timedelta(seconds=lag) for lag in range(3)], odd_rate=0.3
        ),
        "line": rng.value(
            [line], [f"{line},extra,{'x' * 5000}", line[:30], "id,gender"], 0.1
        )
        or "",
    }
