"""Lending tables for tests. All customers, loans and documents are synthetic, and some are deliberately malformed."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path
from zoneinfo import ZoneInfo

import pyarrow as pa
import pyarrow.parquet as pq

from scorevigil.sources.schemas import IDENTITY_FLAGS, SCHEMAS

OLD_KEY = "fraud/5.0.0"
NEW_KEY = "fraud/5.0.0/b"
PREVIOUS_KEY = "fraud/4.1.0"
CHICAGO = ZoneInfo("America/Chicago")

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
}

# Period boundaries at midnight, plus local times that are ambiguous or nonexistent during Chicago's DST transitions.
_BOUNDARY_TIMES = [
    datetime.fromisoformat(text)
    for text in (
        "2018-09-15 2018-09-16 2018-10-15 2018-10-16 2018-11-14 2018-11-15 2019-04-01 2019-05-31 2019-07-01 "
        "2019-09-15 2019-10-16 2019-10-30 2019-11-15 2019-11-16 2019-12-01 2019-12-16 2020-01-14 2020-01-15 "
        "2018-11-04T01:30 2019-11-03T01:20 2019-11-03T01:40 2019-11-02T01:30 2019-03-10T02:30"
    ).split()
]


def write_file(path: Path, table: str, rows: list[dict]) -> None:
    """Write rows to a single Parquet file, filling missing columns with null."""
    schema = pa.schema(
        [(name, _ARROW_TYPES[sql_type]) for name, sql_type in SCHEMAS[table].items()]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(folder: Path, **rows: list[dict]) -> str:
    """Write every source table, leaving it empty unless rows are provided."""
    for table in SCHEMAS:
        write_file(folder / f"{table}.parquet", table, rows.get(table, []))
    return str(folder)


def make_score_document(
    old: object = None, new: object = None, previous: object = None
) -> str:
    """Build a JSON score document, omitting scores that are None."""
    scores = {PREVIOUS_KEY: previous, OLD_KEY: old, NEW_KEY: new}
    return json.dumps(
        {key: {"score": score} for key, score in scores.items() if score is not None}
    )


def to_utc(local: datetime) -> datetime:
    return local.replace(tzinfo=CHICAGO).astimezone(timezone.utc).replace(tzinfo=None)


def to_chicago(utc: datetime) -> datetime:
    return utc.replace(tzinfo=timezone.utc).astimezone(CHICAGO).replace(tzinfo=None)


def generate_edge_case_rows(
    loan_count: int = 1500, seed: int = 11
) -> dict[str, list[dict]]:
    """Generate rows for every table. Application 1 and customer 1 are hot keys, and about 5% of values are null."""
    rng = random.Random(seed)

    def maybe_null(value):
        return None if rng.random() < 0.05 else value

    def pick_or_null(*values):
        return maybe_null(rng.choice(values))

    def random_id(count: int, hot_key_rate: float = 0.0):
        return maybe_null(
            1 if rng.random() < hot_key_rate else rng.randint(1, count + 10)
        )

    def random_timestamp():
        if rng.random() < 0.25:
            return rng.choice(_BOUNDARY_TIMES)
        return datetime(2018, 9, 1) + timedelta(
            milliseconds=rng.randrange(502 * 86_400_000)
        )

    def random_score():
        edge_case = rng.choice(
            [
                0.05,
                0.05,
                0.2,
                0,
                -0.0,
                1,
                -1,
                "0.05",
                "NaN",
                "late",
                True,
                [0.3],
                None,
                None,
                1e-9,
            ]
        )
        return (
            edge_case
            if rng.random() < 0.25
            else round(rng.random() ** 4, rng.choice([2, 6]))
        )

    def random_document():
        text = make_score_document(random_score(), random_score(), random_score())
        return pick_or_null(*[text] * 20, text.replace("/", "\\/"), text[:-1], "[]", "")

    def random_amount():
        return pick_or_null(
            Decimal(0),
            Decimal("-199.99"),
            Decimal(1000),
            *[Decimal(rng.randrange(3_000_000)) / 100] * 5,
        )

    def add_duplicates(rows: list[dict]) -> list[dict]:
        rows = rows + rng.sample(rows, len(rows) // 10)
        return rng.sample(rows, len(rows))

    customer_count = loan_count // 2
    loans, decisions = [], []
    for i in range(1, loan_count + 1):
        timestamp, application_id, amount = (
            random_timestamp(),
            random_id(loan_count, hot_key_rate=0.03),
            random_amount(),
        )
        loans.append(
            {
                "id": 2**40 + i * 7,
                "customer_application_id": application_id,
                "customer_id": random_id(customer_count, hot_key_rate=0.1),
                "created_date": maybe_null(timestamp),
                "status": pick_or_null(
                    "current",
                    "late",
                    "paid_off",
                    "charged_off",
                    "rejected",
                    "Current",
                    "late ",
                ),
                "state": pick_or_null("S01", "S02", "S03", "s01", ""),
                "payment_method": pick_or_null("ach", "ach", "wire", "ach "),
                "loan_amount": amount,
                "created_at": maybe_null(
                    timestamp + timedelta(seconds=rng.choice([0, 0, -2, 3]))
                ),
                "amount_cents": maybe_null(
                    int((amount or 0) * 100) + rng.choice([0, 0, 0, 99])
                ),
                "loan_processing_start_time": maybe_null(
                    timestamp + timedelta(minutes=rng.choice([0, 0, 10, 3000]))
                ),
            }
        )
        for minutes in rng.choices(
            [-1, 0, 0, 3, 5, 8, 15, 45, 1440, 1441, 30_000], k=rng.randrange(6)
        ):
            decisions.append(
                (application_id, to_utc(timestamp) + timedelta(minutes=minutes))
            )
    hot_key_start = datetime(2019, 11, 2, 20)
    decisions += [
        (1, hot_key_start + timedelta(minutes=rng.randrange(4000)))
        for _ in range(len(decisions) // 2)
    ]
    rng.shuffle(decisions)

    return {
        "loans": loans,
        "customers": [
            {
                "id": i,
                "high_confidence_fraud_indicator": pick_or_null(True, *[False] * 9),
            }
            for i in range(1, customer_count + 1)
        ],
        "customer_applications": [
            {
                "id": i,
                "product_type": pick_or_null("card", "card", "installment", "CARD"),
                "partner": pick_or_null("direct", "direct", "ñandú", "o'hare", ""),
            }
            for i in range(1, loan_count + 1)
        ],
        "fraud_decisions": add_duplicates(
            [
                {
                    "id": i,
                    "customer_application_id": maybe_null(application_id),
                    "created_at": maybe_null(timestamp),
                    "model_scores": random_document(),
                    "loaded_at": timestamp
                    + timedelta(hours=rng.choice([0, 1, 1, 24, 25, 900])),
                }
                for i, (application_id, timestamp) in enumerate(decisions)
            ]
        ),
        "customer_fraud_reasons": add_duplicates(
            [
                {
                    "customer_id": random_id(customer_count, hot_key_rate=0.1),
                    "customer_fraud_reason_type_id": pick_or_null(1, 2, 3, 4, 5, 99),
                    "created_at": maybe_null(random_timestamp()),
                }
                for _ in range(customer_count // 3)
            ]
        ),
        "fraud_reason_types": [
            {"id": i, "name": name}
            for i, name in enumerate(
                ["stolen card", "stolen card", None, "Zero income, claimed ", "émigré"],
                1,
            )
        ],
        "confirmed_fraud_logs": [
            {
                "id": i,
                "customer_id": random_id(100, hot_key_rate=0.02),
                "created_at": maybe_null(random_timestamp()),
            }
            for i in range(120)
        ],
        "identity_risk": add_duplicates(
            [
                {
                    "customer_application_id": random_id(loan_count),
                    "row_num_recent": pick_or_null(1, 1, 2),
                    **{flag: pick_or_null(0, 0, 1) for flag in IDENTITY_FLAGS},
                }
                for _ in range(loan_count)
            ]
        ),
        "installments": add_duplicates(
            [
                {
                    "loan_id": maybe_null(rng.choice(loans)["id"]),
                    "installment_number": pick_or_null(1, 1, 2),
                    "installment_date": pick_or_null(
                        datetime(2019, 11, 12),
                        datetime(2019, 11, 13),
                        random_timestamp(),
                    ),
                }
                for _ in range(loan_count)
            ]
        ),
        "loan_extracts": add_duplicates(
            [
                {
                    "id": i,
                    "loan_id": pick_or_null(*[loan["id"]] * 9, loan["id"] + 1),
                    "extracted_at": datetime(2019, 11, 4, 6)
                    + timedelta(weeks=rng.randrange(8)),
                    "created_date": pick_or_null(
                        *[f"{loan['created_date']}"] * 9,
                        "2019-02-29 10:00:00.0",
                        "03/04/2019",
                        "",
                    ),
                    "status": pick_or_null(*[loan["status"]] * 3, "late"),
                    "loan_amount": pick_or_null(
                        *[f"{loan['loan_amount']}"] * 9, "$5", "1.005", "", "7"
                    ),
                }
                for i, loan in enumerate(rng.choices(loans, k=loan_count))
            ]
        ),
    }
