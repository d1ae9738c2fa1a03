"""Small synthetic input tables with a high density of edge cases.

Values are sampled from short lists, so ties, boundary values and duplicate keys are common. The data is skewed:
one card accounts for a third of the rows.
"""

from __future__ import annotations

import csv
import io
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import product

from tests.building import alert, make_feed_message, transaction
from tillwatch.sources.csv_files import HEADER

FLEET_CARD = "CRD-0000000001"
CARDS = (
    [FLEET_CARD] * 6
    + ["crd-0000000001", "", "#1", " C"]
    + [f"CRD-{i}" for i in range(8)]
)
# U+FF5E sorts before the emoji by code point, but after it in UTF-16.
MERCHANTS = [
    "Volt, Inc",
    'Taxi "Bleu"',
    "back\\slash",
    "Café",
    "Café",
    "",
    " pad ",
    "～",
    "🛒" * 100,
]
MERCHANTS += [f"shop {i}" for i in range(25)]
CATEGORIES = ["fuel", "fuel", "fuel ", "Fuel", "", "dining", "a.b`c"]
COUNTRIES = ["QM", "QM", "QM", "qm", "XA", "XB", "", "～", "🛒"]
CITIES = [None, "", "Exampleton", "two\nlines", "cr\rlf\r\n"]
AMOUNTS = [
    "0.00",
    "0.01",
    "1.00",
    "2.01",
    "3.00",
    "7.00",
    "7.00",
    "15.00",
    "20.50",
    "31.00",
    "62.99",
    "500.00",
]

ONE_MICROSECOND = timedelta(microseconds=1)
# Start times fall near day and week boundaries and the daylight saving time gaps in America and Europe.
HISTORY_STARTS = [
    "03-08 01:00",
    "03-09 01:00",
    "03-16 01:00",
    "03-17 23:00",
    "03-18 23:00",
    "03-30 01:00",
]
HISTORY_STARTS += ["03-30 23:00", "04-06 23:00", "04-07 04:30", "04-13 21:00"]
FEED_STARTS = ["04-14 22:30", "04-15 22:30", "04-16 11:00", "04-18 00:00"]
DELAYS = [
    timedelta(0),
    timedelta(seconds=3),
    timedelta(seconds=3),
    timedelta(hours=5),
    timedelta(hours=24),
]
DELAYS += [timedelta(hours=24) + ONE_MICROSECOND, -ONE_MICROSECOND]

INVALID_OVERRIDES = [
    {"transaction_id": None},
    {"transaction_id": "x" * 21},
    {"tx_timestamp": None},
    {"card_id": None},
    {"amount": Decimal("-0.01")},
    {"amount": Decimal("10000000000.00")},
    {"amount": Decimal("-10000000000.00")},
    {"currency": "EURO"},
    {"merchant": "🛒" * 101},
    {"category": None, "country": "QM "},
    {"city": "y" * 101},
    {"is_fraud": None},
]

# Synthetic CSV records, deliberately corrupted.
_VALID_LINE = "TX-X,2025-03-03T10:00:00,C,1.00,EUR,m,fuel,QM,town,True"
CORRUPT_LINES = [
    " ",
    "\t",
    HEADER,
    _VALID_LINE + ",",
    _VALID_LINE.rsplit(",", 1)[0],
    ",,,,,,,,,",
    '"","","","","","","","","",""',
    *[
        _VALID_LINE.replace(",m,", f",{merchant},")
        for merchant in ('"open', 'a"b', '"a"b', ' "a"', '"a\\"')
    ],
    _VALID_LINE.replace(",m,", ',"' + 'a""' * 9000 + '",'),
    *[_VALID_LINE.replace("1.00", text) for text in ("1e3", "+1", ".5", "1.", " 1")],
    *[
        _VALID_LINE.replace("1.00", text)
        for text in ("-0.005", "-3", "9999999999.995", "", "٣")
    ],
    *[
        _VALID_LINE.replace("03-03T10:00:00", text)
        for text in ("02-29T10:00:00", "03-03T24:00:00", "03-03", "3-3T1:0:0")
    ],
    *[
        _VALID_LINE.replace("10:00:00", text)
        for text in ("10:00:60", "10:00:00Z", "10:00:00.5")
    ],
    *[_VALID_LINE.replace("True", text) for text in ("on", "True ", "", "YES", "n")],
    _VALID_LINE.replace("fuel,QM", ",").replace("1.00", ""),
]


def _generate_payment(
    rng: random.Random, tx_number: int, start_times: list[str]
) -> dict:
    start = datetime.fromisoformat(f"2025-{rng.choice(start_times)}")
    tx_timestamp = (
        start
        + timedelta(minutes=5 * rng.randrange(30))
        + rng.choice([0, 0, 0, 0, 1, -1]) * ONE_MICROSECOND
    )
    return transaction(
        tx_number,
        tx_timestamp,
        rng.choice(AMOUNTS),
        card_id=rng.choice(CARDS),
        merchant=rng.choice(MERCHANTS),
        category=rng.choice(CATEGORIES),
        country=rng.choice(COUNTRIES),
        city=rng.choice(CITIES),
        is_fraud=rng.random() < 0.3,
    )


def _generate_correction(rng: random.Random, payment: dict) -> dict:
    return rng.choice(
        [
            {},
            {"is_fraud": not payment["is_fraud"]},
            {"amount": Decimal("9.99")},
            {"card_id": "CRD-MOVED"},
            {"country": "XZ"},
            {"category": "vouchers"},
            {"city": None},
            {"tx_timestamp": payment["tx_timestamp"] - timedelta(hours=2)},
        ]
    )


def _generate_feed(
    rng: random.Random, history: list[dict], new_payments: list[dict]
) -> list[dict]:
    messages = [
        make_feed_message(0, payment, rng.choice(DELAYS)) for payment in new_payments
    ]
    payments_to_correct = rng.choices(new_payments, k=200)
    messages += [
        make_feed_message(
            0, payment, rng.choice(DELAYS), **_generate_correction(rng, payment)
        )
        for payment in payments_to_correct
    ]
    messages += [
        make_feed_message(0, rng.choice(new_payments), timedelta(hours=6), **overrides)
        for overrides in INVALID_OVERRIDES * 2
    ]
    arrival = {"received_at": datetime(2025, 4, 15, 9)}
    messages += [
        make_feed_message(0, payment, **arrival, **_generate_correction(rng, payment))
        for payment in rng.choices(history, k=80)
    ]
    clock_skewed_payments = [
        transaction(9000 + year, datetime(year, 1, 1), is_fraud=True)
        for year in (1969, 2026)
    ]
    messages += [
        make_feed_message(0, payment, **arrival) for payment in clock_skewed_payments
    ]
    # Assign message IDs in random order so that versions often arrive out of order.
    rng.shuffle(messages)
    messages_with_ids = [
        row | {"message_id": message_id} for message_id, row in enumerate(messages)
    ]
    return messages_with_ids + rng.choices(messages_with_ids, k=60)


def _format_csv_record(rng: random.Random, payment: dict) -> str:
    buffer = io.StringIO()
    fields = payment | {
        "tx_timestamp": payment["tx_timestamp"].isoformat(rng.choice("T "), "seconds"),
        "amount": f"{payment['amount']}{rng.choice(['', '5', '49999'])}",
        "city": rng.choice([None, "Exampleton", "stray\rreturn"]),
        "is_fraud": rng.choice(
            ["True", "t", "YES", "1"]
            if payment["is_fraud"]
            else ["False", "F", "no", "0"]
        ),
        **{
            name: payment[name] or "?"
            for name in ("card_id", "merchant", "category", "country")
        },
    }
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    csv.writer(buffer, lineterminator="", quoting=quoting).writerow(fields.values())
    return buffer.getvalue()


def _generate_csv_lines(rng: random.Random, history: list[dict]) -> list[dict]:
    records = [_format_csv_record(rng, payment) for payment in history]
    files = {
        (1, "clean.csv"): records[:40],
        (8, "b+c 100%.csv"): records[20:120] + [""],
        (8, "_a=1.csv"): [""] + records[120:220],
        (8, "header only.csv"): [],
        (15, ""): records[200:230],
        (15, "zweimal/größer *?.csv"): records[229:240],
        (22, "corrupt.csv"): records[240:260] + CORRUPT_LINES,
    }
    lines = [
        {
            "delivered_on": date(2025, 3, day),
            "file_name": name,
            "line_no": line_no,
            "line_text": text,
        }
        for (day, name), body in files.items()
        # The first line is treated as the header even if it looks like a record.
        for line_no, text in enumerate(
            [records[-1] if name == "_a=1.csv" else HEADER, *body], start=1
        )
    ]
    rng.shuffle(lines)
    return [line | {"line_id": line_id} for line_id, line in enumerate(lines)]


def _generate_scores(rng: random.Random, payments: list[dict]) -> list[dict]:
    lags = [
        timedelta(0),
        timedelta(seconds=2),
        timedelta(minutes=10),
        timedelta(minutes=10) + ONE_MICROSECOND,
        -ONE_MICROSECOND,
    ]
    scorers = {
        "incumbent": lambda payment: rng.choice(
            [0.0, 0.1, 0.5, 0.5, 0.9, 1.0, None, -1.0, 1.5, float("nan")]
        ),
        "challenger": lambda payment: rng.random()
        ** (0.3 if payment["is_fraud"] else 3),
        "no frauds": lambda payment: None if payment["is_fraud"] else 0.7,
        "only frauds": lambda payment: (
            rng.choice([0.2, 0.8]) if payment["is_fraud"] else -1.0
        ),
    }
    score_rows = [
        {
            "transaction_id": payment["transaction_id"],
            "scorer": scorer,
            "scored_at": payment["tx_timestamp"] + rng.choice(lags),
            "score": score_fn(payment),
        }
        for payment in payments
        for scorer, score_fn in scorers.items()
        if rng.random() < 0.8
    ]
    return score_rows + rng.choices(score_rows, k=100)


def _generate_alerts(rng: random.Random, payments: list[dict]) -> list[dict]:
    alerts = []
    for payment in payments:
        stale_payment = payment | _generate_correction(rng, payment)
        null_overrides = rng.choice(
            [{}, {}, {}, {"amount": None, "fraud_score": None, "country": None}]
        )
        alerts.append(alert(stale_payment, **null_overrides))
        if rng.random() < 0.1:
            alerts.append(
                alert(
                    payment,
                    alert_timestamp=payment["tx_timestamp"] + timedelta(minutes=30),
                )
            )
    return alerts


def _generate_reports(rng: random.Random, payments: list[dict]) -> list[dict]:
    lags = [
        timedelta(0),
        timedelta(minutes=5),
        timedelta(minutes=60),
        timedelta(hours=-2),
        timedelta(days=9),
        ONE_MICROSECOND,
    ]
    reports = [
        {
            "report_id": report_id,
            "reported_at": payment["tx_timestamp"] + rng.choice(lags),
            "card_id": rng.choice([None, payment["card_id"]]),
            "transaction_id": rng.choice(
                [None, "unknown", *[payment["transaction_id"]] * 6]
            ),
        }
        for report_id, payment in enumerate(rng.choices(payments, k=250))
    ]
    return reports + rng.choices(reports, k=20)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate the rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    history = [
        _generate_payment(rng, tx_number, HISTORY_STARTS) for tx_number in range(600)
    ]
    history.append(
        transaction(
            600, "2025-04-09 03:00:00", "99999999.99", category="late", country="ZZ"
        )
    )
    new_payments = [
        _generate_payment(rng, tx_number, FEED_STARTS)
        for tx_number in range(1000, 1400)
    ]
    request_filters = enumerate(
        product(
            [None, "nobody", *CARDS[4:9]], [None, date(2025, 3, 18), date(2020, 1, 1)]
        )
    )
    return {
        "card_transactions": history,
        "transaction_feed": _generate_feed(rng, history, new_payments),
        "csv_lines": _generate_csv_lines(rng, history),
        "stored_alerts": _generate_alerts(rng, history[::2] + new_payments[::8]),
        "risk_scores": _generate_scores(rng, history + new_payments),
        "alert_requests": [
            {"request_id": n, "card_id": card, "alert_date": day}
            for n, (card, day) in request_filters
        ],
        "fraud_reports": _generate_reports(rng, history),
    }
