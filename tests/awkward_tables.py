"""Small test tables with a high rate of dirty data, edge cases and skewed keys.

All names, records and malformed lines are synthetic.
"""

import csv
import io
import math
import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from tabflow.passengers import LAYOUT

HEADER = ",".join(field.heading for field in LAYOUT)
START = datetime(2024, 2, 1)

_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
}
_COLUMN_TYPES = {field.name: _TYPES[field.type] for field in LAYOUT} | {
    "line_no": pa.int32(),
    "quality": pa.int32(),
    "desk": pa.struct([("channel", pa.string()), ("office", pa.int32())]),
}
_TYPICAL_VALUES = {
    "pclass": [1, 2, 3],
    "full_name": [
        "Orv, Mr. Tal",
        "Orv, Mrs. Ina",
        "Quell, Miss. Ula",
        "Quell, Master. Bo",
    ],
    "sex": ["male", "female"],
    "age": [0.42, 8.0, 19.0, 30.0, 47.5, 100.0],
    "sibsp": [0, 1, 3],
    "parch": [0, 2],
    "ticket": ["BLOCK 1"] * 30 + [str(number) for number in range(5, 45)],
    "fare": [0.0, 7.9, 0.1 + 0.2, 26.55, 512.3292],
    "cabin": [None, "B5 B7"],
    "embarked": ["S", "C", "Q"],
}
_EDGE_CASE_VALUES = {
    "pclass": [None, 0, 4],
    "full_name": [
        *[
            None,
            "",
            " Orv, MR. Tal ",
            "no dot",
            "St. Orv, Dr. A",
            "Orv, Señor. A",
            "\\",
            '"',
        ],
        *[
            'Orv, Rev. "Tal"',
            "Orv,\nCol.\r\nTal\r",
            "x" * 5000 + ", Hon. Y",
            "ゼ, Mr. 😀",
        ],
    ],
    "sex": [None, "", "male ", "FEMALE", "ｍ", "😀"],
    "age": [None, math.nan, math.inf, -math.inf, -3.0, 230.0],
    "sibsp": [None, -1],
    "parch": [None, -1],
    "ticket": [None, "", " ", "null"],
    "fare": [None, math.nan, math.inf, -0.0, -52.0, 1e-300],
    "cabin": ["", " ", "#1"],
    "embarked": [None, "", "s", " Q"],
}
_EDGE_CASE_LINES = [
    "",
    " ",
    HEADER,
    ",,,,,,,,,,,",
    '"","","","","","","","","","","",""',
    '+7,"1",3,"Orv, Mr. ""Tal""",male,.5,0,0,a\\,1e2,"""",S',
    '9000000000,0,003,"Orv, Mr. Tal",male,5.,0,0,1,-1.5E-2, ,S',
    "8,0,3,Orv, Mr. Tal,male,5,0,0,1,1,,S",
    '8,0,3,"Orv, Mr. Tal,male,5,0,0,1,1,,S',
    '8,0,3,"Orv" Tal,male,5,0,0,1,1,,S',
    '8,0,3,Orv "Tal",male,5,0,0,1,1,,S',
    "8,0,3,Orv,male,5,0,0,1,1,,S,",
    "8,0,2.5,Orv,male,5,0,0,1,1,,S",
    "8,yes,3,Orv,male,5,0,0,1,1,,S",
    "8,0, 3,Orv,male,5,0,0,1,1,,S",
    "8,0,2147483648,Orv,male,5,0,0,1,1,,S",
    "9223372036854775808,0,3,Orv,male,5,0,0,1,1,,S",
    *[
        f"8,0,3,Orv,male,{age},0,0,1,1,,S"
        for age in ("NaN", "1e999", "5d", "0x1p3", "５", ".")
    ],
    '8,0,3,"' + '""a,' * 5000 + '",male,5,0,0,1,1,,S',
]


def write_edge_case_tables(output_dir):
    """Write each table as a directory of three Parquet files."""
    rng = random.Random(7)
    bookings = _make_bookings(rng)
    tables = {
        "passengers": _make_passengers(rng),
        "bookings": bookings,
        "outcomes": _make_outcomes(rng, bookings),
        "saved_models": _make_saved_models(rng, bookings),
        "manifest_lines": _make_manifest_lines(rng),
        **_make_other_tables(rng),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        table = pa.table(
            {
                key: pa.array([row[key] for row in rows], _COLUMN_TYPES.get(key))
                for key in rows[0]
            }
        )
        (output_dir / f"{name}.parquet").mkdir()
        rows_per_file = len(rows) // 3 + 1
        for part in range(3):
            path = output_dir / f"{name}.parquet" / f"{part}.parquet"
            pq.write_table(table.slice(part * rows_per_file, rows_per_file), path)


def _record(rng):
    return {
        name: rng.choice(
            (_EDGE_CASE_VALUES if rng.random() < 0.1 else _TYPICAL_VALUES)[name]
        )
        for name in _TYPICAL_VALUES
    }


def _make_typical_record():
    return {name: values[0] for name, values in _TYPICAL_VALUES.items()}


def _label(rng, record):
    if rng.random() < 0.1:
        return rng.choice([None, -1, 2, 9])
    return int(rng.random() < (0.7 if record["sex"] == "female" else 0.25))


def _make_passengers(rng):
    ids = [rng.randrange(1, 700) for _ in range(600)] + [
        -5,
        2**53,
        2**53 + 1,
        2**63 - 1,
    ]
    records = [_record(rng) for _ in ids]
    rows = [
        {"passenger_id": i, "survived": _label(rng, r), **r}
        for i, r in zip(ids, records)
    ]
    base_row = {"passenger_id": 800, "survived": 0, **_make_typical_record()}
    swapped_nulls = [
        base_row | {"sibsp": None, "parch": 1},
        base_row | {"sibsp": 1, "parch": None},
    ]
    duplicates = [
        base_row | {"passenger_id": i, "survived": i % 2} for i in range(900, 910)
    ] * 25
    return rows + rows[:20] + swapped_nulls + duplicates


def _make_bookings(rng):
    rows = []
    for booking_id in range(1, 401):
        booked_at = START + timedelta(
            days=rng.choice([0, 28, 29, 38, 59, 60]), minutes=150
        )
        delay = rng.choice(
            [timedelta(0), timedelta(hours=1), timedelta(hours=1, microseconds=1)]
        )
        rows.append(
            {
                "booking_id": booking_id,
                "passenger_id": rng.choice(
                    [650, rng.randrange(600, 900), rng.randrange(600, 900)]
                ),
                **_record(rng),
                "booked_at": booked_at,
                "received_at": booked_at + delay * rng.choice([1, 1, 1, 2000]),
                "requests": rng.choice(
                    [None, [], [""], [None, "cot"], ['a "b", c', "é\n"]]
                ),
                "desk": rng.choice([None, {}, {"channel": "web", "office": 3}]),
            }
        )
    return rows + rows[:15] + rows[:1] * 150


def _make_outcomes(rng, bookings):
    month = timedelta(days=30)
    microsecond = timedelta(microseconds=1)
    rows = []
    for outcome_id, booking in enumerate(rng.choices(bookings[:400], k=350)):
        delay = rng.choice(
            [-microsecond, timedelta(0), timedelta(days=3), month, month + microsecond]
        )
        rows.append(
            {
                "outcome_id": outcome_id,
                "passenger_id": booking["passenger_id"] + rng.choice([0] * 9 + [5000]),
                "survived": _label(rng, booking),
                "reported_at": booking["booked_at"] + delay,
                "received_at": booking["booked_at"] + month * 2,
            }
        )
    return rows + rows[:15]


def _make_saved_models(rng, bookings):
    def make_model(model_id, saved_at, **overrides):
        return {
            "model_id": model_id,
            "saved_at": saved_at,
            "intercept": rng.uniform(-1, 1),
            "weights": [
                rng.uniform(0, limit)
                for limit in (-1, 3, -0.02, -0.3, -0.1, 0.01, 1, 1)
            ],
            "age_fill": rng.uniform(20, 30),
            "fare_fill": rng.uniform(20, 30),
            "embarked_fill": rng.choice("CQX"),
            "sex_vocab": ["male", "female"],
            "embarked_vocab": ["S", "Q", "C"],
            "title_vocab": ["Mr", "", "Miss"],
        } | overrides

    booking_received_at = sorted(booking["received_at"] for booking in bookings)[300]
    return [
        make_model(2, START + timedelta(days=20), intercept=0.0, weights=[0.0] * 8),
        make_model(
            3,
            booking_received_at,
            title_vocab=[],
            weights=[90.0 * (-1) ** i for i in range(8)],
        ),
        make_model(
            5, booking_received_at, weights=[rng.uniform(-1e-9, 1e-9) for _ in range(8)]
        ),
        make_model(2**40, START + timedelta(days=10)),
    ]


def _make_manifest_lines(rng):
    def to_csv_line(values):
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="").writerow(values)
        return buffer.getvalue().replace("\n", " ").replace("\r", " ")

    def make_csv_lines(headers, count):
        rows = [
            {"passenger_id": n, "survived": n % 2, **_record(rng)} for n in range(count)
        ]
        columns = {field.heading: field.name for field in LAYOUT}
        return [
            to_csv_line(headers),
            *[
                to_csv_line([r.get(columns.get(name)) for name in headers])
                for r in rows
            ],
        ]

    default_headers = HEADER.split(",")
    files = {
        1: make_csv_lines(default_headers, 150) + _EDGE_CASE_LINES,
        2: make_csv_lines([*reversed(default_headers), "Remarks"], 20),
        3: make_csv_lines([name for name in default_headers if name != "Survived"], 10),
        4: make_csv_lines([*default_headers[:-2], "Cabin ", "embarked"], 5),
        5: [HEADER],
        6: [
            '"' + HEADER.replace(",", '","') + '",Age,',
            "1,0,3,Orv,male,,0,0,1,1,,S,old,",
        ],
        7: ['"' + HEADER, "1,0,3,Orv,male,5,0,0,1,1,,S"],
        8: ["", HEADER, "1"],
    }
    lines = [
        (file_id, line_no, text)
        for file_id, texts in files.items()
        for line_no, text in enumerate(texts, 1)
    ]
    lines += [(-(2**40), 2, HEADER), (-(2**40), 9, "1,0,3,Orv,male,5,0,0,1,1,,S")]
    return [
        {"line_id": line_id, "file_id": file_id, "line_no": line_no, "raw_line": text}
        for line_id, (file_id, line_no, text) in enumerate(lines)
    ]


def _make_other_tables(rng):
    amounts = [None, math.nan, math.inf, -5.0, 10.25, 99.0]
    return {
        "orders": [
            {
                "o_orderkey": key,
                "o_custkey": rng.choice([None, 1, 1, rng.randrange(30)]),
                "o_orderstatus": rng.choice([None, "F", "f", "O"]),
                "o_totalprice": rng.choice(amounts),
                "o_orderpriority": rng.choice(
                    [None, "", "7", "1-URGENT", "4-NOT SPECIFIED"]
                ),
            }
            for key in range(120)
        ],
        "customer": [
            {
                "c_custkey": key,
                "c_acctbal": rng.choice(amounts),
                "c_mktsegment": rng.choice([None, "", "UNKNOWN", "BUILDING"]),
            }
            for key in range(20)
        ],
        "documents": [
            {
                "doc_id": key,
                "lang": rng.choice([None, "", "en", "de"]),
                "source": rng.choice([None, *"abcdefghijkl"]),
                "n_chars": rng.choice([None, *range(10, 500, 45)]),
            }
            for key in range(300)
        ],
        "labels": [
            {"doc_id": key, "quality": rng.choice([None, 7, 0, 0, 1, 1])}
            for key in range(50, 350)
        ],
    }
