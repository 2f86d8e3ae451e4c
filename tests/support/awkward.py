"""Generate a small edge-case dataset. All values, including malformed ones, are synthetic.

Values are sampled from short lists to produce frequent ties, duplicates and conflicts. Keys are skewed:
one customer, one product and one employee each account for about a third of the rows.
"""

import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from tallyhouse.feeds import FEEDS, INVENTORY, SALES, ColumnRole
from tests.support.xlsx import ERROR_CELL, workbook

NAN, INFINITY = float("nan"), float("inf")
_MAX_INT64 = 2**63 - 1

_IDS = [None, 0, -5, _MAX_INT64, -_MAX_INT64 - 1, 2**53 + 1]
_CODES = ["PRD_0001"] * 8 + [
    "prd_0001",
    "PRD-2",
    "PRD_0002",
    "3",
    " PRD_0003",
    "PRD_0004 ",
    "X0",
    "PRD_0005\n",
    "",
]
_CODES += [
    None,
    "LEGACY",
    "PRD_99999999999999999999",
    f"P{_MAX_INT64}",
    "PRD_000000000000000000000006",
    "PRD_٧",
    "A7B8",
]
_MEASURES = [
    None,
    NAN,
    0.0,
    -0.0,
    0.1,
    0.2,
    0.3,
    -0.3,
    0.125,
    1.0,
    2.0,
    -4.0,
    1250.5,
    1250.5,
    99999.99,
    1e9,
]
_NUMBER_TEXTS = [
    "1.250,5",
    "1,250.5",
    "1 250,50",
    "0.375",
    "-2,375",
    ".375",
    "1.234.567,891",
    "1_000",
    "1e3",
    "5.",
]
_NUMBER_TEXTS += [
    "",
    "  ",
    "\t",
    "nan",
    "7%",
    "7d",
    "0x1p3",
    "1\xa0250,5",
    "\xa02,5\u2003",
    "1,,5",
]
_NUMBER_TEXTS += ["+ 3", "0..00", "1~5"]
_NOTES = [None] * 12 + [
    "",
    " ",
    " padded ",
    'say "hi", twice',
    "a\nb",
    "a\r\nb",
    "a\rb",
    "C:\\dir\\",
    '\\"',
]
_NOTES += [
    '""',
    "null",
    "é",
    "e\u0301",
    "注記 😀",
    "#comment",
    "\ufeffmark",
    "\x00",
    "long " * 6000,
]
_INVALID_DATES = [
    None,
    "",
    " ",
    "2023-02-29",
    "27/03/2023",
    "1677-12-31",
    "2262-01-01",
    "2023-1-5",
    "2023-01-05 24:00:00",
]
_INVALID_DATES += [
    "2023-01-05 10:00",
    "2023-01-05T10:00:00Z",
    "1/5/2023T10:00:00",
    "2023-01-05\n",
    "45000",
    "soon",
]
# The first two timestamps fall in DST gaps, so they do not exist in the test session's time zone.
_TIMESTAMPS = [
    datetime(2023, 9, 3),
    datetime(2022, 9, 11, 0, 30),
    datetime(2023, 12, 31, 23, 59, 59, 999999),
    None,
]

_ARROW_TYPES = {
    ColumnRole.ID: pa.int64(),
    ColumnRole.DATE: pa.timestamp("us"),
    ColumnRole.CODE: pa.string(),
    ColumnRole.MEASURE: pa.float64(),
}
_CELL_TYPE = pa.struct([("num", pa.float64()), ("text", pa.string())])


class _EdgeCaseGenerator(random.Random):
    def moment(self):
        if self.random() < 0.1:
            return self.choice(_TIMESTAMPS)
        day = datetime(
            self.choice([2020, 2022, 2023, 2023]),
            self.randint(1, 12),
            self.choice([1, 2, 15, 28]),
        )
        return day + timedelta(hours=self.choice([0, 0, 12, 23]))

    def value(self, feed, column):
        match feed.roles[column]:
            case ColumnRole.DATE:
                return self.moment()
            case ColumnRole.CODE:
                return self.choice(_CODES)
            case ColumnRole.MEASURE:
                return (
                    self.choice(_MEASURES)
                    if self.random() < 0.6
                    else round(self.uniform(-5, 60), 2)
                )
        if self.random() < 0.12:
            return self.choice(_IDS)
        if column == feed.record_id:
            return self.randint(1, 700)
        return (
            1
            if self.random() < 0.35
            else self.randint(1, 90 if column in ("customer_id", "employee_id") else 9)
        )

    def records(self, feed, count, history=()):
        rows = []
        for _ in range(count):
            existing_rows = [*rows, *history]
            if existing_rows and self.random() < 0.15:
                rows.append(dict(self.choice(existing_rows)))
            else:
                note = {} if feed is INVENTORY else {"note": self.choice(_NOTES)}
                rows.append(
                    {column: self.value(feed, column) for column in feed.columns} | note
                )
        return rows

    def date_text(self, timestamp):
        if timestamp is None:
            return self.choice(_INVALID_DATES)
        formats = ["%Y-%m-%d %H:%M:%S", " %Y-%m-%dT%H:%M:%S ", "%-m/%-d/%Y %H:%M:%S"]
        return timestamp.strftime(
            self.choice(
                formats if timestamp.hour else [*formats, "%Y-%m-%d", "%m/%d/%Y"]
            )
        )

    def cell(self, value):
        random_value = self.random()
        if random_value < 0.08:
            return {"num": self.choice([None, NAN]), "text": self.choice(_NUMBER_TEXTS)}
        if value is None:
            return self.choice([None, {"num": None, "text": None}])
        if random_value < 0.3 and value == round(value, 2):
            return {
                "num": None,
                "text": f"{value:,.2f}".translate(
                    self.choice([{}, str.maketrans(",.", ".,")])
                ),
            }
        return {"num": value, "text": "ignored" if random_value > 0.97 else None}

    def delivered(self, feed, record):
        cells = {measure: self.cell(record[measure]) for measure in feed.measures}
        received_at = (record[feed.date_column] or datetime(2023, 5, 5)) + timedelta(
            days=self.choice([0, 7, 7.6, 8, 70])
        )
        return (
            record
            | cells
            | {
                feed.date_column: self.date_text(record[feed.date_column]),
                "received_at": received_at,
            }
        )

    def sheet_cell(self, value):
        random_value = self.random()
        if random_value < 0.02:
            return self.choice(
                [ERROR_CELL, True, "", "12", 7.9, datetime(2023, 1, 1), *_NUMBER_TEXTS]
            )
        if isinstance(value, datetime):
            return (
                self.date_text(value)
                if random_value < 0.4
                else value.replace(microsecond=0)
            )
        if isinstance(value, str):
            return value.replace("\x00", "").replace("\r", "")
        return None if value != value else value

    def workbook(self, feed, records):
        headers = dict(
            self.sample(
                list(feed.headers.items()), len(feed.headers) - (self.random() < 0.2)
            )
        )
        if feed is not INVENTORY:
            headers["Note"] = "note"
        header_row = [
            self.choice([header] * 25 + [column, header.upper()])
            for header, column in headers.items()
        ]
        rows = [
            [self.sheet_cell(record[column]) for column in headers.values()]
            for record in records
        ]
        return workbook(
            [header_row, *rows],
            shared=self.random() < 0.5,
            from_1904=self.random() < 0.3,
        )


def _write(output_dir, table_name, rows, fields):
    pq.write_table(
        pa.Table.from_pylist(rows, pa.schema(fields)),
        f"{output_dir}/{table_name}.parquet",
        row_group_size=200,
    )


def write_edge_case_data(output_dir, seed=1, n_rows=600):
    """Write the staged, raw, workbook and embedding tables to ``output_dir`` and return its path."""
    generator, files = _EdgeCaseGenerator(seed), []

    def add_row_numbers_and_shuffle(records):
        positions = sorted(generator.sample(range(-(2**61), 2**61), len(records)))
        return generator.sample(
            [record | {"row_no": 4 * n} for n, record in zip(positions, records)],
            len(records),
        )

    for feed in FEEDS:
        note_fields = [] if feed is INVENTORY else [("note", pa.string())]
        row_no_fields = [("row_no", pa.int64())]
        history = generator.records(feed, n_rows)
        staged_fields = [
            (column, _ARROW_TYPES[role]) for column, role in feed.roles.items()
        ]
        _write(
            output_dir,
            f"staged_{feed.name}",
            add_row_numbers_and_shuffle(history),
            ([] if feed is SALES else row_no_fields) + staged_fields + note_fields,
        )

        raw_records = [
            generator.delivered(feed, record)
            for record in generator.records(feed, n_rows, history)
        ]
        raw_types = _ARROW_TYPES | {
            ColumnRole.DATE: pa.string(),
            ColumnRole.MEASURE: _CELL_TYPE,
        }
        raw_fields = [("received_at", pa.timestamp("us"))] + [
            (column, raw_types[role]) for column, role in feed.roles.items()
        ]
        _write(
            output_dir,
            f"raw_{feed.name}",
            add_row_numbers_and_shuffle(raw_records),
            row_no_fields + raw_fields + note_fields,
        )

        records = generator.records(feed, n_rows // 2)
        split_points = [0, 0, len(records) // 10, len(records) // 5, len(records)]
        files += [
            (feed.name, generator.workbook(feed, records[start:end]))
            for start, end in zip(split_points, split_points[1:])
        ]

    corrupt_files = [
        ("hr", b""),
        ("sales", b"<html>Sign in</html>"),
        ("sales", files[2][1][:-40]),
    ]
    files += [files[1], *corrupt_files, ("tax", files[2][1])]
    generator.shuffle(files)
    _write(
        output_dir,
        "workbooks",
        [
            {
                "workbook_id": (n - 8) * 2**59,
                "feed": feed,
                "file_name": "same.xlsx",
                "xlsx_bytes": content,
            }
            | {"received_at": datetime(2024, 1, 1 + n)}
            for n, (feed, content) in enumerate(files)
        ],
        [("workbook_id", pa.int64()), ("feed", pa.string()), ("file_name", pa.string())]
        + [("received_at", pa.timestamp("us")), ("xlsx_bytes", pa.binary())],
    )

    def generate_vector():
        latent_factor = generator.gauss()
        entries = [
            generator.gauss() + latent_factor * (index % 4) for index in range(63)
        ] + [0.5]
        return [
            (
                generator.choice([None, NAN, INFINITY, -INFINITY])
                if generator.random() < 0.02
                else x
            )
            for x in entries
        ]

    vectors = [generate_vector() for _ in range(n_rows // 5)] + [
        None,
        [],
        [1.0] * 63,
        [1.0] * 65,
    ]
    embeddings = [
        {"vec_id": vec_id, "embedding": vector}
        for vec_id, vector in enumerate(vectors + vectors[:3])
    ]
    _write(
        output_dir,
        "embeddings",
        embeddings,
        [("vec_id", pa.int64()), ("embedding", pa.list_(pa.float32()))],
    )
    return str(output_dir)
