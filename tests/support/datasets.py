"""Small edge-case datasets for tests.

All data is synthetic, and the malformed strings are intentional.
"""

import random
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tests.support.rows import HEADER, at, make_raw_row, make_csv_line, transaction
from txnflow.data_folder import TABLE_SCHEMAS
from txnflow.functions.cells import MISSING_TOKENS
from txnflow.functions.transactions import TRANSACTION_TYPES
from txnflow.schemas import (
    BALANCE_COLUMNS,
    BUSINESS_COLUMNS,
    NAME_COLUMNS,
    TEXT_COLUMNS,
)

MAX_MONEY = "9999999999999999.99"

# The last two names sort in opposite orders by code point and by UTF-16 code unit.
NAMES = [
    "C1",
    "c1",
    " C1",
    "nan",
    "\t",
    "\u00a0",
    "O'Neil\\",
    '${x}"',
    "\uff21",
    "\U0001f600",
]
AMOUNTS = ["0.01", "999.99", "1000", "9999.99", "10000", "200000", MAX_MONEY, "0", "-5"]
IN_RANGE_NUMBERS = [
    *"7|7.0|7.9|-1.9|+73.|.5|1e2| 1E3 |2.5e-1|1.005|-0.005|0.004|0e99|1e-400|00012.50".split(
        "|"
    ),
    *"abc|1,000|1d|0x1F|١٢|--3|1e|.|5\n|\t5| |1_000".split("|"),
    "0." + "9" * 60,
    "9" * 45 + "e-43",
    "2147483647.9",
    "-2147483648.9",
]
OUT_OF_RANGE_NUMBERS = [
    "inf",
    " -Infinity",
    "1e17",
    "1e99999999999",
    "9" * 400,
    MAX_MONEY + "5",
]


def write_dataset(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    for name, rows in tables.items():
        schema = to_arrow_schema(TABLE_SCHEMAS[name].toNullable())
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def empty_tables():
    return {name: [] for name in TABLE_SCHEMAS}


def edge_case_tables(seed=0):
    """Generate shuffled tables with ties, duplicates, nulls, boundary values and key skew.

    The hot key accounts for about a third of the rows.
    """
    rng = random.Random(seed)
    history = _generate_job_history(rng)
    tables = {
        "staged_transactions": _generate_staged_rows(rng),
        "raw_transactions": _generate_raw_rows(rng),
        **_generate_landing_tables(rng),
        "load_requests": _generate_load_requests(rng),
        "mark_log": _generate_watermark_log(rng),
        "job_history": history,
        "job_events": _generate_job_events(rng),
        "status_requests": [
            {
                "lookup_id": i,
                "job_id": _skewed_choice(rng, _job_id(1), ids),
                "asked_at": at(i),
            }
            for ids in [
                [*(job["id"] for job in history), _job_id(999), "", "\U0001f600" * 36]
            ]
            for i in range(120)
        ],
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _skewed_choice(rng, hot_value, choices):
    return hot_value if rng.random() < 1 / 3 else rng.choice(choices)


def _job_id(number):
    return f"00000000-0000-4000-8000-{number:012}"


def _generate_staged_rows(rng):
    names = [*NAMES, *(f"C{i}" for i in range(2, 12)), "", "  "]
    types = [*TRANSACTION_TYPES, "CASH_OUT", "CASH_OUT", "payment", "DEBIT "]
    rows = []
    for i in range(480):
        batch_index = i // 60
        business_fields = {
            "step": rng.choice(
                [-1, 0, *(batch_index * 90 + offset for offset in range(-40, 30, 4))]
            ),
            "type": _skewed_choice(rng, "TRANSFER", types),
            "amount": _skewed_choice(rng, "50", AMOUNTS),
            "nameorig": _skewed_choice(rng, "HUB", names),
            "namedest": _skewed_choice(rng, "HUB", names),
            "isfraud": rng.choice([0] * 12 + [1, 7]),
            "isflaggedfraud": rng.choice([0, 0, 0, 1, -1]),
            **{
                c: rng.choice(["0", "0", "50", f"-{MAX_MONEY}"])
                for c in BALANCE_COLUMNS
            },
        }
        if rows and rng.random() < 0.15:
            original_row = _skewed_choice(rng, rows[0], rows)
            business_fields = {
                column: original_row[column] for column in BUSINESS_COLUMNS
            }
        batch_metadata = {
            "batch_id": (
                None if rng.random() < 0.05 else f"{NAMES[batch_index + 2]} batch"
            ),
            "loaded_at": at(batch_index * 200) if batch_index else None,
        }
        rows.append(
            transaction(
                (batch_index - 1) * 2**40 + i, **business_fields, **batch_metadata
            )
        )
    for i in range(30):
        names = ("C1", "mule") if i % 2 else ("mule", "C1")
        overrides = {
            "type": "TRANSFER" if i % 2 else "CASH_OUT",
            **dict(zip(NAME_COLUMNS, names)),
        }
        rows.append(
            transaction(
                2**39 + i, step=rng.choice([0, 23, 24, 47, 48, 49, 200]), **overrides
            )
        )
    return [*rows, transaction(7 * 2**40, step=2**31 - 1, loaded_at=at(1400))]


def _generate_raw_rows(rng):
    rows = []
    for i in range(300):
        export_id = _skewed_choice(rng, 1, [1, 2, 3, 4])
        overrides = {}
        for column in rng.sample(BUSINESS_COLUMNS, rng.randrange(4)):
            is_text = column in TEXT_COLUMNS
            in_range = (
                [*NAMES, "  ", "\U0001f600" * 32] if is_text else IN_RANGE_NUMBERS
            )
            out_of_range = (
                ["x" * 33, "x" * 65]
                if is_text
                else [*OUT_OF_RANGE_NUMBERS, "2147483648"]
            )
            choices = (
                out_of_range
                if export_id == 3 and i > 100
                else [*in_range, None, rng.choice(MISSING_TOKENS)]
            )
            overrides[column] = rng.choice(choices)
        rows.append(make_raw_row(7 * i - 50, export_id=export_id, **overrides))
    return rows


def _generate_landing_tables(rng):
    def quote(cell):
        return '"' + cell.replace('"', '""') + '"'

    numbers = [quote(cell) for cell in IN_RANGE_NUMBERS if "\n" not in cell]
    reversed_column_lines = [
        ",".join(line.split(",")[::-1])
        for line in (HEADER.upper(), make_csv_line(step=5))
    ]
    lines_by_path = {
        "a/big.csv": [
            HEADER,
            *(make_csv_line(step=rng.choice(numbers), amount=n) for n in numbers * 3),
        ],
        "a b/1% + more.csv": [
            "",
            HEADER,
            "",
            make_csv_line(nameorig=quote('x,"y"')),
            HEADER,
            "1,DEBIT",
        ],
        "a-b/été [1].csv": reversed_column_lines,
        "A/x=1/twice.csv": [
            f"{HEADER},Amount,memo",
            make_csv_line(namedest='""') + ",99,a\\",
            " ",
        ],
        "quoted.csv": [
            ",".join(map(quote, line.split(","))) for line in (HEADER, make_csv_line())
        ],
        "overlong.csv": [HEADER, make_csv_line(), make_csv_line() + ","],
        "lacking.csv": [HEADER.replace("amount", " amount").replace("step,", ""), "x"],
        "lacking and overlong.csv": ["step", "1,2"],
        "unfit.csv": [HEADER, make_csv_line(), make_csv_line(amount="1e17")],
        "header only.csv": [HEADER],
        "blank.csv": ["", ""],
        "empty.csv": [],
        "notes.txt": [HEADER, make_csv_line()],
        "loud.CSV": [HEADER, make_csv_line()],
    }
    files = [
        {"file_id": i, "file_path": path, "batch_id": _job_id(i), "arrived_at": at(-i)}
        for i, path in enumerate(lines_by_path)
    ]
    lines = [
        {"file_id": i, "line_no": 3 * n - 4, "line_text": line}
        for i, file_lines in enumerate([*lines_by_path.values(), ["of no listed file"]])
        for n, line in enumerate(file_lines)
    ]
    return {"csv_files": files, "csv_lines": lines}


def _generate_load_requests(rng):
    offsets = [-5, 0, 0, 10, 30, 1000, 2**63 - 1]
    limits = [-1, 0, 10, 10, 20, 2**63 - 1]
    return [
        {
            "request_id": 2 * i,
            "export_id": rng.choice([1, 1, 2, 3, 3, 9]),
            "row_offset": rng.choice(offsets),
            "row_limit": rng.choice(limits),
            "is_append": i > 20 or rng.random() < 0.6,
            "batch_id": _job_id(i),
            "requested_at": at(i),
        }
        for i in range(36)
    ]


def _generate_watermark_log(rng):
    values = ["5", "5", "-3", "007", "300", str(2**40 + 130), "9" * 18]
    values += ["9" * 19, "12\n", "+4", None]
    records = [
        {
            "name": _skewed_choice(rng, "busy", [f"reader {n}" for n in range(25)]),
            "entity": rng.choice(["staged_transactions"] * 5 + ["other", None]),
            "expression": rng.choice(["step", "step", "id", "id", "loaded_at", None]),
            "type": rng.choice(["column_int"] * 5 + ["column_date"]),
            "value": rng.choice(values),
            "modified_time": at(rng.randrange(4)),
        }
        for _ in range(150)
    ]
    pipeline_watermarks = {
        "step_mark": "300",
        "id_mark": str(2**41),
        "loaded_at_mark": at(600).isoformat(),
    }
    # Simulate clock skew: the writer's clock is a century ahead.
    future_time = at().replace(year=2125)
    records += [
        {
            "name": name,
            "type": "column_int",
            "value": value,
            "modified_time": future_time,
        }
        for name, value in pipeline_watermarks.items()
    ]
    return [{"mark_id": i, **record} for i, record in enumerate(records)]


def _generate_job_metrics(rng):
    errors = [
        None,
        "",
        " lost 12 of 345 \nat line 2",
        "lost 7 of 8",
        "Lost 7\r\n",
        "٣ left",
    ]
    return {
        "duration_sec": rng.choice([None, Decimal("0.01"), Decimal("99999999.99")]),
        "rows_read": rng.choice([None, 0, 2**40]),
        "rows_written": rng.choice([None, 0, 5]),
        "error_text": rng.choice(errors),
    }


def _generate_job_history(rng):
    timestamps = [None, None, *(at(200 * n) for n in range(9)), at(160), at(1e-6 / 60)]
    return [
        {
            "id": _job_id(i) if i else "short",
            "job_type": rng.choice(["full", "full", "incremental", "Full"]),
            "status": rng.choice(
                ["queued", "running", "FAILED", *["success", "failed"] * 2]
            ),
            "started_at": rng.choice(timestamps),
            "finished_at": rng.choice(timestamps),
            **_generate_job_metrics(rng),
        }
        for i in range(140)
    ]


def _generate_job_events(rng):
    events = []
    for i in range(200):
        status = rng.choice(["queued", "running", "success", "failed", "paused"])
        event = {
            "event_id": i,
            "job_id": _job_id(_skewed_choice(rng, 139, range(115, 165))),
            "job_type": rng.choice(["full", "incremental", None]),
            "status": status,
            "event_time": at(rng.randrange(5)),
            **_generate_job_metrics(rng),
        }
        events += [event] * rng.choice([1, 1, 1, 3])
    return events
