"""Small input tables. Every id, name and piece of corrupted text in here is made up for the tests."""

import csv
import io
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from farelake.sources.schemas import RECORD_COLUMNS, SCHEMAS

HEADER = ",".join(RECORD_COLUMNS)


def record(
    booking="b",
    customer="c",
    day="2021-01-04",
    time="10:00:00",
    origin="A",
    destination="B",
    back_from="0",
    back_to="0",
    carrier="X",
    back_carrier="0",
    gmv=10.0,
    tickets=1,
):
    """Build a purchase record, defaulting to a valid one-way trip."""
    return (
        booking,
        customer,
        day,
        time,
        origin,
        destination,
        back_from,
        back_to,
        carrier,
        back_carrier,
        gmv,
        tickets,
    )


def _to_arrow_table(table_name, rows):
    schema = SCHEMAS[table_name]
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )


def table(spark, table_name, rows):
    return spark.createDataFrame(_to_arrow_table(table_name, rows), SCHEMAS[table_name])


def make_purchases(spark, *records):
    return table(
        spark,
        "purchases",
        [(row_id, *fields) for row_id, fields in enumerate(records, start=1)],
    )


def write_tables(output_dir, **rows_by_table):
    """Write every input table as Parquet. Tables that are not provided are written empty."""
    for table_name in SCHEMAS:
        pq.write_table(
            _to_arrow_table(table_name, rows_by_table.get(table_name, [])),
            Path(output_dir) / f"{table_name}.parquet",
        )


def format_csv_line(fields, quoting=csv.QUOTE_MINIMAL):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(fields)
    return buffer.getvalue()


_EDGE_CASE_IDS = [None, "", "0", " p1", "P1", "são, nº 2", "￿", "😀"]
_DIRTY_FIELD_VALUES = [
    _EDGE_CASE_IDS,
    _EDGE_CASE_IDS,
    [
        None,
        "",
        "2021-02-30",
        "17/08/2022",
        "2021-2-3",
        "2021-02-03 ",
        "0000-01-01",
        "2021-02-03T00",
        "٢٠٢١-02-03",
    ],
    [None, "", "7:5:9", "24:00:00", "07:05", "23:59:60", " 1:2:3", 'erro, "x" ' * 1000],
    *[_EDGE_CASE_IDS] * 6,
    [None, 0.0, -5.0, float("nan"), float("inf"), float("-inf"), 0.01],
    [None, 0, -1, -3, 100, 101, 32768, 2**40],
]


def _make_messy_record(rng, first_day, day_count):
    """Generate a skewed record: one customer, route and day each get a third of the rows. Any field may be invalid."""
    hot_day = first_day + timedelta(days=day_count * 3 // 4)
    day = (
        hot_day
        if rng.random() < 1 / 3
        else first_day + timedelta(days=rng.randrange(day_count))
    )
    origin, destination = (
        ("p1", "p2")
        if rng.random() < 1 / 3
        else (f"p{rng.randrange(14)}" for _ in "od")
    )
    carrier = f"k{int(rng.expovariate(0.3))}"
    is_round_trip = rng.random() < 0.25
    fields = record(
        booking="again" if rng.random() < 0.1 else f"b{rng.randrange(4000)}",
        customer=(
            "reseller" if rng.random() < 1 / 3 else f"c{int(rng.expovariate(1 / 250))}"
        ),
        day=day.isoformat(),
        time=f"{rng.randrange(24):02d}:{rng.randrange(60):02d}:00",
        origin=origin,
        destination=destination,
        back_from=destination if is_round_trip else "0",
        back_to=origin if is_round_trip else "0",
        carrier=carrier,
        back_carrier=rng.choice([carrier, "k0", "k1"]) if is_round_trip else "0",
        gmv=rng.choice(
            [
                0.1,
                0.2,
                0.3,
                round(rng.lognormvariate(4, 1), 2),
                round(rng.uniform(20, 90), 2),
            ]
        ),
        tickets=(
            is_round_trip + 1 + int(rng.expovariate(1)) if rng.random() < 0.95 else 1
        ),
    )
    return tuple(
        rng.choice(dirty_values) if rng.random() < 0.04 else value
        for value, dirty_values in zip(fields, _DIRTY_FIELD_VALUES, strict=True)
    )


def _make_messy_line(rng, fields):
    line = format_csv_line(fields, rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]))
    dirty_lines = [
        "",
        " ",
        HEADER,
        line[: len(line) // 2],
        line + line,
        line + ",web",
        line.replace(",", ";"),
    ]
    dirty_lines += [
        format_csv_line([*fields[:10], amount, 1])
        for amount in ("84,90", "R$ 61.20", "1.275e2", "+.5", " 3")
    ]
    dirty_lines += [
        format_csv_line([*fields[:11], count])
        for count in ("dois", "2.0", "+2", str(2**63))
    ]
    return rng.choice(dirty_lines) if rng.random() < 0.15 else line


def write_messy_tables(output_dir):
    """Write input tables with skewed keys, dirty values and randomised row order."""
    rng = random.Random(7)
    records = [_make_messy_record(rng, date(2019, 11, 1), 1500) for _ in range(1800)]
    records += rng.choices(records, k=40)
    base_arrival_time = datetime(2024, 1, 1, 23, 30)
    feed_rows = [
        (
            i * 3,
            base_arrival_time + timedelta(hours=rng.randrange(1500)),
            *_make_messy_record(rng, date(2023, 11, 20), 90),
        )
        for i in range(400)
    ]
    feed_rows += [
        (
            2000,
            base_arrival_time,
            *record(origin="new city", carrier="new carrier", day="2023-12-30"),
        )
    ]
    tables = {
        "purchases": [(i * 2 - 5, *fields) for i, fields in enumerate(records)],
        "export_lines": [
            (
                i * 2,
                rng.choice(["a.csv", "exportação, 2.csv", ""]),
                _make_messy_line(rng, fields),
            )
            for i, fields in enumerate(records[:900])
        ],
        "purchase_feed": feed_rows
        + rng.choices(feed_rows, k=60)
        + [feed_rows[0]] * 200,
        "purchase_revisions": [
            (
                i,
                base_arrival_time + timedelta(days=rng.randrange(4)),
                *_make_messy_record(rng, date(2019, 6, 1), 1700),
            )
            for i in range(500)
        ],
        "holiday_calendar": [
            (date(year, month, day), name)
            for year in range(2012, 2027)
            for month, day, name in [
                (1, 1, "Ano"),
                (11, 28, "Águas"),
                (12, 1, "Brisa"),
                (6, 15, "Céu"),
            ]
        ],
        "cutoff_dates": [
            (1, date(2011, 1, 1), 30),
            (2, date(2021, 6, 15), 90),
            (3, date(2021, 6, 15), 0),
            (4, date(2022, 11, 29), 1),
            (5, date(2022, 11, 30), 2**31 - 1),
            (6, date(2024, 12, 1), 30),
            (7, date(2020, 2, 29), -4),
        ],
    }
    for rows in tables.values():
        rng.shuffle(rows)
    write_tables(output_dir, **tables)


def write_planted_signal_tables(output_dir):
    """Write tables with a known signal: repeat customers buy again, while equally recent one-time customers do not."""
    rng = random.Random(11)

    def generate_purchases(first_day, day_count):
        repeat_customers = [
            f"regular{rng.randrange(120)}" for _ in range(day_count * 4)
        ]
        for customer in repeat_customers + [
            f"once{first_day}{i}" for i in range(day_count * 3)
        ]:
            booking, _, _, *other_fields = _make_messy_record(rng, first_day, day_count)
            day = first_day + timedelta(days=rng.randrange(day_count))
            yield (
                booking,
                customer if rng.random() < 0.99 else None,
                day.isoformat(),
                *other_fields,
            )

    write_tables(
        output_dir,
        purchases=[
            (i, *fields)
            for i, fields in enumerate(generate_purchases(date(2022, 1, 1), 365))
        ],
        purchase_feed=[
            (i, datetime(2023, 3, 1), *fields)
            for i, fields in enumerate(generate_purchases(date(2022, 12, 29), 40))
        ],
        holiday_calendar=[
            (date(2022, month, 15), f"Feriado {month}") for month in range(1, 13, 2)
        ],
    )
