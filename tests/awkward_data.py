"""A small edge-case dataset: ties, boundary values, duplicates, nulls and malformed text.

All data is synthetic, including the device ids and the corrupted lines.
"""

import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from wayclock.functions.file_names import log_file_name
from wayclock.queries.dataset import SCHEMAS

NAN, INF = math.nan, math.inf

DAYS = [
    date(2017, 1, 30),
    date(2017, 1, 31),
    date(2017, 2, 1),
    date(2017, 2, 7),
    date(2018, 1, 31),
]
INVALID_FILE_NAMES = [
    "2018_2_BTdata/Datafeb1.csv",
    "2017_2_BTdata/Datafeb29.csv",
    "2017_01_BTdata/Datajan7.csv",
    "2017_1_BTdata/DataJan7.csv",
    "2017_11_BTdata/Datajan7.csv",
    "../2017_1_BTdata/Datajan7.csv",
    "",
]

CORRIDOR_NODES = [
    ("M", 1, 153.00, -27.40, "First Street", 1.0, 4.0),
    ("M", 2, 153.03, -27.40, None, 2.0, 3.0),
    ("M", 2, 153.03, -27.40, None, 2.0, 3.0),
    ("M", 3, 153.06, -27.41, 'The "Ramp", north', 2.0, NAN),
    ("M", 4, 153.09, NAN, "Vierte Straße", None, 1.0),
    ("M", None, 153.10, -27.42, None, 0.5, 0.5),
    ("C", 5, 153.03, -27.30, None, -INF, None),
    ("C", 2, 153.04, -27.40, None, 9.0, 2.0),
    ("C", 2, None, None, None, 1.5, None),
    ("C", 3, 153.06, -27.41, None, INF, 1.0),
    ("C", 6, 153.50, -27.00, None, NAN, None),
    ("m", 1, 153.00, -27.40, None, 1.0, None),
    ("m", 7, 153.00, -27.50, None, 2.0, None),
    ("lone", 8, 152.00, -27.00, None, 1.0, 1.0),
]

HOLIDAYS = [
    ("31/01/2017", "public", "Made-up Day"),
    ("31/01/2017", "public", "Made-up Day"),
    ("31/01/2017", "Show", None),
    ("21/01/2017", "special", None),
    ("1/2/2017", "public", None),
    ("07/02/2017 ", "public", None),
    ("30/02/2017", "show", None),
    (None, "show", None),
]

_HEADER = "left,ExtendedData/Data/5/value,right,note,latitude,longitude,ExtendedData/Data/0/value"
_BAD_RECORDS = "x,,,,,,9\n4,,,,,,9.5\n1,2\n"
CORRIDOR_FILES = [
    (
        "Corridor_M.csv",
        f'{_HEADER}\r\n1,"A, ""B""\r\nC",3,,-27.4,153,1.0\r\n\r\n2,,2,x,, ,3\r\n3,"",1,,NaN,1e2, 2 ',
    ),
    (
        "Corridor_N 1+.csv",
        f'\n{_HEADER}\n1,5" kerb,,,,,5\n2, B ,,,,,2\n2, B ,,,,,2\n3,,,,,,\n{_BAD_RECORDS}',
    ),
    ("Corridor_C.csv", "left,right\n1,2\n"),
    ("Corridor_empty.csv", ""),
    ("notes.csv", f"{_HEADER}\n1,,1,,,,1\n"),
]

MALFORMED_LINES = [
    "",
    " ",
    ",,,,,",
    "id,mac_id,node_id,date,time,duration",
    "1,A,1,,8.5",
    "1,A,1,,8,5,0",
    '"1,A, 1.0 ,"x, +8.5 ,1.2E2',
    "1,A,10e-1,,.5,5.",
    "1,A,1.5,,8,0",
    "1,A,N1,,8,0",
    "1,A,9223372036854775807,,8,0",
    "1,A,9223372036854775808,,8,0",
    "1,A,١,,8,0",
    "1,A,NaN,,NaN,NaN",
    "1,A,1,,nan,0",
    "1,A,1,,08:15:00,0",
    "1,A,1,,1e300,0",
    "1,A,1,,\t8,0",
    "1,A,1,,8,12d",
    "1,A,1,,8,inf",
    "1,A,1,,8,0\r",
    "1,A\r�é,1,,8,0",
]


def write_edge_case_dataset(data_dir: Path) -> None:
    """Write all tables of the edge-case dataset to a directory."""
    rng = random.Random(7)
    detections = _generate_detections(rng)
    tables = {
        "detections": detections,
        "late_detections": _generate_late_detections(rng, detections),
        "detection_lines": _generate_detection_lines(detections),
        "corridor_nodes": CORRIDOR_NODES,
        "corridor_files": CORRIDOR_FILES,
        "route_series": _generate_route_series(rng),
        "holiday_dates": HOLIDAYS,
    }
    write_dataset(data_dir, tables)


def write_dataset(data_dir: Path, tables: dict[str, list[tuple]]) -> None:
    """Write one Parquet file per table. Omitted tables are written empty."""
    arrow_types = {
        "bigint": pa.int64(),
        "string": pa.string(),
        "double": pa.float64(),
        "timestamp_ntz": pa.timestamp("us"),
    }
    for name, ddl in SCHEMAS.items():
        schema = pa.schema(
            (column, arrow_types[type_name])
            for column, type_name in map(str.split, ddl.split(", "))
        )
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, schema),
            data_dir / f"{name}.parquet",
            write_statistics=False,
        )


def _generate_detections(rng: random.Random) -> list[tuple]:
    edge_case_times = [
        None,
        NAN,
        INF,
        -INF,
        24.0,
        23.99999999999,
        30.0,
        -0.5,
        -30.0,
        -1e300,
        0.0,
        6.0,
        21.0,
    ]
    dwells = [0.0, 0.0, 0.0, 36.0, 36.0, 300.0, 1800.0, 3600.0, -120.0, -300.0, -7200.0]
    edge_case_dwells = [None, NAN, INF, 3600.001, 9000.0, -1e300]
    detections = []
    for file_name in [*map(log_file_name, DAYS), *INVALID_FILE_NAMES]:
        for _ in range(70 if file_name not in INVALID_FILE_NAMES else 2):
            device = rng.choice(
                ["SHARED"] * 12
                + ["aa", "AA", "AA ", "", None, "L" * 3000, *"BCDEFGHIJKLMNOP"]
            )
            path = rng.choice(
                [
                    [1, 2, 3, 4],
                    [4, 2, 1, 3],
                    [5, 2, 3],
                    [3, 2, 2],
                    [6, 99],
                    [1, 7],
                    [None, 4],
                ]
            )
            minute = rng.choice(
                [0, 5, 480, 485, 490, 500, 510, 540, 545, 720, 1020, 1425, 1435]
            )
            for node in path:
                time_h = (
                    minute / 60 if rng.random() > 0.06 else rng.choice(edge_case_times)
                )
                dwell = rng.choice(dwells if rng.random() > 0.06 else edge_case_dwells)
                if (node, file_name) != (7, log_file_name(DAYS[1])):
                    detections.append(
                        (
                            device,
                            node,
                            rng.choice(["2017-01-31", None]),
                            time_h,
                            dwell,
                            file_name,
                        )
                    )
                minute += rng.choice([0, 1, 2, 2, 5, 5, 5, 10, 30, 31, 60])
        detections.append(("PARKED", 3, None, None, 7200.0, file_name))
    rows = [(None if i % 37 == 0 else i // 2, *row) for i, row in enumerate(detections)]
    rows += rng.sample(rows, 80) + [row for row in rows if row[1] == "SHARED"][:4] * 15
    rng.shuffle(rows)
    return rows


def _generate_late_detections(
    rng: random.Random, detections: list[tuple]
) -> list[tuple]:
    def random_upload_time() -> datetime:
        return datetime(2017, 10, 1, 2, 30) + timedelta(hours=rng.randrange(3))

    files_to_update = {log_file_name(DAYS[0]), *INVALID_FILE_NAMES}
    resent_rows = rng.sample(
        [row for row in detections if row[-1] in files_to_update], 30
    )
    updates = [
        (*row[:4], rng.choice([row[4], 8.25, NAN]), *row[5:], random_upload_time())
        for row in resent_rows * 4
    ]
    invalidated_rows = [
        (*row[:4], 25.0, *row[5:], random_upload_time())
        for row in detections
        if row[-1] == log_file_name(DAYS[3])
    ]
    late_insert = (
        10**9,
        "B",
        7,
        None,
        8.5,
        0.0,
        log_file_name(DAYS[1]),
        random_upload_time(),
    )
    return [*updates, *invalidated_rows, late_insert, late_insert]


def _generate_detection_lines(detections: list[tuple]) -> list[tuple]:
    lines = [
        (row[-1], ",".join("" if value is None else str(value) for value in row[:-1]))
        for row in detections
    ]
    lines += [(log_file_name(DAYS[0]), text) for text in MALFORMED_LINES]
    return [(3 * i, file_name, text) for i, (file_name, text) in enumerate(lines)]


def _generate_route_series(rng: random.Random) -> list[tuple]:
    def make_day_lines(
        file_name: str, day: date, with_time: bool, constant_h: float | None = None
    ) -> list[tuple]:
        lines, peak_h = [], rng.uniform(0.05, 0.3)
        for slot in range(180):
            time_suffix = (
                f" {(365 + 5 * slot) // 60}:{(365 + 5 * slot) % 60:02d}"
                if with_time
                else ""
            )
            date_text = (
                f"{day.day}/{day.month}/{day.year}" if slot % 2 else f"{day:%d/%m/%Y}"
            )
            hours = round(
                0.2
                + peak_h * math.exp(-(((slot - 30) / 12) ** 2))
                + rng.uniform(0, 0.02),
                3,
            )
            lines.append(
                (
                    file_name,
                    date_text + time_suffix,
                    'a "day",\nnamed',
                    hours if constant_h is None else constant_h,
                )
            )
        return rng.sample(lines, 180) if with_time else lines

    saturdays = [
        date(2017, 1, 7) + timedelta(weeks=week) for week in (*range(29), 33, 52)
    ]
    sat_file = "Sat/route_2_Sat.csv"
    sun_file = "Sun/route_007_b_Sun.csv"
    lines = [
        line
        for day in reversed(saturdays)
        for line in make_day_lines(sat_file, day, with_time=day.day % 2 == 0)
    ]
    lines += make_day_lines(
        sun_file, date(2017, 10, 1), with_time=True
    ) + make_day_lines(sun_file, date(2017, 10, 18), with_time=False)
    lines += (
        make_day_lines(sun_file, date(2017, 10, 29), True)[1:]
        + make_day_lines(sun_file, date(2017, 11, 5), True) * 2
    )
    lines += [
        line
        for day in saturdays[:3]
        for line in make_day_lines("Sat/route_0_Sat.csv", day, True, constant_h=0.0)
    ]
    lines += make_day_lines("Mon/route_2_Mon.csv", saturdays[0], with_time=False)
    lines += [
        (sun_file, "1/10/2017 2:30", None, value) for value in (None, NAN, INF, 1e300)
    ]
    invalid_timestamps = [
        None,
        "",
        "7/1/17",
        "31/2/2017",
        "7/1/2017 24:00",
        "7/1/2017 6:5",
        " 7/1/2017",
        "7/1/2017\n",
    ]
    lines += [(sat_file, text, "6", 0.2) for text in invalid_timestamps]
    lines += [
        (file_name, "7/1/2017", "6", 0.2)
        for file_name in ("Sun/route_2_Sat.csv", "Sat/route__Sat.csv", "../x", "")
    ]
    lines += [(sat_file, f"{saturdays[29]:%d/%m/%Y} 23:59:59", "6", -0.1)]
    return [(2 * i, *line) for i, line in enumerate(lines)]
