"""A small synthetic fleet dataset covering the edge cases that the jobs must handle.

The data is skewed: one engine has over a third of the rows, and one of its cycles has hundreds of readings. It includes
null, NaN, infinite and negative-zero values, null and negative keys, large gaps, redeliveries and pre-1970 timestamps.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from wearcast.schema import CHANNELS, FEATURES, SENSORS

START = datetime(2025, 3, 28, tzinfo=timezone.utc)
HEADER = ",".join(FEATURES)


def make_csv_record(value: str) -> str:
    """Return a CSV record with the same value in all 16 feature fields."""
    return ",".join([value] * len(FEATURES))


# Deliberately unusual or malformed uploads, as (expected status, CSV text) pairs.
UPLOADS = [
    (
        "ok",
        f"unit,cycle,{HEADER}\n7,1,{make_csv_record('0.5')}\nE-7, 2 ,{make_csv_record('-2')}\nNA,,{make_csv_record('NA')}\n",
    ),
    (
        "ok",
        f"\ufeff{HEADER}\r\n\r\n{make_csv_record(' 1e-1 ')}\r\n\n{make_csv_record('+.5')}\r\n{make_csv_record('5.')}",
    ),
    (
        "ok",
        f'note,{HEADER},"a,""b"""\n"x\r\n\ny ""z"", \\",{make_csv_record("1")}, Zürich \n5" nut,1\n""\n',
    ),
    (
        "ok",
        f"Predicted RUL,{','.join(reversed(FEATURES))},Predicted RUL,sensor_2\n-1,{make_csv_record('1')},-1,text\n",
    ),
    (
        "ok",
        f"cycle,{HEADER}\n1,{make_csv_record('640.2')}\n2,{make_csv_record('1e999')}\n3,NaN,nan,NULL,null,N/A,,\"7\"\n",
    ),
    ("ok", f"{HEADER},remark\n{make_csv_record('0')},\"{'long, ' * 20_000}\"\n"),
    ("ok", f"\n\n{HEADER}\n"),
    ("bad_value", f"{HEADER}\n{make_csv_record('0')}\n{make_csv_record('offline')}\n"),
    ("bad_value", f"{HEADER}\n NA\n"),
    ("bad_value", f"{HEADER}\n \n"),
    ("bad_value", f"{HEADER}\ninf\n"),
    ("bad_value", f"{HEADER}\n1d\n"),
    ("bad_value", f'{HEADER}\n"1\n"\n'),
    (
        "missing_columns",
        f"{HEADER.replace('sensor_21', 'Sensor_21').replace('op_setting_2', ' op_setting_2')}\ntext\n",
    ),
    (
        "missing_columns",
        f"{HEADER.replace(',', ';')}\n{make_csv_record('1').replace(',', ';')}\n",
    ),
    ("unreadable", ""),
    ("unreadable", "\ufeff\r\n\n"),
    ("unreadable", f"{HEADER}\n{make_csv_record('1')},\n"),
    ("unreadable", f'{HEADER}\n1,"open""\n2,3\n'),
    ("unreadable", f'"{HEADER}\n'),
]


def write_edge_case_fleet(data_dir: Path) -> None:
    """Write all eight tables to ``data_dir`` as Parquet files."""
    rng = np.random.default_rng(7)
    lifetimes = {
        unit: int(rng.integers(70, 200)) for unit in (-3, 0, *range(2, 13), 2**40)
    } | {13: 1}
    labelled_rows = [
        _to_alternate_schema(row, rng) for row in _generate_histories(rng, lifetimes)
    ]
    raw_rows = [
        row | {name: _to_physical_units(name, row[name]) for name in CHANNELS}
        for row in _generate_histories(rng, {5: 60, 6: 40})
    ]
    tables = {
        "telemetry": _shuffle_and_assign_keys(
            _generate_histories(rng, lifetimes) + _generate_rig_history(rng),
            "row_no",
            rng,
            without="rul",
        ),
        "labelled_telemetry": _shuffle_and_assign_keys(labelled_rows, "row_no", rng),
        "raw_readings": _shuffle_and_assign_keys(
            raw_rows, "row_no", rng, without="rul"
        ),
        "service_readings": _generate_feed(rng),
        "failure_reports": _shuffle_and_assign_keys(
            _generate_failure_reports(), "report_id", rng
        ),
        "scenarios": _shuffle_and_assign_keys(
            _generate_scenarios(rng), "scenario_id", rng
        ),
        "browse_requests": _shuffle_and_assign_keys(
            _generate_requests(rng), "request_id", rng
        ),
        "uploads": [
            {
                "upload_id": i - 2,
                "file_name": "check.csv",
                "received_at": START,
                "csv_text": text,
            }
            for i, (_, text) in enumerate(UPLOADS)
        ],
    }
    for name, rows in tables.items():
        pq.write_table(pa.Table.from_pylist(rows), data_dir / f"{name}.parquet")


def _random_choice(rng: np.random.Generator, options: list):
    return options[rng.integers(len(options))]


def _generate_channels(rng: np.random.Generator, unit: int, rul: int) -> dict:
    wear = 3 * np.exp(-rul / 40)
    values = dict.fromkeys(CHANNELS, 0.1) | {"sensor_6": float(rng.random() < 0.1)}
    for i, name in enumerate(FEATURES):
        drift = (
            0 if name not in SENSORS else wear * (-1 if unit % 2 and i % 3 == 0 else 1)
        )
        values[name] = round(rng.normal(drift, 0.5), 2)
    if rng.random() < 0.05:
        values[_random_choice(rng, CHANNELS)] = _random_choice(
            rng, [None, np.nan, np.inf, -np.inf, -0.0, 12.0]
        )
    return dict.fromkeys(CHANNELS) if rng.random() < 0.02 else values


def _generate_histories(
    rng: np.random.Generator, lifetimes: dict[int, int]
) -> list[dict]:
    rows = []
    for unit, lifetime in lifetimes.items():
        for cycle in range(1, lifetime + 1):
            for _ in range(
                2 if cycle == lifetime else rng.choice([0, 1, 2], p=[0.04, 0.92, 0.04])
            ):
                row = {
                    "unit": unit,
                    "cycle": cycle,
                    **_generate_channels(rng, unit, lifetime - cycle),
                    "rul": lifetime - cycle,
                }
                if rng.random() < 0.03:
                    row[_random_choice(rng, ["unit", "cycle"])] = None
                rows += [row] * (2 if rng.random() < 0.02 else 1)
    return [
        *rows,
        {"unit": 99, "cycle": None, **_generate_channels(rng, 99, 50), "rul": None},
    ]


def _generate_rig_history(rng: np.random.Generator) -> list[dict]:
    cycles = [
        *range(-2, 200),
        *range(16_200, 16_600),
        *range(10**12, 10**12 + 100),
        *[170] * 400,
        *[None] * 100,
    ]
    return [
        {
            "unit": 1,
            "cycle": cycle,
            **_generate_channels(rng, 1, 10**12 + 99 - (cycle or 0)),
        }
        for cycle in cycles
    ]


def _to_alternate_schema(row: dict, rng: np.random.Generator) -> dict:
    renamed = {
        "unit_number" if name == "unit" else name.replace("op_", "operational_"): value
        for name, value in row.items()
    }
    # Supplied RUL labels are noisy, so some are negative. A few are also null.
    is_unlabelled = row["rul"] is None or rng.random() < 0.005
    return renamed | {
        "rul": None if is_unlabelled else row["rul"] + int(rng.integers(-20, 21))
    }


def _to_physical_units(channel: str, value: float | None) -> float | None:
    if value is None or not np.isfinite(value):
        return value
    return 0.3 if channel == "op_setting_2" else 31_250 + value / 10


def _generate_feed(rng: np.random.Generator) -> list[dict]:
    rows = _generate_histories(
        rng, {unit: int(rng.integers(20, 60)) for unit in range(1, 20)}
    )
    rows += [
        {
            "unit": 0,
            "cycle": int(cycle),
            **_generate_channels(rng, 0, int(rng.integers(100))),
        }
        for cycle in rng.integers(1, 12, size=400)
    ]
    readings = []
    for row in _shuffle_and_assign_keys(rows, "reading_id", rng):
        measured_at = START + timedelta(hours=18 * (row["cycle"] or 0))
        timestamp_choices = [measured_at] * 40 + [
            None,
            datetime(1969, 12, 31, 23, 59, tzinfo=timezone.utc),
        ]
        readings.append(
            {name: row[name] for name in ("reading_id", "unit", "cycle")}
            | {
                "measured_at": _random_choice(rng, timestamp_choices),
                "received_at": measured_at
                + timedelta(days=_random_choice(rng, [0, 0, 0, 30])),
                "site": _random_choice(
                    rng, ["north"] * 12 + ["NORTH", "north ", "süd", None]
                ),
            }
            | {name: row[name] for name in FEATURES}
            | {"remark": _random_choice(rng, [None, None, "", 'a, "b"\n\\ é'])}
        )
    return readings + readings[::9]


def _generate_failure_reports() -> list[dict]:
    failures = [
        (0, 8, 30),
        (2, 30, 21),
        (2, 27, 33),
        (3, None, 5),
        (4, 0, 9),
        (5, 44, 40),
        (None, 9, 9),
        (404, 50, 1),
    ]
    return [
        {
            "unit": unit,
            "failure_cycle": cycle,
            "reported_at": START + timedelta(days=day),
        }
        for unit, cycle, day in failures
    ]


def _generate_scenarios(rng: np.random.Generator) -> list[dict]:
    scenarios = [
        {
            name: _random_choice(rng, [None, np.nan, round(rng.normal(0, 2), 4)])
            for name in FEATURES
        }
        for _ in range(30)
    ]
    return [
        *scenarios,
        scenarios[0],
        *(dict.fromkeys(FEATURES, value) for value in (None, 0.0, 640.0, np.inf)),
    ]


def _generate_requests(rng: np.random.Generator) -> list[dict]:
    sensor_choices = [
        None,
        [],
        ["sensor_9", "sensor_9"],
        ["sensor_1", "Sensor_2", " sensor_3", None, "sensor_21"],
    ]
    return [
        {
            "unit": _random_choice(rng, [1] * 8 + [-3, 2, 13, 99, 404, 2**40, None]),
            "cycle": _random_choice(rng, [None, None, 1, 60, 170, 5000]),
            "sensors": _random_choice(rng, sensor_choices),
        }
        for _ in range(300)
    ] + [
        {"unit": 3, "cycle": None, "sensors": []},
        {"unit": 4, "cycle": 2, "sensors": [None, "sensor_11"]},
    ]


def _shuffle_and_assign_keys(
    rows: list[dict], key_column: str, rng: np.random.Generator, without: str = ""
) -> list[dict]:
    """Shuffle the rows, assign unique non-consecutive keys, and drop the column named by ``without``."""
    shuffled = (rows[i] for i in rng.permutation(len(rows)))
    return [
        {key_column: 3 * i - 5}
        | {name: value for name, value in row.items() if name != without}
        for i, row in enumerate(shuffled)
    ]
