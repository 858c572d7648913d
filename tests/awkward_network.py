"""Generate a synthetic dataset dense with edge cases.

Values are drawn from short lists, so ties, conflicting records and near-duplicates are common. The
time series span the Unix epoch, a year boundary and a daylight saving transition. Lookup tables are
incomplete, and logger lines are deliberately malformed.
"""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

from stationqc.config import VALID_RANGES
from stationqc.schemas import FIELD_LABELS, MEASURES
from tests.builders import make_filtered_row, write_tables

STATIONS = (-3, 0, 42, 49, 50, 2**40)
FILE_NAMES = (
    "met42.dat",
    "met49.dat",
    "MET49.dat",
    "met 50=é%.dat",
    "~met50.dat",
    "0050",
)
# (start time, duration in hours) of each range of records.
TIME_RANGES = (
    (datetime(1969, 12, 30, 12), 72),
    (datetime(2020, 12, 28), 170),
    (datetime(2021, 1, 28, 20), 190),
    (datetime(2021, 3, 14), 8),
)
RANGES = {name: limits for name, limits in VALID_RANGES.items() if name != "cm1"}


def write_edge_case_tables(data_dir: Path, seed: int = 0) -> str:
    """Write all ten input tables to `data_dir` and return its path."""
    rng = random.Random(seed)
    return write_tables(
        data_dir,
        logger_lines=_generate_logger_lines(rng),
        hourly_raw=_generate_hourly_raw(rng),
        rain_raw=_generate_rain_raw(rng),
        hourly_filtered=_generate_hourly_filtered(rng),
        stations=[
            *zip(STATIONS[1:], (7, 7, 7, 7, None), FILE_NAMES),
            (8, 7, FILE_NAMES[0]),
            (9, 1, "none"),
        ],
        calibrations=[
            (42, 1.014, 0.96),
            (49, None, 0.5),
            (0, 1.0, None),
            (8, 2.0, 2.0),
        ],
        recalibrations=_generate_recalibrations(rng),
        review_notes=_generate_review_notes(rng),
        variable_ranges=[(name, high, low) for name, (low, high) in RANGES.items()],
        field_names=[
            (label, name) for name, label in FIELD_LABELS.items() if name != "rh"
        ],
    )


def _generate_hours() -> list[datetime]:
    return [
        start + timedelta(hours=n)
        for start, num_hours in TIME_RANGES
        for n in range(num_hours)
    ]


def _generate_logger_lines(rng: random.Random) -> list[tuple]:
    def generate_line() -> str:
        fields = [
            rng.choice(["42", "49", "49", " 49.0", "50", "0", "-999", "x", "4.5"]),
            rng.choice(["2021"] * 6 + ["2.021e3", "2020", "-888", "21", ""]),
            rng.choice(["35", "35", "034", "366", "-999"]),
            rng.choice(["100", "100", "2400", "0", "2500", "-100", "130", "175", "NA"]),
            rng.choice(
                [".254", "0.254", "7", "-0", "0", "NAN", "1e999", "8", "9", "60"]
            ),
            *[rng.choice(["1", "1", "1", "1", "2.5", "-888", "7.5f"])] * 12,
            *[rng.choice(["1", "1", "1", "1", "-999", "+1E2", ""])] * 13,
        ]
        num_fields = rng.choice([28, 28, 28, 28, 28, 27, 27, 5, 30, rng.randrange(28)])
        return ",".join(fields[:num_fields])

    download_times = [
        datetime(2021, 2, 4, 6),
        datetime(2021, 2, 5),
        datetime(2021, 3, 14, 2, 30, 0, 5),
    ]
    return [
        (file_name, downloaded_at, line_no, generate_line())
        for file_name in FILE_NAMES
        for downloaded_at in rng.sample(download_times, rng.randint(1, 3))
        for line_no in rng.sample(range(1, 500), 60)
    ]


def _generate_hourly_raw(rng: random.Random) -> list[tuple]:
    time_keys = [
        (dt.year, dt.timetuple().tm_yday, 100 * dt.hour + 100)
        for dt in _generate_hours()
    ]
    time_keys += [
        (2021, 366, 100),
        (2021, 0, 100),
        (2021, 5, 2500),
        (2021, 5, -200),
        (1899, 1, 100),
    ]
    values = [
        0.0,
        0.0,
        0.5,
        1.0,
        20.0,
        50.0,
        None,
        -999.0,
        -888.0,
        -6999.0,
        -999 / 0.96,
        -1776.0,
    ]
    rows = [
        (sta, *time_key, *rng.choices(values, k=len(MEASURES)))
        for sta in STATIONS
        for time_key in time_keys
        if rng.random() < 0.6
    ]
    return rows + rng.choices(rows, k=300)


def _generate_rain_raw(rng: random.Random) -> list[tuple]:
    rows = []
    for dt in rng.sample(_generate_hours(), 60) + [
        datetime(1969, 12, 31, 23),
        datetime(2021, 1, 1),
    ]:
        for _ in range(40):
            minute = rng.choice([0, 0, 1, 15, 59, 60, 100, rng.randrange(60)])
            row = [
                rng.choice(STATIONS),
                dt.year,
                dt.timetuple().tm_yday,
                100 * dt.hour + minute,
            ]
            row.append(rng.choice([0.25, 0.25, 0.5, 2.0, 0.0, -999.0]))
            if rng.random() < 0.05:
                row[rng.choice([0, 2, 3, 4])] = None
            rows.append(tuple(row))
    return rows


def _generate_hourly_filtered(rng: random.Random) -> list[dict]:
    choices = {
        name: [None, low, high, 2.5, 5.0] for name, (low, high) in VALID_RANGES.items()
    }
    choices |= {
        "airt": [None, -0.04, 0.15, 0.25, 5.25, 8.25, 30.0],
        "maxw": [None, 1.0, 1.0, 1.0, 1.0, 1.0, 20.11, 20.115, 25.0],
        "ppt": [0.0] * 12 + [None, 0.254],
        "bat": [None, 0.0, 11.4, 11.5, 12.7, 20.0, -6999.0],
        "pan": [None, 1e9],
    }
    rows = []
    for sta in STATIONS:
        values = dict.fromkeys(MEASURES)
        for dt in _generate_hours():
            values |= {
                name: rng.choice(choices[name])
                for name in MEASURES
                if rng.random() < 0.25
            }
            base_temperature = (
                {"airt": float(dt.hour)} if rng.random() < 0.9 and sta > 0 else {}
            )
            row = make_filtered_row(
                sta, dt, **{**values, **base_temperature, "evap": None}
            )
            row |= {
                name: None for name in ("dt", "date", "month") if rng.random() < 0.02
            }
            if rng.random() < 0.95:
                rows.append(row)
        rows.append(
            make_filtered_row(sta, datetime(2021, 2, 4), **values, dt=None, hour=24)
        )
    rng.shuffle(rows)
    return rows


def _generate_recalibrations(rng: random.Random) -> list[tuple]:
    dates = [
        None,
        date(1969, 12, 31),
        date(2000, 1, 1),
        date(2021, 1, 1),
        date(2021, 2, 1),
    ]
    return [
        (
            recal_id,
            rng.choice([*STATIONS, None]),
            rng.choice(["solar", "solar", "rain", "rain", "Rain", None]),
            rng.choice(dates),
            rng.choice([0.9, 1.1, 2.0, 0.0, -1.0, None]),
        )
        for recal_id in rng.sample(range(1000), 120)
    ]


def _generate_review_notes(rng: random.Random) -> list[tuple]:
    def generate_timestamp() -> datetime | None:
        dt = rng.choice(_generate_hours()) + timedelta(
            seconds=rng.choice([0, 0, 0.5, -0.5, 1800])
        )
        return dt if rng.random() < 0.9 else None

    variable_names = ["airt", " AIRT ", "Pan", "dir", "DİR", "\tairt", "wind", None]
    return [
        (
            note_id,
            rng.choice([*STATIONS, None]),
            rng.choice(variable_names),
            generate_timestamp(),
            generate_timestamp(),
            None,
        )
        for note_id in rng.sample(range(1000), 150)
    ]
