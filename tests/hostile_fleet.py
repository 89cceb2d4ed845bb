"""Synthetic data for a small turbine fleet that combines every kind of data quality issue.

All readings, names and corrupted files are synthetic. The data is skewed (one turbine sends a third of the feed
within a minute), one reading is resent hundreds of times, IDs reach the 64-bit limits, group ranges overlap,
and multiple files cover the same turbines.
"""

import datetime
import random

from tests.support import INF, NAN, at, day

BIG_ID = 2**62 + 1
TURBINES = (1, 2, 3, 4, 6, 7, 9, -5, BIG_ID)
HEADER = ("timestamp", "turbine_id", "wind_speed", "wind_direction", "power_output")

GROUPS = [
    (1, 1, 5),
    (2, 6, 10),
    (3, 4, 7),
    (4, BIG_ID - 1, BIG_ID + 1),
    (5, -(2**63), 2),
    (6, 9, 8),
]
METADATA = [
    (1, "Alpha", 2.0, 60, day(-30)),
    (2, "Alpha", INF, 0, day(1)),
    (3, "Beta", 3.0, 5, None),
    (4, None, 1.5, None, day(-30)),
    (6, "alpha ", NAN, 7, day(-30)),
    (8, "Gamma", 0.0, 2000, day(-30)),
    (BIG_ID, "Gamma", 5.0, 2**31 - 1, day(0)),
]
LIMITS = [
    ("Alpha", "wind_speed", 2.0, None),
    ("Alpha", "power_output", -1.0, 2.5),
    ("Beta", "wind_direction", NAN, None),
    ("Gamma", "rotor_speed", 0.0, 1.0),
]


def generate_adversarial_tables(seed: int) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    return {
        "raw_readings": _generate_raw_readings(rng),
        "stored_readings": _generate_stored_readings(rng),
        "archived_power": [],
        "feed_files": _generate_feed_files(rng),
        "turbine_groups": GROUPS,
        "turbine_metadata": METADATA,
        "sensor_limits": LIMITS,
    }


def _generate_valid_sensors(rng: random.Random) -> tuple[float, float, float]:
    return (
        round(rng.uniform(0, 6), 1),
        float(rng.randint(0, 360)),
        round(rng.lognormvariate(0, 0.6), 3),
    )


def _generate_dirty_sensors(rng: random.Random, fault_values: tuple) -> tuple:
    return tuple(
        rng.choice(fault_values) if rng.random() < 0.2 else value
        for value in _generate_valid_sensors(rng)
    )


def _generate_raw_readings(rng: random.Random) -> list[tuple]:
    keys = [
        (at(60 * hour, days), turbine)
        for turbine in TURBINES
        for days in range(-5, 4)
        if rng.random() < 0.85
        for hour in rng.sample(range(24), rng.choice([1, 2, 14, 24, 24]))
    ]
    keys += [(at(600 + rng.random()), 3) for _ in range(900)] + [(at(660), 4)] * 300
    keys += rng.sample(keys, 200) + [(None, 1), (at(), None), (None, None)] * 20
    keys += [(datetime.datetime(2000, 1, 1), turbine) for turbine in (1, 1, 2)]
    delays = [rng.choice([0, 1, 1, 1, 1, 1, 1, 1, 60, 1500, 9000, -90]) for _ in keys]
    arrival_times = [
        max(ts or at(), at(days=-6)) + datetime.timedelta(minutes=m)
        for (ts, _), m in zip(keys, delays)
    ]
    # The collector's sequence numbers only approximately follow arrival order.
    order = sorted(
        range(len(keys)),
        key=lambda i: arrival_times[i] + datetime.timedelta(hours=2 * rng.random()),
    )
    rows = []
    for position, index in enumerate(order):
        fault_values = (
            None,
            None,
            None,
            NAN,
            NAN,
            -9999.0,
            0.0,
            100.0,
            360.0,
            360.1,
            -INF,
        )
        sensors = _generate_dirty_sensors(
            rng, (*fault_values, INF) if keys[index][1] == 7 else fault_values
        )
        rows.append(
            (
                (position - 1000) * 2**50 + 1,
                *keys[index],
                *sensors,
                arrival_times[index],
            )
        )
    return rng.sample(rows, len(rows))


def _generate_stored_readings(rng: random.Random) -> list[tuple]:
    readings = {}
    for turbine in TURBINES:
        for days in rng.sample(range(-16, 1), rng.choice([1, 2, 14, 15, 17])):
            sensors = _generate_valid_sensors(rng)
            for hour in range(rng.choice([1, 24, 24, 24])):
                sensors = tuple(
                    rng.choice(pair)
                    for pair in zip(sensors, _generate_valid_sensors(rng))
                )
                readings[turbine, at(60 * hour, days)] = (
                    (5.0, 180.0 * (hour % 2), 0.1) if turbine == 2 else sensors
                )
    for step in range(1000):
        readings[3, at(600 + step / 1000, -1)] = (
            3.0,
            float(step // 7),
            float(step // 100 % 3),
        )
    return [(*key, *sensors) for key, sensors in readings.items()]


def _render_csv(rng: random.Random, rows: list[tuple]) -> str:
    column_order = rng.sample(range(len(HEADER)), len(HEADER))
    field_format = rng.choice(["{}", '"{}"'])
    line_end = rng.choice(["\n", "\r\n", "\n\n"])
    lines = [
        ",".join(field_format.format(row[index]) for index in column_order)
        for row in [HEADER, *rows]
    ]
    if rng.random() < 0.3:
        lines = [f"{lines[0]},remark"] + [
            line + rng.choice(["", ',"a, ""b"""', ",点検"]) for line in lines[1:]
        ]
    return (
        rng.choice(["", "\ufeff"]) + line_end.join(lines) + rng.choice(["", line_end])
    )


def _generate_feed_files(rng: random.Random) -> list[tuple]:
    def generate_rows(turbines: tuple[int, ...], days: range) -> list[tuple]:
        return [
            (
                at(90 * step, offset),
                rng.choice(["{}", " {}.0"]).format(turbine),
                *_generate_dirty_sensors(rng, ("", "NA", -1, 90)),
            )
            for offset in days
            for turbine in turbines
            for step in rng.choices(range(16), k=rng.choice([1, 20, 20]))
        ]

    files = {}
    for folder, turbines in (
        ("data_group_1", (1, 3, 4)),
        ("data_group_01 [b]", (1, 2)),
        ("data_group_3", (4, 6)),
    ):
        snapshot_rows = []
        for offset in range(-4, 4):
            snapshot_rows = [
                row for row in snapshot_rows if rng.random() < 0.97
            ] + generate_rows(turbines, range(offset, offset + 1))
            late_rows = generate_rows(turbines[:1], range(offset - 1, offset))
            if rng.random() < 0.85:
                text = _render_csv(rng, snapshot_rows + late_rows)
                corrupted_text = rng.choice(
                    [None, "", text + '\n"cut off', text + "\nERR,ERR,ERR"]
                )
                files[f"snapshots/{folder}/{day(offset)}.csv"] = (
                    text if rng.random() < 0.85 else corrupted_text
                )
    for kind in ("exports", "corrections"):
        for name, turbines in (
            ("1", (1, 2, 3)),
            ("1 (1)", (1, 4)),
            ("3+%20{x}", (4, 6)),
            ("4", (BIG_ID,)),
        ):
            files[f"{kind}/data_group_{name}.csv"] = _render_csv(
                rng, generate_rows(turbines, range(-2, 2))
            )
    edge_case_paths = (
        "exports/_data_group_1.csv",
        "exports/.late/data_group_1.csv",
        "exports/data_group_1 at 10:30.csv",
        "exports/site=a/data_group_1.csv.gz",
        "exports/data_group_1 Böe #2?*\\.csv",
        "exports/data_group_2.csv",
        "exports/data_group_6.csv",
        "exports/data_group_77.csv",
        "snapshots/2022-03-30.csv",
        "snapshots/data_group_1/2022-02-30.csv",
        "snapshots/data_group_1/latest.csv",
        "snapshots/old/data_group_1/2022-03-30.csv",
        "snapshots/_data_group_1/2022-03-30.csv",
        "snapshots/data_group_1 at 10:30/2022-03-30.csv",
        "snapshots/data_group_1 [10:30]/2022-03-30.csv",
        "snapshots/data_group_001 点検 #2?*\\,%41/2022-03-30.csv",
    )
    files |= {
        path: _render_csv(rng, generate_rows((1, 2), range(1)))
        for path in edge_case_paths
    }
    files |= {
        "exports/data_group_2_blank.csv": "\ufeff\r\n\n",
        "exports/data_group_2_header.csv": ",".join(HEADER),
        "exports/data_group_2_semicolons.csv": ";".join(HEADER)
        + "\n2022-03-30;6;1;1;1\n",
        "exports/data_group_2_surplus.csv": ",".join(HEADER)
        + "\n2022-03-30,6,1,1,1,\n",
    }
    return [(path, at(days=rng.randint(0, 9)), text) for path, text in files.items()]
