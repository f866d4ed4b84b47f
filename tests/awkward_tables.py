"""Generate a small dataset of edge cases for the tests. All data is synthetic."""

import json
import random
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.building import HEADER, MONDAY, load, payload, work
from wattline.functions.clock import DAY, HOUR


def write_tables(output_dir: Path, schema_dir: str, empty: bool = False) -> str:
    """Write all tables in random row order, using the schemas of the tables in ``schema_dir``."""
    chance = random.Random(7)
    generators = {
        "shard_readings": _generate_readings,
        "sensor_messages": _generate_messages,
        "export_lines": _generate_export_lines,
        "run_records": _generate_run_records,
        "result_files": _generate_result_files,
        "experiment_configs": _generate_configs,
    }
    for name, generate in generators.items():
        schema = pq.read_schema(f"{schema_dir}/{name}.parquet")
        rows = (
            []
            if empty
            else [dict(zip(schema.names, row, strict=True)) for row in generate(chance)]
        )
        chance.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _generate_readings(chance: random.Random) -> list[tuple]:
    week = range(MONDAY, MONDAY + 7 * DAY, HOUR)
    shared_load = {time: chance.choice([0, 0, 80]) for time in week}
    rows = []
    for plug_id in range(3):
        plug = (1, 1, plug_id)
        times = [time for time in week if chance.random() < 0.9]
        rows += [
            load(time + 5, shared_load[time] + chance.random() * 9, plug)
            for time in times
        ]
        counter = 0.0
        for time in times:
            counter = (
                0.0
                if chance.random() < 0.03
                else counter + chance.choice([0, 0.125, 0.3])
            )
            rows.append(work(time + 5 - chance.choice([0, 1, 60, 61]), counter, plug))

    hot_plug = (7, 0, 0)
    stuck_plug = (2, 1, 1)
    sparse_plug = (3_000_000_000, 0, 4_294_967_295)
    levels = [-1.5, -0.0, 0.0, 0.0, 0.0, 19.99, 20.0, 20.0, 35.5]
    for _ in range(600):
        rows.append(
            load(MONDAY + 600 * chance.randrange(400), chance.choice(levels), hot_plug)
        )
    rows += [load(MONDAY + DAY + step, 3.0**step, hot_plug) for step in range(6, 22)]
    rows += [load(MONDAY + hour * HOUR, 42.5, stuck_plug) for hour in range(20, 96, 2)]
    rows += [
        load(MONDAY + 6 * DAY, 42.5, stuck_plug),
        load(MONDAY + 6 * DAY + 7_201, 42.5, stuck_plug),
    ]
    for time in (0, 899, DAY - 1, DAY, MONDAY - 366 * DAY, MONDAY, 4_294_967_295):
        rows += [load(time, 25.0, sparse_plug), work(time, time % 7, sparse_plug)]
    rows += [work(MONDAY, 3.0, (4, 0, 0)), work(MONDAY, None, (5, 0, 0))]
    rows += [load(MONDAY, None, (6, 0, 0))]
    rows += [load(MONDAY + 9 * DAY, -4.0, (8, 0, 0)), (MONDAY, 1.0, 2, 0, 0, 9)]
    for row in chance.sample(rows, 60):
        null_index = chance.randrange(len(row))
        rows.append(
            tuple(None if i == null_index else value for i, value in enumerate(row))
        )

    # Shard 3 stays empty, ids span block boundaries, and some ids occur two or three times.
    ids = [
        0,
        2**32 - 1,
        2**40,
        2**62,
        *chance.sample(range(64_500, 67_000), len(rows) - 4),
    ]
    table = [
        (row_id, *row, chance.choice([1, 2]))
        for row_id, row in zip(ids, rows, strict=True)
    ]
    duplicates = chance.sample(table, 40)
    table += [(*row[:-1], 4) for row in duplicates]
    return table + [(*row[:2], 77.0, *row[3:-1], 0) for row in duplicates[:15]]


def _generate_messages(chance: random.Random) -> list[tuple]:
    payloads = [
        payload(
            chance.choice([5, chance.randrange(66_900, 67_100), chance.randrange(100)]),
            timestamp=MONDAY + 1_800 * chance.randrange(20),
            value=chance.choice([None, 0, 12.5, 500.25, "17.5"]),
            property=chance.choice([0, 1, 1, True, False, 2, None]),
            plug_id=chance.choice([0, 1, 2.9, " 2 ", None]),
            house_id=chance.choice([1, 1, 7, None]),
        )
        for _ in range(240)
    ]
    # Deliberately malformed payloads.
    payloads += [
        None,
        "",
        "null",
        "{}",
        "[]",
        "{bad",
        f"[{payload(201)}]",
        payload(202) + " x",
    ]
    payloads += [
        payload(None),
        payload(-1),
        payload(2**32),
        payload(203, value="NaN"),
        '{"id": 204}',
    ]
    payloads += [payload(205, value=float("nan")), payload(206, value=1e39)]
    payloads += [payload(207, plug_id=True)]
    payloads += [
        payload(208, property="true"),
        payload(209, note={"id": 1}),
        payload(210, value=[1]),
    ]
    chance.shuffle(payloads)
    offsets = sorted([*chance.sample(range(200_000), len(payloads) - 1), 2**45])
    send_times = (
        MONDAY + 100 * i + chance.uniform(-900, 900) for i in range(len(payloads))
    )
    return list(
        zip(
            offsets,
            (datetime.fromtimestamp(time, UTC) for time in send_times),
            payloads,
        )
    )


def _generate_export_lines(chance: random.Random) -> list[tuple]:
    ids = [
        chance.choice([5, chance.randrange(300), chance.randrange(66_900, 67_100)])
        for _ in range(90)
    ]
    # The first file is well-formed; the others are deliberately malformed or unusual.
    files = {
        "b.csv": [HEADER, *(f"{n},{MONDAY},{i}.5,1,1,1,1" for i, n in enumerate(ids))],
        "a.csv": [
            HEADER,
            *(
                "",
                "   ",
                HEADER,
                "1,2,3",
                "1,2,3,4,5,6,7,8",
                '1,2,"3,1,1,1,1',
                ",,,,,,",
            ),
            *(
                '"301", 2 ,,1.9,-0.7,1e2,+7',
                "302,2,NaN,1,1,1,1",
                '303,2,"12,5",1,1,1,1',
            ),
            *(
                "-1,2,3,1,1,1,1",
                "304,2,1e39,1,1,1,1",
                "305,2,1e400,1,1,1,1",
                "306,1e19,3,1,1,1,1",
            ),
            *("204,2,3,500,1,1,1", "307,2,1d,1,1,1,1", "308,0x10,3,1,1,1,1"),
        ],
        "Ü.csv": [
            'note,house_id,household_id,plug_id,property,"value",timestamp,id,id',
            '"one, ""two""",1,2,3,0,4.5,6,5,x',
            ",1,2,3,0,4.5,6,401,",
        ],
        "Z no household.csv": [
            "id,timestamp,value,property,plug_id,house_id",
            "1,2,3,1,1,1",
        ],
        "header only.csv": [HEADER],
        "blank header.csv": ["", "1,2,3,1,1,1,1"],
    }
    rows = [
        (name, n, line)
        for name, lines in files.items()
        for n, line in enumerate(lines, 1)
    ]
    return [*rows, ("headless.csv", 4, "1,2,3,1,1,1,1")]


def _generate_run_records(chance: random.Random) -> list[tuple]:
    rows = []
    for sweep_id in range(1, 7):
        for name, m in (
            ("M4_R2", 4),
            ("m4_r2", 4),
            ("M4_R2 ", 8),
            ('größer, "neu"', 16),
            ("", 2),
        ):
            for iteration in range(1, chance.choice([2, 5, 11])):
                duration = chance.choice(
                    [0.0, 2.0, 2.0, 30.0, None, chance.uniform(1, 9)]
                )
                succeeded = chance.random() < 0.85
                outcome = (
                    (10, 2, m, 2, True, None)
                    if succeeded
                    else (*[None] * 4, False, "a\nb")
                )
                rows.append((sweep_id, name, iteration, duration, *outcome))
        rows.append((sweep_id, "M1_R1", 1, *[None] * 5, False, "out of memory"))
    return rows + chance.sample(rows, 20)


def _generate_result_files(chance: random.Random) -> list[tuple]:
    def make_json(times: object, **extra_fields: object) -> str:
        return json.dumps({"execution_times": times, **extra_fields}, indent=2)

    durations = [chance.uniform(1, 2_000) for _ in range(30)]
    return [
        (
            "a_results.json",
            make_json(durations, config={"M": 4, "R": 2, "name": "other"}),
        ),
        (
            "a_results_results.json",
            make_json([0.125], parameters={"M": 8}, config={"M": 1, "R": 3}),
        ),
        (" b c_results.json", make_json([None, 2.675, None])),
        ("ties_results.json", make_json([3, 3, 4.5, 3])),
        ("empty_results.json", make_json([])),
        ("nulls_results.json", make_json([None])),
        ("words_results.json", make_json([1, "2"])),
        ("scalar_results.json", make_json(5)),
        ("all_results.json", json.dumps({"a": {"execution_times": [1]}})),
        ("cut_results.json", make_json([1, 2], config={"M": 4})[:-3]),
        ("blank_results.json", ""),
        ("a_RESULTS.json", make_json([1])),
        ("a_results.json.bak", make_json([1])),
    ]


def _generate_configs(chance: random.Random) -> list[tuple]:
    experiments = [
        ("M4_R2", 10),
        ("M4_R2", 4),
        ("m4_r2", None),
        ("never run", 3),
        (None, 5),
    ]
    return [
        (
            f"setting_{n}.yaml",
            name,
            {"m": chance.choice([4, None]), "r": 2},
            iterations,
            None,
        )
        for n, (name, iterations) in enumerate(experiments)
    ]
