"""Small edge-case tables for tests. All data, including the malformed text, is synthetic."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import numpy as np

from tests.support import day

NAN, INF = float("nan"), float("inf")
HEADER = ["meter_id", "date", "consumption_kwh"]
EDGE_CASE_IDS = ["m1", " M1 ", "", "007", 'M,"2"', "Mé", "M\U0001f50c", "MＡ", "M\n3"]


def utc_timestamp(day_number: int, hours: float = 0) -> datetime:
    return datetime(2023, 12, 31, tzinfo=timezone.utc) + timedelta(
        days=day_number, hours=hours
    )


def _random_choice(rng, options):
    return options[rng.integers(len(options))]


def _stored_readings(rng) -> list[tuple]:
    all_days = np.arange(-40, 81)
    days_by_meter = {f"M{n}": all_days for n in range(8)} | {
        name: all_days[60:] for name in EDGE_CASE_IDS
    }
    days_by_meter |= {
        "constant": all_days,
        "zero": all_days,
        "watt_hours": all_days,
        "stuck": all_days[::2],
        "half_covered": np.r_[1:98:2, 100],
        "sparse": np.arange(-700, 80, 17),
        "short": np.arange(52, 81),
        "single": np.array([5]),
    }
    rows = []
    for meter_index, (meter_id, days) in enumerate(days_by_meter.items()):
        kwh = np.round(10 + meter_index + rng.normal(size=len(days)), 3)
        anomaly_mask = (rng.random(len(days)) < 0.02 * (meter_index % 4)) & (
            meter_index > 3
        )
        anomaly_mask |= (meter_index < 4) & (days % 16 == 0)
        kwh[anomaly_mask] *= 3.1
        faulty_readings = {
            "constant": 0 * kwh + 4.2,
            "zero": 0 * kwh,
            "watt_hours": kwh * 9000,
        }
        kwh = faulty_readings.get(meter_id, kwh)
        if meter_id == "stuck":
            kwh[5:19], kwh[30:44] = 7.0, 8.0
        for offset, value, is_anomaly in zip(days, kwh, anomaly_mask):
            temperature = _random_choice(
                rng, [None, NAN, INF, *np.round(rng.uniform(0, 35, 9), 1)]
            )
            rows.append(
                (
                    meter_id,
                    day(offset),
                    float(value),
                    (
                        "R1"
                        if meter_index < 8
                        else _random_choice(rng, ["R1", "R1", "r1", "", None])
                    ),
                    _random_choice(
                        rng, ["residential", "Residential", "commercial", None]
                    ),
                    20.0 if meter_id == "M5" else temperature,
                    _random_choice(rng, [True, False, None]),
                    _random_choice(rng, ["synthetic", "manual", None]),
                    (
                        None
                        if meter_id == "zero" or rng.random() < 0.05
                        else bool(is_anomaly)
                    ),
                )
            )
    return rows


def _profiles() -> list[tuple]:
    typical_profiles = [
        (f"M{n}", "residential", f"R{n % 2}", 10.0 + n, 0.1) for n in range(6)
    ]
    return typical_profiles + [
        ("M6", "agri", "", 0.0, 0.3),
        ("M7", "Agri", "R/2=", 2.0, 1.7),
        ("m1", "commercial", "R1", -1.0, 0.0),
        ("never_read", "industrial", "R1", 50.0, 0.2),
    ]


def _feed_messages(rng) -> list[tuple]:
    events = []
    for meter_id in [
        "M0",
        "M1",
        "M2",
        "M6",
        "m1",
        " M1 ",
        "short",
        "sparse",
        "new",
        "",
        None,
    ]:
        for offset in range(70, 125):
            if (meter_id == "M1" and 90 <= offset < 96) or (
                meter_id == "m1" and offset > 110
            ):
                continue
            kwh = round(
                float(11 + rng.normal()) * _random_choice(rng, [1] * 11 + [3]), 2
            )
            kwh = 5.5 if meter_id == "M2" and offset != 99 else kwh
            delay_days = _random_choice(rng, [1] * 12 + [3, 7, 8, 20])
            arrival_time = utc_timestamp(
                offset + delay_days, _random_choice(rng, [0, 11.5, 23.99])
            )
            events.append((arrival_time, meter_id, day(offset), kwh))
            if rng.random() < 0.2:
                invalid_kwh = _random_choice(rng, [None, NAN, INF, -INF, -2.0])
                events.append(
                    (
                        arrival_time + timedelta(hours=1),
                        meter_id,
                        day(offset),
                        invalid_kwh,
                    )
                )
            if rng.random() < 0.1 and meter_id != "M2":
                events.append(
                    (
                        arrival_time,
                        meter_id,
                        _random_choice(rng, [day(offset), None]),
                        kwh + 1,
                    )
                )
    events += [
        (utc_timestamp(101, n / 60), "M0", day(100), 9.0 + n % 3) for n in range(200)
    ]
    events.append((utc_timestamp(120), "M3", day(-30), 99.0))
    events += [
        (utc_timestamp(80, hours), "punctual", None, None) for hours in (0, 72, 144.001)
    ]
    message_ids = rng.permutation(len(events))
    messages = [
        (int(message_id), *event) for message_id, event in zip(message_ids, events)
    ]
    return messages + messages[::7]


def _uploads(rng) -> tuple[list[tuple], list[tuple]]:
    def make_meter_rows(meter_id, days=range(1, 31), values=None, scale=1.0):
        values = values or [f"{scale * rng.uniform(5, 9):.6f}" for _ in days]
        return [(meter_id, str(day(d)), value) for d, value in zip(days, values)]

    def make_flatline_values(run_length):
        equivalent_values = ["5", "5.0", " 5. ", "+5", ".5e1"]
        return [
            equivalent_values[n % 5] if n < run_length else str(n) for n in range(30)
        ]

    bad_dates = [
        "2024-1-5",
        "2023-02-30",
        "2024",
        "",
        "0000-01-01",
        "2024-01-05\n",
        "\t2024-01-05",
    ]
    bad_numbers = [
        "1d",
        "12,5",
        "NaN",
        "Infinity",
        "1e999",
        "",
        ".",
        "0x1A",
        "१२",
        "1_0",
        "5\n",
        None,
    ]
    optional_cells = ("R1", "agri", "synthetic", " 21.5", "TRUE", "false")
    contents = [
        (HEADER, make_meter_rows("A") + make_meter_rows("B") + [("A", None, "3")]),
        (
            HEADER,
            make_meter_rows("A", range(20, 50))
            + make_meter_rows("a")
            + make_meter_rows(""),
        ),
        (HEADER, make_meter_rows("A", range(25, 55))),
        (["DATE", "meter_id", " consumption_kwh", None, "DATE"], make_meter_rows("A")),
        (
            [*HEADER, "note", "note"],
            make_meter_rows("C", values=make_flatline_values(14))
            + make_meter_rows("D", range(1, 91, 3)),
        ),
        (
            HEADER,
            make_meter_rows("E", values=make_flatline_values(13))
            + make_meter_rows("F", [*range(1, 59, 2), 60]),
        ),
        (HEADER, make_meter_rows("G", scale=1e5)),
        (HEADER, make_meter_rows("H", scale=1e-4)),
        (HEADER, []),
        ([], []),
        (
            HEADER,
            [("I", text, "1") for text in bad_dates] + [(None, " 2024-02-29 ", "-0")],
        ),
        (
            HEADER,
            [("I", str(day(1)), text) for text in [*bad_numbers, "-1", "2", "3", "-4"]],
        ),
        (
            HEADER,
            make_meter_rows("J")
            + [("J", None, "1"), ("J", None, "1.0")]
            + make_meter_rows("J", [2, 2, 9]),
        ),
        (
            HEADER,
            [
                row
                for n in range(7)
                for row in make_meter_rows(f"K{n}", range(1, 88, 3))
            ],
        ),
        (HEADER, [("hot", str(day(1 + n % 2)), str(n // 28)) for n in range(100)]),
        (
            HEADER,
            [("hot", str(day(1)), None if n % 14 == 0 else "2") for n in range(100)],
        ),
        (
            [
                *HEADER,
                "region_id",
                "customer_type",
                "data_source",
                "generated_anomaly",
                None,
            ],
            [row + optional_cells for row in make_meter_rows("L")],
        ),
        (
            HEADER,
            [("M", str(day(1)), "1", "", "Agri", "manual", "warm", "yes", " true")],
        ),
    ]
    files = [
        (n, "readings.csv", utc_timestamp(9 - n // 2), header)
        for n, (header, _) in enumerate(contents)
    ]
    contents.append((HEADER, make_meter_rows("file_not_listed")))
    rows = [
        (upload_id, row_no, *cells)
        for upload_id, (_, cell_rows) in enumerate(contents)
        for row_no, cells in enumerate(cell_rows, start=1)
    ]
    return files, rows


def csv_files() -> list[list[str]]:
    return [
        [
            "\ufeffmeter_id,date,consumption_kwh,remarks\r",
            "A,2024-01-01,1.5,\r",
            '"A ""x""",2024-01-02,"2","one, two"',
            "meter_id,date,consumption_kwh,remarks",
            "",
            "\r",
            "\r\r",
            'A,2024-01-03,3,"never closed',
            'A,2024-01-03,3,"closed" early',
            'A,2024-01-03,3,"open again""',
            'A"B,2024-01-04,-4,back\\slash "inside',
            'A,2024-01-05,5,"ends in \\"',
            "A,2024-01-06,6",
            "A,2024-01-06,6,,",
            '"",2024-1-7,7d,',
            " A , 2024-01-08 , 8. ,",
            ",,,",
            "A,2024-01-01,1.5,\r",
            'A,2024-01-09,9,"' + 'long, ""é"" ' * 5000 + '"',
        ],
        ['"consumption_kwh","meter_id","date","meter_id"', "1,first,2024-01-01,second"],
        ["meter_id,DATE", "B,2024-01-01"],
        ['meter_id,"date,consumption_kwh', "C,2024-01-01,1"],
        ["meter_id,date,consumption_kwh"],
        ["date,consumption_kwh,meter_id", *[f"{day(n)},{n},D" for n in range(300)]],
    ]


def _inspections(rng) -> list[tuple]:
    findings = ["theft", "no_issue", "no_issue", "No_Issue", None]
    visits = [
        (meter_id, 17 * n - 16)
        for meter_id in ("M0", "M1", "m0", None)
        for n in range(12)
    ]
    visits += [("M2", offset) for offset in (0, 1, 90, 91, 170, 171, 900)] + [
        ("M3", 33)
    ] * 30
    rows = [
        (n, meter_id, day(d), _random_choice(rng, findings))
        for n, (meter_id, d) in enumerate(visits)
    ]
    return rows + rows[::5]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Return the shuffled rows of each edge-case table, keyed by table name."""
    rng = np.random.default_rng(7)
    upload_files, upload_rows = _uploads(rng)
    lines = [
        (f, n, text)
        for f, file in enumerate(csv_files())
        for n, text in enumerate(file, 1)
    ]
    tables = {
        "consumption_daily": _stored_readings(rng),
        "meter_profiles": _profiles(),
        "reading_feed": _feed_messages(rng),
        "upload_files": upload_files,
        "upload_rows": upload_rows,
        "csv_lines": [*lines, (99, 2, "a file,without,a header")],
        "field_inspections": _inspections(rng),
    }
    return {
        name: [rows[i] for i in rng.permutation(len(rows))]
        for name, rows in tables.items()
    }
