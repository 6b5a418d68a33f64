"""Small cases with expected results computed by hand, independently of the code and the SQL."""

from datetime import date

import pytest

from tests.awkward_tables import utc_timestamp
from tests.support import day, make_series, collect_sorted, write_tables
from wattsieve.catalog import JOBS
from wattsieve.sources.stages import StageStore

# A single outlier alongside 13 equal values has a z-score of 13 / sqrt(14).
SINGLE_SPIKE_SCORE = 3.474396
# Risk score contributions of one, two and three incident days: 0.1 * ln(1 + days).
ONE_DAY = 0.0693147
TWO_DAYS = 0.1098612
THREE_DAYS = 0.1386294


def make_spike_series(meter_id, num_spikes, first_day=1):
    """Build 60 readings of 10 kWh, with a 20 kWh spike every 15th reading, up to ``num_spikes``.

    Any n such meters tie in both percentiles at (n + 1) / 2n and differ only in incident days.
    """
    values = [20 if n % 15 == 0 and n <= 15 * num_spikes else 10 for n in range(1, 61)]
    return make_series(meter_id, values, range(first_day, first_day + 60))


def make_labelled_readings(meter_id, labels, customer_type=None):
    rows = make_series(meter_id, range(len(labels)))
    return [
        (*row, None, customer_type, None, None, None, label)
        for row, label in zip(rows, labels)
    ]


def assert_rows_approx_equal(actual, expected):
    assert len(actual) == len(expected), actual
    for row, expected_row in zip(actual, expected):
        assert row == tuple(
            pytest.approx(v, abs=1e-6) if type(v) is float else v for v in expected_row
        )


@pytest.fixture
def run(spark, tmp_path):
    def run_job(name, *output_dir, **tables):
        return JOBS[name](spark, write_tables(tmp_path / "data", **tables), *output_dir)

    return run_job


def test_regional_peer_outliers(run):
    # On day 3 the relative consumption values are 0.9, 1, 1.1, 1.2 and 3: median 1.1, MAD 0.1.
    meters = {
        "a": [10, 10, 9],
        "b": [5, 5, 5],
        "c": [1000, 1000, 1100],
        "d": [10, 10, 12],
    }
    meters |= {"e": [2, 2, 6], "idle": [0, 0, 7]}
    rows = [
        (*row, "R")
        for meter_id, kwh in meters.items()
        for row in make_series(meter_id, kwh)
    ]
    rows += [
        (*row, "r")
        for meter_id in "bcde"
        for row in make_series(f"few_{meter_id}", meters[meter_id])
    ]
    actual = collect_sorted(run("regional_peer_outliers", consumption_daily=rows))
    assert_rows_approx_equal(actual, [("e", day(3), "R", 3.0, 5, 1.1, 12.8155)])


def test_calendar_filled_series(run):
    rows = make_series("M", [3, 9, 1], [1, 4, 5]) + make_series("once", [2], [9])
    assert_rows_approx_equal(
        collect_sorted(run("calendar_filled_series", consumption_daily=rows)),
        [
            ("M", day(1), 3.0, False, 0),
            ("M", day(2), 5.0, True, 2),
            ("M", day(3), 7.0, True, 2),
            ("M", day(4), 9.0, False, 0),
            ("M", day(5), 1.0, False, 0),
            ("once", day(9), 2.0, False, 0),
        ],
    )


def test_profile_shortfall_months(run):
    # Day 73 is a fifth of the year, and sin(72 degrees) is 0.9510565. On day 274 the sine is -1.
    profiles = [("even", "agri", "R", 10.0, 0.0), ("swinging", "agri", "R", 10.0, 2.0)]
    rows = make_series("even", [4, 6, 10], [1, 31, 32]) + make_series(
        "swinging", [10, 3], [73, 274]
    )
    rows += make_series("unknown", [1])
    assert_rows_approx_equal(
        collect_sorted(
            run(
                "profile_shortfall_months",
                consumption_daily=rows,
                meter_profiles=profiles,
            )
        ),
        [
            ("even", date(2024, 1, 1), 2, 10.0, 20.0, 0.5),
            ("even", date(2024, 2, 1), 1, 10.0, 10.0, 1.0),
            ("swinging", date(2024, 3, 1), 1, 10.0, 29.021130, 0.344577),
            ("swinging", date(2024, 9, 1), 1, 3.0, 0.0, None),
            ("unknown", date(2024, 1, 1), 1, 1.0, None, None),
        ],
    )


def test_meter_register_reconciliation(run):
    profiles = [
        (meter_id, "agri", "R", 1.0, 0.0)
        for meter_id in ("agrees", "differs", "unread")
    ]
    rows = [("agrees", day(1), 1.0, None, "agri"), ("agrees", day(2), 1.0, None, None)]
    rows += [
        ("differs", day(1), 1.0, None, "agri"),
        ("differs", day(2), 1.0, None, "Agri"),
    ]
    rows += [("stray", day(1), 1.0, None, "industrial")]
    messages = [(1, "agrees"), (1, "agrees"), (2, "agrees"), (3, ""), (4, None)]
    feed = [
        (message_id, utc_timestamp(1), meter_id) for message_id, meter_id in messages
    ]
    tables = {
        "consumption_daily": rows,
        "meter_profiles": profiles,
        "reading_feed": feed,
    }
    assert collect_sorted(run("meter_register_reconciliation", **tables)) == [
        ("", False, 0, 1, [], False),
        ("agrees", True, 2, 2, ["agri"], False),
        ("differs", True, 2, 0, ["Agri", "agri"], True),
        ("stray", False, 1, 0, ["industrial"], False),
        ("unread", True, 0, 0, [], False),
    ]


def test_yearly_risk_rank_history(run):
    rows = make_spike_series("A", 2, -100) + make_spike_series("B", 1, -100)
    rows += (
        make_spike_series("A", 1)
        + make_spike_series("B", 3)
        + make_spike_series("C", 2)
        + make_spike_series("A", 1, 800)
    )
    assert_rows_approx_equal(
        collect_sorted(run("yearly_risk_rank_history", consumption_daily=rows)),
        [
            (2023, "A", 0.675 + TWO_DAYS, 1, None),
            (2023, "B", 0.675 + ONE_DAY, 2, None),
            (2024, "A", 0.6 + ONE_DAY, 3, 1),
            (2024, "B", 0.6 + THREE_DAYS, 1, 2),
            (2024, "C", 0.6 + TWO_DAYS, 2, None),
            (2026, "A", 0.9 + ONE_DAY, 1, None),
        ],
    )


def test_refresh_ranking_from_feed(run, spark, tmp_path):
    updates = (
        make_series("B", [20, 20], [30, 45])
        + make_spike_series("joined", 1)[:30]
        + make_spike_series("young", 1)[:29]
    )
    feed = [
        (n, utc_timestamp(70), *reading)
        for n, reading in enumerate([("A", day(45), -20.0), *updates])
    ]
    tables = {
        "consumption_daily": make_spike_series("A", 2) + make_spike_series("B", 1),
        "reading_feed": feed,
    }
    assert_rows_approx_equal(
        collect_sorted(run("refresh_ranking_from_feed", tmp_path, **tables)),
        [
            ("A", 1, 2, 0.675 + TWO_DAYS, 0.6 + TWO_DAYS, -1),
            ("B", 2, 1, 0.675 + ONE_DAY, 0.6 + THREE_DAYS, 1),
            ("joined", None, 3, None, 0.6 + ONE_DAY, None),
        ],
    )
    store = StageStore(spark, tmp_path)
    assert collect_sorted(store.read("held_back_meters")) == [("young", 29)]
    quarantined = store.read("quarantined_messages")
    assert collect_sorted(quarantined, "message_id", "reject_reason") == [
        (0, "negative_value")
    ]
    assert collect_sorted(store.read("quick_ranking"), "inspection_rank", "meter_id")[
        0
    ] == (1, "B")


def test_regional_inspection_lists(run, spark, tmp_path):
    # Fifteen meters tie at the percentile 8 / 15, which adds 0.48 to each score.
    spike_counts = {f"M{n:02}": 1 for n in range(12)} | {
        "worst": 3,
        "small": 2,
        "unlisted": 1,
    }
    regions = dict.fromkeys(spike_counts.keys() - {"unlisted"}, "R") | {"small": "S"}
    tables = {
        "consumption_daily": [
            row
            for meter_id, count in spike_counts.items()
            for row in make_spike_series(meter_id, count)
        ],
        "meter_profiles": [
            (meter_id, "agri", region, 1.0, 0.0) for meter_id, region in regions.items()
        ],
    }
    assert_rows_approx_equal(
        collect_sorted(run("regional_inspection_lists", tmp_path, **tables)),
        [
            ("R", 1, "worst", 1, 0.48 + THREE_DAYS),
            *[("R", n + 2, f"M{n:02}", n + 3, 0.48 + ONE_DAY) for n in range(9)],
            ("S", 1, "small", 2, 0.48 + TWO_DAYS),
            ("unassigned", 1, "unlisted", 15, 0.48 + ONE_DAY),
        ],
    )
    partition_df = spark.read.parquet(str(tmp_path / "regional_lists" / "region=S"))
    assert collect_sorted(partition_df, "region_id", "meter_id") == [("S", "small")]


def test_open_incident_worklist(run, spark, tmp_path):
    inspections = [
        (1, "half", day(10), "theft"),
        (2, "half", day(30), "no_issue"),
        (2, "half", day(30), "no_issue"),
        (3, "locked", day(60), None),
        (4, "LOCKED", day(60), "theft"),
        (5, "settled", day(46), "theft"),
        (6, None, day(60), "theft"),
    ]
    rows = (
        make_spike_series("half", 3)
        + make_spike_series("locked", 3)
        + make_spike_series("settled", 3)
    )
    actual = run(
        "open_incident_worklist",
        tmp_path,
        consumption_daily=rows,
        field_inspections=inspections,
    )
    assert_rows_approx_equal(
        collect_sorted(actual),
        [
            (
                "half",
                day(30),
                2,
                2,
                SINGLE_SPIKE_SCORE,
                0.0,
                0.75,
                0.75,
                0.675 + TWO_DAYS,
                2,
            ),
            (
                "locked",
                None,
                3,
                3,
                SINGLE_SPIKE_SCORE,
                0.0,
                0.75,
                0.75,
                0.675 + THREE_DAYS,
                1,
            ),
        ],
    )
    assert StageStore(spark, tmp_path).read("incidents").count() == 9


def test_inspection_alert_history(run):
    # The alerts are on days 15 and 30.
    inspection_days = {1: 15, 2: 30, 3: 105, 4: 106, 5: 121}
    inspections = [
        (inspection_id, "M", day(n), "theft")
        for inspection_id, n in inspection_days.items()
    ]
    inspections += [
        inspections[2],
        (6, "m", day(40), None),
        (7, None, day(40), "no_issue"),
    ]
    tables = {
        "consumption_daily": make_spike_series("M", 2),
        "field_inspections": inspections,
    }
    assert_rows_approx_equal(
        collect_sorted(run("inspection_alert_history", **tables)),
        [
            (1, "theft", 0, None, None),
            (2, "theft", 1, SINGLE_SPIKE_SCORE, day(15)),
            (3, "theft", 2, SINGLE_SPIKE_SCORE, day(30)),
            (4, "theft", 1, SINGLE_SPIKE_SCORE, day(30)),
            (5, "theft", 0, None, day(30)),
            (6, None, 0, None, None),
            (7, "no_issue", 0, None, None),
        ],
    )


def test_example_meter_series(run):
    rows = make_labelled_readings("A", [True], "Commercial") + make_labelled_readings(
        "a", [True, True], "residential"
    )
    rows += make_labelled_readings("B", [True, None, True])[
        1:
    ] + make_labelled_readings("B", [True], "residential")
    readings = [
        ("B", day(1), 0.0, True),
        ("B", day(2), 1.0, None),
        ("B", day(3), 2.0, True),
    ]
    assert collect_sorted(run("example_meter_series", consumption_daily=rows)) == [
        (role, *reading)
        for role in ("most_anomalous", "residential")
        for reading in readings
    ]


def test_any_anomaly_labels(run):
    rows = make_labelled_readings("A", [None, True]) + make_labelled_readings(
        "B", [False, True]
    )
    rows += make_labelled_readings("a", [False, None]) + make_labelled_readings(
        "unknown", [None, None]
    )
    assert collect_sorted(run("any_anomaly_labels", consumption_daily=rows)) == [
        ("A", True, 2),
        ("B", True, 2),
        ("a", False, 1),
        ("unknown", None, 1),
    ]


def test_malformed_csv_lines_are_stored_with_raw_text(run, spark, tmp_path):
    # The malformed lines are synthetic.
    lines = [
        "meter_id,date,consumption_kwh",
        "A,2024-01-01,2",
        "A,2024-01-02,2,5",
        '"A,,',
    ]
    run(
        "parse_csv_files",
        tmp_path,
        csv_lines=[(7, n + 1, line) for n, line in enumerate(lines)],
    )
    store = StageStore(spark, tmp_path)
    malformed = collect_sorted(
        store.read("malformed_csv_lines"), "file_id", "line_no", "line_text"
    )
    assert malformed == [(7, 3, lines[2]), (7, 4, lines[3])]
    assert collect_sorted(
        store.read("csv_readings"), "reading_date", "consumption_kwh"
    ) == [(day(1), 2.0)]
