"""End-to-end tests of the CLI commands against a persistent lake."""

import shlex

import pytest

from tests.support import (
    assert_same_rows,
    collect_rows,
    create_session_with_conf,
    run_reference_sql,
    write_lines,
)
from tillhouse.cli import build_parser
from tillhouse.datasets import CLICKS
from tillhouse.jobs import merges, new_files, sales_mart
from tillhouse.lake import Lake
from tillhouse.plans import streams, tables, traffic

ALL_DAYS_ARGS = "--since 2025-11-01 --run-date 2025-11-20"


@pytest.fixture
def lake(tmp_path):
    return Lake.under(str(tmp_path / "lake"))


@pytest.fixture
def run(spark, tmp_path, odd_folder):
    """Return a command runner that expands LAKE and LANDING to the ``--lake`` and ``--landing`` options."""
    session = create_session_with_conf(spark, {})

    def run_command(line):
        line = line.replace("LAKE", f"--lake {tmp_path}/lake").replace(
            "LANDING", f"--landing {odd_folder}"
        )
        args = build_parser().parse_args(shlex.split(line))
        args.run(session, args)

    return run_command


@pytest.fixture
def ask(spark, run, tmp_path_factory):
    """Return a helper that runs a command and reads its output as a DataFrame."""

    def run_and_read_output(line):
        output = tmp_path_factory.mktemp("output") / "result"
        run(f"{line} --output {output}")
        return spark.read.parquet(str(output))

    return run_and_read_output


@pytest.fixture
def expected(odd_folder):
    return lambda plan: run_reference_sql(plan, odd_folder)


@pytest.fixture
def raw_day(lake):
    write_lines(
        f"{lake.raw}/users/2025-11-18/a.csv",
        "header",
        "U1,2024-01-01,FR,30,web",
        "U2,2024-01-01,FR",
    )
    write_lines(
        f"{lake.raw}/transactions/2025-11-18/a.csv",
        "header",
        "T1,U1,I1,books,2.5,2,5.0,USD,card,",
    )
    write_lines(
        f"{lake.raw}/2025/11/18/09/a.json",
        '{"event_id": "E1", "user_id": "U1", "ts": "2025-11-18T09:00:00Z"}',
    )


@pytest.mark.parametrize("dialect", ["", r"--separator '\t' --index-column"])
def test_processes_tab_separated_export_from_custom_raw_path(ask, tmp_path, dialect):
    write_lines(
        tmp_path / "inbox/users/2025-11-18/a.csv",
        "\theader",
        "1\tU1\t2024-01-01\tFR\t30\tweb",
    )
    summary = ask(
        f"process LAKE --raw {tmp_path}/inbox --run-date 2025-11-19 {dialect}"
    )
    assert ("users_sample", 1, 0, 0) in collect_rows(summary)


def test_audits_and_incremental_ingest_of_raw_files(spark, lake, run, ask, raw_day):
    assert collect_rows(
        ask(f"audit user-lines {lake.raw}/users").select(
            "complete_lines", "short_lines"
        )
    ) == [(1, 1)]
    run("ingest-new LAKE --run-no 4")
    run("replay LAKE")
    assert collect_rows(
        new_files.processed_files(spark, lake, CLICKS).select("run_no", "valid_count")
    ) == [(4, 1)]
    assert collect_rows(ask("report peak-hours LAKE")) == [(9, 1)]
    assert collect_rows(ask("report revenue-by-country LAKE")) == [("FR", 5.0)]


def test_builds_curated_tables_from_landing_tables(spark, lake, run, ask, expected):
    run(f"backfill LAKE LANDING {ALL_DAYS_ARGS}")
    assert_same_rows(
        ask("report peak-hours LAKE"), expected(traffic.peak_hour_activity)
    )
    run(f"merge users LAKE LANDING {ALL_DAYS_ARGS}")
    assert_same_rows(merges.read_users(spark, lake), expected(tables.users_upsert))
    for date_args in (ALL_DAYS_ARGS, "--run-date 2025-11-19", "--run-date 2025-11-05"):
        run(f"refresh-sales LAKE LANDING {date_args}")
    assert_same_rows(
        sales_mart.read(spark, lake), expected(tables.revenue_mart_incremental_refresh)
    )
    run("publish-customers LAKE LANDING")
    assert_same_rows(
        spark.read.parquet(lake.curated_path("user_history")),
        expected(tables.user_history),
    )


@pytest.mark.parametrize("model", ["segments", "propensity"])
def test_saved_model_reproduces_training_predictions(ask, model):
    training_predictions = ask(f"train {model} LAKE LANDING --run-date 2025-11-19")
    assert_same_rows(
        ask(f"score {model} LAKE LANDING --run-date 2025-11-19"), training_predictions
    )


def test_pending_carts_are_not_reported_as_abandoned(run, ask, expected):
    run("stream abandoned-carts LAKE LANDING --drain")
    overdue = [
        row
        for row in expected(streams.stream_abandoned_carts)
        if row[2].isoformat() < "2025-11-05"
    ]
    assert_same_rows(
        ask("stream-result abandoned-carts LAKE --now 2025-11-05"), overdue
    )


def test_runs_plan_by_name_with_default_and_custom_options(ask, expected):
    assert_same_rows(
        ask("plan purchase_funnel LANDING"), expected(traffic.purchase_funnel)
    )
    day_slice = ask("plan users_day_slice LANDING --run-date 2025-11-05")
    assert collect_rows(day_slice.select("processed_time_day").distinct()) == [(5,)]


@pytest.mark.parametrize(
    "line",
    [
        "process",
        "declare LAKE",
        "process LAKE --run-date soon",
        "backfill LAKE LANDING --since 2025-11-02 --run-date 2025-11-01",
        "load LAKE --run-date 2025-11-19",
    ],
)
def test_rejects_invalid_arguments(run, line):
    with pytest.raises(SystemExit):
        run(line)
