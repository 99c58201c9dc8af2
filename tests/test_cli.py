"""End-to-end tests for CLI workflows."""

import uuid

import pyarrow.parquet as pq
import pytest

from tests.build import (
    make_arrow_table,
    at,
    emission_row,
    at_minute,
    collect_sorted_rows,
    tick,
    vector,
)
from tickloom.cli import main


@pytest.fixture
def run(spark, tmp_path):
    """Provide a CLI runner that expands `@` to `tmp_path` and returns the output's `columns`, if any are given."""

    def run_command(command_line, *columns):
        output_path = str(tmp_path / uuid.uuid4().hex)
        main(
            [
                *(arg.replace("@", f"{tmp_path}/") for arg in command_line.split()),
                *(["--output", output_path] if columns else []),
            ]
        )
        return (
            collect_sorted_rows(spark.read.parquet(output_path), *columns)
            if columns
            else None
        )

    return run_command


def write_input(folder, table, rows):
    folder.mkdir()
    pq.write_table(make_arrow_table(table, rows), folder / "rows.parquet")


def test_published_quotes_appear_in_dashboard(run, tmp_path):
    prices = {"13:00:01": 100.0, "13:00:20": 101.0, "13:00:45": 90.0}
    quotes = [
        (i, 1, 1, "ACME", price, 1, at(time))
        for i, (time, price) in enumerate(prices.items())
    ]
    write_input(tmp_path / "quotes", "price_quotes", quotes)
    run("set-up --store @store")
    run("publish --source @quotes --topic @topic --store @ledger")
    run(
        "stream-bars --topic @topic --store @store --checkpoint @checkpoint --window 30 --threshold 1 --last-run"
    )
    run("compact --store @store")
    assert run("dashboard --store @store", "panel", "value") == [
        ("anomaly", 1),
        ("close", 101),
        ("guide", -2),
        ("guide", 2),
    ]
    scan_command = "scan --store @store --start 2026-05-10T13:00 --end 2026-05-10T14:00 --symbol ACME"
    assert run(scan_command, "open", "event_count", "alerts") == [(100, 2, 1)]


def test_backlog_is_ingested_queried_expired_and_replayed(spark, run, tmp_path):
    quotes = [(i, 1, 1, "ACME", 100.0 + 5 * i, 1, at_minute(i / 2)) for i in range(4)]
    write_input(tmp_path / "quotes", "price_quotes", quotes)
    run(
        "feed-quotes --source @quotes --topic @topic --store @store --checkpoint @checkpoint"
    )
    run("expire --store @store --archive @old --cutoff 2026-05-11")
    assert run("history --store @store --of ACME", "position") == []
    assert run("history --store @old --of ACME", "position", "price_change_pct") == [
        (1, 5)
    ]
    run("replay --source @topic/* --topic @copy --since 2026-05-10T13:01")
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/copy/*"), "record_offset"
    ) == [(0,), (1,)]


def test_ask_returns_match_from_indexed_text_files(run, tmp_path):
    (tmp_path / "texts").mkdir()
    (tmp_path / "texts" / "farm.txt").write_text("The farm keeps bees. It sells honey.")
    run("index --files --source @texts --store @store")
    assert run(
        "ask --store @store --question Honey? --matches 1", "path", "content"
    ) == [("farm.txt", "It sells honey")]


def test_named_query_prints_results(run, tiny_data_dir, capsys):
    run(f"query --name latest_anomalies --data-dir {tiny_data_dir}")
    assert "price_change_pct" in capsys.readouterr().out


INPUTS = {
    "ticks": [
        tick(1, "A", 1.0, "13:00"),
        tick(2, "A", 2.0, "13:00:01"),
        tick(3, "A", 2.0, "13:09"),
    ],
    "bar_emissions": [emission_row(1, "A", (100, 103, 100, 103, 2, 1, 2))],
    "text_objects": [(1, "a", b"One. Two", at_minute(0))],
    "pending_chunks": [(1, "a", 0, "One", vector(1.0))],
}


@pytest.mark.parametrize(
    ("command", "rows"), [("stream-final-bars", 1), ("stream-moves", 4)]
)
def test_streaming_command_appends_to_destination(spark, run, tmp_path, command, rows):
    write_input(tmp_path / "source", "ticks", INPUTS["ticks"])
    run(
        f"{command} --source @source --destination @rows --checkpoint @checkpoint --once"
    )
    assert spark.read.parquet(str(tmp_path / "rows")).count() == rows
