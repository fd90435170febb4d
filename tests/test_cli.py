"""End-to-end tests for typical command-line workflows."""

import pyarrow.parquet as pq
import pytest

from moorline import schemas
from moorline.cli import main
from tests.awkward import write_archive
from tests.rows import arrow_table, at, report, values

PORTS_CSV = "port_code,port_name,lat,lon,radius_km\nXHOME,Home,47.5,-122,5\n"


@pytest.fixture
def moorline(spark, tmp_path):
    """Return a function that runs a CLI command against a warehouse in ``tmp_path``."""
    (tmp_path / "ports.csv").write_text(PORTS_CSV)
    return lambda *args: main([*args, f"--warehouse={tmp_path}/warehouse"])


def test_run_query_check_and_update(spark, moorline, tmp_path, capsys):
    for day, hours in {"14": (22, 22.75), "15": (25,)}.items():
        daily_table = arrow_table(
            (report(at(hour)) for hour in hours), schemas.DAILY_FILE
        )
        pq.write_table(daily_table, tmp_path / f"2024-01-{day}.parquet")
    source = f"--source={tmp_path}/{{date}}.parquet"
    ports = f"--ports={tmp_path}/ports.csv"

    assert (
        moorline("run", source, ports, "--start=2024-01-14", "--min-call-rest=0.5") == 0
    )
    moorline("sql", "SELECT port_name || ' ' || at_rest_hours FROM port_call_facts")
    assert "Home 0.75" in capsys.readouterr().out

    main(["query", "rest_episodes", f"--archive={tmp_path}/warehouse"])
    assert "0.75" in capsys.readouterr().out

    moorline("update", source, "--start=2024-01-15", f"--save={tmp_path}/changes")
    changes_df = spark.read.parquet(f"{tmp_path}/changes")
    assert values(changes_df, "at_rest_hours", "change_type") == [(3.0, "insert")]

    pq.write_table(arrow_table([], schemas.DAILY_FILE), tmp_path / "withdrawn.parquet")
    moorline("land", f"--source={tmp_path}/withdrawn.parquet", "--start=2024-01-15")
    assert moorline("update", source, "--start=2024-01-16") == 2
    moorline("update", source, "--start=2024-01-16", "--allow-missing-days")
    assert "delete" in capsys.readouterr().out

    (tmp_path / "ports.csv").write_text(PORTS_CSV + "XTWIN,Twin,47.5,-122,1\n")
    moorline("load-ports", ports)
    assert moorline("check") == 1


def test_stream_processes_available_inbox_files(moorline, tmp_path, capsys):
    (tmp_path / "inbox").mkdir()
    pq.write_table(
        arrow_table([report(at())], schemas.REPORTS), tmp_path / "inbox/one.parquet"
    )
    moorline("load-ports", f"--ports={tmp_path}/ports.csv")
    moorline("stream", "crossings", f"--inbox={tmp_path}/inbox")
    assert "enter" in capsys.readouterr().out


def test_builtin_query_result_can_be_saved(spark, sample, tmp_path):
    main(
        [
            "query",
            "busiest_vessels",
            f"--archive={sample}",
            f"--save={tmp_path}/busiest",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/busiest").count() == 5


def test_query_accepts_only_applicable_options(spark, tmp_path):
    write_archive(
        tmp_path, ais_reports=[report(at(), mmsi=mmsi, sog=0.7) for mmsi in (1, 2)]
    )

    def run_query(name: str, *options: str):
        output_path = f"{tmp_path}/{name}"
        exit_code = main(
            ["query", name, f"--archive={tmp_path}", f"--save={output_path}", *options]
        )
        return exit_code or spark.read.parquet(output_path)

    states_df = run_query("state_changes", "--mmsi=2", "--rest-knots=1")
    assert values(states_df, "mmsi", "state") == [(2, "at rest")]
    assert (
        run_query("area_reports", "--lat", "47", "48", "--lon", "-123", "-121").count()
        == 2
    )
    assert run_query("duplicate_versions", "--day=2024-01-14") == 2
