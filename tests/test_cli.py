"""The command-line entry point."""

from __future__ import annotations

import subprocess
import sys

from logtally.__main__ import available_queries, main
from tests.conftest import scale_folder
from tests.test_fixtures import FIXED
from tests.test_jobs import read_text_files


def test_lists_every_query(capsys):
    assert main(["list"]) == 0
    names = {line.split(":", 1)[0] for line in capsys.readouterr().out.splitlines()}
    assert {"traffic_totals", "word_count", "phone_variant_groups", "quarantine_summary"} <= names
    assert names == set(available_queries())


def test_runs_a_query_to_parquet(spark, tmp_path):
    out = str(tmp_path / "totals")
    assert main(["run", "traffic_totals", scale_folder("sf0.001"), "--output", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_unknown_query_is_an_error():
    assert main(["run", "no_such_query", "/nowhere"]) == 2


def test_explains_a_query(capsys):
    assert main(["explain", "word_count", scale_folder("sf0.001")]) == 0
    out = capsys.readouterr().out
    assert "HashAggregate" in out and "Scan parquet" in out


def run_job(*args: str) -> int:
    return subprocess.run([sys.executable, "-m", "logtally", "job", *args, "--master", "local[2]"],
                          capture_output=True, timeout=300).returncode


def test_jobs_hand_over_through_files_and_report_failure(tmp_path):
    (tmp_path / "raw").mkdir()
    (tmp_path / "raw" / "a.log").write_text("".join(line + "\n" for line in [*FIXED, "broken"]))
    raw, totals, lowest = (str(tmp_path / n) for n in ("raw", "totals", "lowest"))
    assert run_job("traffic_totals", raw, totals) == 0
    assert run_job("lowest_totals", totals, lowest) == 0
    assert read_text_files(lowest) == ["15000000004\t1\t2\t3", "01000000005\t-5\t14\t9", "13900000003\t7\t33\t40"]
    assert run_job("traffic_totals", raw, totals) == 0  # replaces earlier output
    assert len(read_text_files(totals)) == 5
    assert run_job("traffic_totals", raw, raw) != 0  # never deletes its input
    assert run_job("traffic_totals", str(tmp_path / "nowhere"), totals) != 0
    assert (tmp_path / "raw" / "a.log").exists() and len(read_text_files(totals)) == 5
