"""The command-line entry point runs one job and writes its result."""

import os
import subprocess
import sys

import pyarrow.parquet as pq


def test_cli_writes_the_job_result(sf0001, tmp_path):
    out = str(tmp_path / "totals")
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = dict(os.environ, PYTHONPATH=root + os.pathsep + os.environ.get("PYTHONPATH", ""))
    subprocess.run([sys.executable, "-m", "safeplay", "region_totals", sf0001, out, "--master", "local[2]"],
                   check=True, env=env, capture_output=True, timeout=600)
    table = pq.read_table(out)
    assert table.num_rows == 17 and table.column_names == ["region", "facility_count"]


def test_cli_rejects_unknown_jobs(sf0001, tmp_path):
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = dict(os.environ, PYTHONPATH=root + os.pathsep + os.environ.get("PYTHONPATH", ""))
    done = subprocess.run([sys.executable, "-m", "safeplay", "no_such_job", sf0001, str(tmp_path / "x")],
                          env=env, capture_output=True, timeout=600)
    assert done.returncode != 0 and b"unknown job" in done.stderr
