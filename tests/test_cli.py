"""The command line, run as a separate process the way a scheduler would."""

from __future__ import annotations

import os
import subprocess
import sys


def run(args, tmp_path):
    env = dict(os.environ)
    env["PYTHONPATH"] = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    conf = f"spark.checkpoint.dir={tmp_path}/shared"
    cmd = [sys.executable, "-c",
           "import sys; from pyspark.sql import SparkSession; "
           "SparkSession.builder.master('local[4]').config('spark.ui.enabled','false')"
           f".config('{conf.split('=')[0]}','{conf.split('=')[1]}').getOrCreate(); "
           "from flightdeck.__main__ import main; main(sys.argv[1:])", *args]
    return subprocess.run(cmd, env=env, capture_output=True, text=True, timeout=600)


def test_prepare_then_publish_then_train(tmp_path, sf001):
    table, rejects, serving = tmp_path / "flights", tmp_path / "rejects", tmp_path / "serving"
    done = run(["prepare", "--lines-table", f"{sf001}/raw_csv_lines.parquet",
                "--table", str(table), "--rejects", str(rejects)], tmp_path)
    assert done.returncode == 0, done.stderr[-2000:]
    assert '"rows_written"' in done.stdout
    done = run(["cube", "--table", str(table), "--cube", str(tmp_path / "cube")], tmp_path)
    assert done.returncode == 0, done.stderr[-2000:]
    done = run(["publish", "--table", str(table), "--cube", str(tmp_path / "cube"),
                "--sink-root", str(serving)], tmp_path)
    assert done.returncode == 0, done.stderr[-2000:]
    assert len([d for d in os.listdir(serving) if d.startswith("flight_batch_analysis_")]) == 13
    done = run(["train", "--table", str(table), "--models", str(tmp_path / "models")], tmp_path)
    assert done.returncode == 0, done.stderr[-2000:]
    assert "is_delay" in done.stdout and "cancelled" in done.stdout
