"""Test the queries in a session whose Python workers cannot import this package."""

import os
import subprocess
import sys
from pathlib import Path

import corpus_pipeline

SCRIPT = """
import sys
from concurrent.futures import ThreadPoolExecutor

sys.path.insert(0, sys.argv[1])
import corpus_pipeline
from shelfmart.llm.__main__ import QUERIES
from shelfmart.session import build_session

spark = build_session("local[4]", {"spark.sql.shuffle.partitions": "2"})
with ThreadPoolExecutor(4) as pool:
    queries = [corpus_pipeline.run, *QUERIES.values()]
    assert all(pool.map(lambda query: query(spark, sys.argv[2]).collect(), queries))
"""


def test_queries_run_without_package_installed_on_executors(small_dir, tmp_path):
    environment = {
        name: value for name, value in os.environ.items() if name != "PYTHONPATH"
    }
    command = [
        sys.executable,
        "-c",
        SCRIPT,
        str(Path(corpus_pipeline.__file__).parent),
        small_dir,
    ]
    result = subprocess.run(
        command, cwd=tmp_path, env=environment, capture_output=True, text=True
    )
    assert result.returncode == 0, result.stderr[-3_000:]
