"""Tests for the logging, side outputs and file cleanup of queries and jobs."""

import logging
import subprocess
import sys
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from wagecraft import runtime
from wagecraft.plans import (
    encoding,
)
from wagecraft.plans.postings_sql import CLEAN_TRAINING_ROWS

TRAIN_COUNT_SQL = "(SELECT count(*) FROM train_features)"


@pytest.fixture
def logged(caplog):
    caplog.set_level(logging.INFO, "wagecraft")
    return caplog


def test_default_output_dir_persists_after_process_exit(tmp_path, monkeypatch):
    # Stub an unconfigured local SparkSession to avoid starting a second JVM.
    script = """
from pathlib import Path
from types import SimpleNamespace
from wagecraft import runtime
context = SimpleNamespace(master="local", getCheckpointDir=lambda: None)
spark = SimpleNamespace(sparkContext=context, conf={})
kept, scratch = runtime.fresh_folder(spark, "output"), runtime.shared_folder(spark)
Path(kept).mkdir(exist_ok=True)
print(kept, scratch)
"""
    monkeypatch.setenv("TMPDIR", str(tmp_path))
    repo_root = Path(runtime.__file__).parents[1]
    output_dir, scratch_dir = subprocess.check_output(
        [sys.executable, "-c", script], cwd=repo_root
    ).split()
    assert (
        Path(output_dir.decode()).exists() and not Path(scratch_dir.decode()).exists()
    )
