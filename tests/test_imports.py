"""Every module imports without a Spark session (command line, tooling, workers)."""

from __future__ import annotations

import os
import subprocess
import sys

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

SCRIPT = """
import importlib, pkgutil, roadwatch
for m in pkgutil.walk_packages(roadwatch.__path__, "roadwatch."):
    if not m.name.endswith("__main__"):
        importlib.import_module(m.name)
from pyspark.sql import SparkSession
assert SparkSession.getActiveSession() is None
print("ok")
"""


def test_modules_import_without_a_session():
    out = subprocess.run([sys.executable, "-c", SCRIPT], cwd=REPO, capture_output=True, text=True, timeout=300)
    assert out.returncode == 0, out.stderr
    assert out.stdout.strip().endswith("ok")
