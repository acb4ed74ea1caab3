"""The command line finds every job and saves a job's result."""

from __future__ import annotations

import tempfile

from roadwatch import cli


def test_jobs_are_discovered():
    jobs = cli.available_jobs()
    for name in ("incidents_by_district", "repeat_flags_within_ttl", "batch_analysis_run",
                 "streaming_repeat_flags", "search_match_all"):
        assert name in jobs
    assert "resolve_dataset" not in jobs


def test_runs_a_job_and_saves_it(spark, folder):
    out = tempfile.mkdtemp(prefix="cli-") + "/by_district"
    cli.main(["incidents_by_district", folder, "--output", out, "--format", "json"])
    assert spark.read.json(out).count() > 0
