"""The command-line runner."""

from __future__ import annotations

import os

from vectorfeed.__main__ import job_names, main


def test_lists_jobs(capsys):
    main(["--list"])
    listed = capsys.readouterr().out.split()
    assert listed == job_names() and "retrieve" in listed and "_stored" not in listed


def test_runs_a_job_into_a_folder(spark, small_dir, scratch_dir):
    out = os.path.join(scratch_dir, "questions")
    main(["extract_questions", small_dir, "--output", out])
    assert spark.read.parquet(out).count() == spark.read.parquet(os.path.join(small_dir, "query_log.parquet")).select("query_id").distinct().count()
