from pathlib import Path

import pytest

from tabloop.__main__ import build_arg_parser, main
from tabloop.catalog import get_all_jobs
from tabloop.plans.duplicates import dedup_by_vote
from tests.support import collect_sorted_tuples


def test_option_without_default_is_required(capsys):
    with pytest.raises(SystemExit):
        build_arg_parser().parse_args(["sync_captured_version", "tables"])
    assert "--version" in capsys.readouterr().err


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in get_all_jobs() if f"`{name}`" not in readme] == []


def test_job_writes_result_to_output_path(spark, tiny_dir, work_dir):
    main(["dedup_by_vote", tiny_dir, "--keep-rank", "-1", "--output", work_dir])
    assert collect_sorted_tuples(spark.read.parquet(work_dir)) == collect_sorted_tuples(
        dedup_by_vote(spark, tiny_dir, keep_rank=-1)
    )
