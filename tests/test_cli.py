"""Tests for the command-line interface."""

from pathlib import Path

import pytest

from halfstar import cli
from halfstar.models.additive import AdditiveModel
from tests.datasets import EXAMPLE_TRAIN
from tests.support import write_tables


def test_job_applies_options_and_writes_result(spark, tmp_path, capsys):
    input_dir = write_tables(tmp_path, ratings=EXAMPLE_TRAIN)
    output_dir = str(tmp_path / "out")
    result_dir = str(tmp_path / "result")
    cli.main(
        [
            "regularized_effects",
            input_dir,
            "--output",
            output_dir,
            "--result",
            result_dir,
            "--lam",
            "2",
        ]
    )
    assert "b_u" in capsys.readouterr().out
    assert AdditiveModel.load(spark, f"{output_dir}/model").lam == 2
    assert spark.read.parquet(result_dir).count() == 14


def test_help_and_readme_list_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [
        name
        for name in cli.jobs()
        if name not in help_text or f"`{name}`" not in readme
    ] == []


def test_job_that_writes_requires_output_option(capsys):
    with pytest.raises(SystemExit):
        cli.main(["model_final", "data"])
    assert "--output" in capsys.readouterr().err
