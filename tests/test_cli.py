"""Test the command-line interface."""

import inspect

import pandas as pd
import pytest

from staycast import cli


def test_jobs_have_no_training_budget_by_default():
    budget_params = [
        inspect.signature(job).parameters.get("budget")
        for job in cli.discover_jobs().values()
    ]
    assert {param.default for param in budget_params if param} == {None}
    args = cli.build_parser().parse_args(
        ["learner_settings_search", "--input-dir", "logs", "--rates", "0.1", "0.3"]
    )
    assert args.rates == [0.1, 0.3] and "budget" not in args


def test_missing_input_exits_with_error_message(spark, tmp_path, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(["entry_week", "--input-dir", str(tmp_path)])
    assert (
        exc_info.value.code == 1
        and "holds no table activity_log" in capsys.readouterr().err
    )
