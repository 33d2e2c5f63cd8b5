"""Test CLI job discovery and argument passing."""

import pytest

from tests.support import signal, values, write_archive
from tickloom.cli import parse_job_arguments, main
from tickloom.functions.rules import SignalRules
from tickloom.functions.times import MINUTE
from tickloom.models.tuning import ParamGrid, walk_forward_rule_tuning
from tickloom.operators.signals import Strategy
from tickloom.plans.signals import trading_signals


def test_list_command_prints_jobs_with_descriptions(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert {"ingest_feed", "stream_signals", "predict_direction"} <= descriptions.keys()
    assert descriptions["trading_signals"].startswith("BUY, SELL or HOLD")


def test_parses_nested_settings():
    settings = [
        "strategy.window=60",
        "strategy.recursive_ema=true",
        "strategy.rules.overbought=80.5",
    ]
    expected = Strategy(
        window=MINUTE, recursive_ema=True, rules=SignalRules(overbought=80.5)
    )
    assert parse_job_arguments(trading_signals, settings) == {"strategy": expected}
    expected = {
        "grid": ParamGrid(ema_period=(9, 14)),
        "drop_bad_prints": False,
        "history": False,
    }
    assert (
        parse_job_arguments(walk_forward_rule_tuning, ["grid.ema_period=9,14"])
        == expected
    )


@pytest.mark.parametrize(
    "setting", ["hours=1", "strategy=1", "strategy.period=x", "strategy.period.days=1"]
)
def test_rejects_invalid_settings(setting):
    with pytest.raises(SystemExit):
        main(["run", "trading_signals", "archive", setting])


def test_run_command_saves_result_as_parquet(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tickloom.cli.build_session", lambda master: spark)
    signals = [signal(1, "A", "BUY", 0), signal(2, "A", "SELL", 7200)]
    data_dir = write_archive(tmp_path / "archive", signal_posts=signals)
    main(
        [
            "run",
            "signal_stats",
            data_dir,
            "hours=2",
            "now=2024-01-01T03:00",
            "--save",
            str(tmp_path / "stats"),
        ]
    )
    assert values(
        spark.read.parquet(str(tmp_path / "stats")), "total_signals", "latest_reason"
    ) == [(1, "r2")]
