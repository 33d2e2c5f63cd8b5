"""Tests for model accuracy on held-out data, look-ahead bias and agreement with brute force where available."""

import math
import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    at,
    make_event,
    make_dataframe,
    records,
    run_sql,
    sample_archive,
    signal,
    tick,
    values,
    write_archive,
)
from tickloom.functions.rules import SignalRules
from tickloom.functions.times import MINUTE
from tickloom.models.activity import unusual_activity_scores
from tickloom.models.direction import build_direction_examples, predict_direction
from tickloom.models.factor import compute_factor_loadings
from tickloom.models.kmeans import fit_kmeans
from tickloom.models.regimes import label_regimes, market_regimes, build_regime_report
from tickloom.models.stock_types import (
    FEATURE_COLUMNS,
    cluster_symbols,
    compute_symbol_features,
)
from tickloom.models.tuning import (
    DEFAULT_PARAMS,
    ParamGrid,
    evaluate_grid_by_day,
    run_walk_forward,
    walk_forward_rule_tuning,
)
from tickloom.models.volume import forecast_volume, compute_volume_forecasts
from tickloom.operators.bars import bar_returns
from tickloom.operators.feeds import filter_in_range_ticks
from tickloom.operators.signals import Strategy, trading_signals
from tickloom.plans.common_sql import (
    BAR_WINDOW_SPEC,
    BARS_CTE,
    CLOSES_CTE,
    SIGNALS_CTE,
    window_start_sql,
)
from tickloom.sources.archive import read_table, read_tables

RETURNS_SCHEMA = "stock_symbol string, window_start timestamp, bar_return double"
LAST_DAY_SQL = "(select date_trunc('day', max(received_at)) from ticks)"
KEY_COLUMNS = ["stock_symbol", "window_start"]


def table(rows):
    return pd.DataFrame(records(rows))


def test_direction_model_beats_chance_on_held_out_day(spark, tmp_path):
    data_dir = sample_archive("0.1")
    predictions = predict_direction(spark, data_dir, str(tmp_path))
    labels_sql = f"""
        with {BARS_CTE} select stock_symbol, window_start, lead(closing_price) over ({BAR_WINDOW_SPEC}) > closing_price as went_up
        from bars qualify went_up is not null and window_start >= {LAST_DAY_SQL}"""
    assert_same_rows(predictions.drop("up_probability"), run_sql(labels_sql, data_dir))
    predictions_pdf = table(predictions)
    ranks = predictions_pdf.up_probability.rank()
    labels = predictions_pdf.went_up
    assert predictions_pdf.up_probability.between(0, 1).all()
    assert (ranks[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum() > 0.6
    assert list((tmp_path / "model").glob("*/*/*.json"))


def test_volume_forecast_beats_previous_bar_baseline(spark):
    data_dir = sample_archive("0.01")
    forecasts = forecast_volume(spark, data_dir)
    bars_sql = f"""
        with {CLOSES_CTE} select *, lag(volume) over ({BAR_WINDOW_SPEC}) as naive
        from (select stock_symbol, {window_start_sql("ts")} as window_start, sum(greatest(volume, 0))::bigint as volume
              from closes group by all)
        qualify naive is not null and window_start >= {LAST_DAY_SQL}"""
    ground_truth = run_sql(bars_sql, data_dir)
    assert_same_rows(
        forecasts.drop("volume_forecast"), ground_truth.drop_columns("naive")
    )
    log_volumes = np.log1p(
        table(forecasts).merge(table(ground_truth))[
            ["volume", "volume_forecast", "naive"]
        ]
    )
    assert (log_volumes.volume_forecast - log_volumes.volume).abs().mean() < 0.9 * (
        log_volumes.naive - log_volumes.volume
    ).abs().mean()


def test_features_and_forecasts_have_no_look_ahead_bias(spark, odd_archive):
    ticks, news = read_tables(spark, odd_archive, "ticks", "news_scores")
    cutoff = F.lit(at(86_400))
    as_of = F.lit(at(88_200))
    is_past_event = F.col("ts") < as_of
    is_past_bar = F.col("window_start") < as_of
    with_future = build_direction_examples(ticks, news).where(is_past_bar)
    without_future = build_direction_examples(
        ticks.where(is_past_event), news.where(is_past_event)
    )
    assert_same_rows(
        *(
            examples.drop("went_up", "next_start")
            for examples in (with_future, without_future)
        )
    )

    masked_volume = F.when(F.col("ts") < F.lit(at(87_900)), F.col("volume"))
    masked_ticks = ticks.where(is_past_event).withColumn("volume", masked_volume)
    forecasts = (
        compute_volume_forecasts(df, cutoff).where(is_past_bar).drop("volume")
        for df in (ticks, masked_ticks)
    )
    assert_same_rows(*forecasts)


def test_models_fall_back_to_baseline_without_training_data(spark, tmp_path):
    data_dir = write_archive(
        tmp_path,
        ticks=[tick(n, "A", 300 * n, 1.0 + n, volume=10 * n) for n in range(3)],
    )
    assert values(predict_direction(spark, data_dir), "up_probability") == [0.5, 0.5]
    assert values(forecast_volume(spark, data_dir), "volume", "volume_forecast") == [
        (10, 0.0),
        (20, 10.0),
    ]


@pytest.mark.parametrize("job", [predict_direction, cluster_symbols])
def test_models_are_deterministic_across_slice_sizes(
    spark, odd_archive, slice_size, job
):
    first_result = job(spark, odd_archive).toArrow()
    slice_size(100)
    assert first_result.num_rows > 0
    assert_same_rows(job(spark, odd_archive), first_result)


def test_symbol_features_for_alternating_prices(spark):
    ticks = [tick(n, "A", n, (2.0, 8.0)[n % 2]) for n in range(20)] + [
        tick(20, "A", 5, 0.0)
    ]
    ticks += [tick(100 + n, "THIN", n, 1.0) for n in range(19)]
    (features,) = values(
        compute_symbol_features(make_dataframe(spark, "ticks", ticks)), *FEATURE_COLUMNS
    )
    assert features == pytest.approx(np.log([20, 4, 4]))


def test_symbols_are_assigned_to_nearest_centroid(spark):
    symbols = table(cluster_symbols(spark, sample_archive("0.1")))
    features = symbols[list(FEATURE_COLUMNS)]
    points = (features - features.mean()) / features.std(ddof=0)
    centroids = points.groupby(symbols.cluster_id).mean()
    squared_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (squared_distances.argmin(axis=1) == symbols.cluster_id).all()
    assert squared_distances.min(axis=1).sum() < 0.5 * (points**2).to_numpy().sum()


@pytest.mark.parametrize("partitions", [1, 3])
def test_kmeans_assigns_four_distinct_points_to_four_clusters(spark, partitions):
    x_values = [0.0] * 20 + [0.001, 0.002, 1000.0]
    points = make_dataframe(
        spark,
        "id bigint, x double, y double",
        [{"id": n, "x": x, "y": 0.1} for n, x in enumerate(x_values)],
    )
    clustered_df, _ = fit_kmeans(
        points.repartition(partitions), ["id"], ["x", "y"], k=4
    )
    assert values(clustered_df, "cluster_id", order="id") == [0] * 20 + [1, 2, 3]


def test_fewer_symbols_than_clusters_yields_singleton_clusters(spark, tmp_path):
    ticks = [tick(n, "AB"[n % 2], n, 1.0 + n % 2 * n) for n in range(40)] + [
        tick(99, "THIN", 0, 1.0)
    ]
    clustered_df = cluster_symbols(spark, write_archive(tmp_path, ticks=ticks))
    assert values(clustered_df, "stock_symbol", "cluster_id") == [("A", 0), ("B", 1)]


def assert_strongest_factor(returns):
    matrix = table(returns).pivot(
        index="window_start", columns="stock_symbol", values="bar_return"
    )
    matrix = matrix.loc[:, matrix.abs().sum() > 0]
    loadings = (
        table(compute_factor_loadings(returns)).set_index("stock_symbol").sort_index()
    )
    assert loadings.return_count.to_dict() == matrix.count().to_dict()
    normalized = (matrix / np.sqrt((matrix**2).sum())).fillna(0).to_numpy()
    explained = np.linalg.norm(normalized @ loadings.loading) ** 2
    assert (
        np.linalg.norm(loadings.loading) == pytest.approx(1, abs=1e-9)
        and loadings.loading.sum() >= -1e-12
    )
    assert explained >= (1 - 1e-5) * np.linalg.norm(normalized, 2) ** 2
    assert list(loadings.explained_share) == pytest.approx(
        [explained / len(loadings)] * len(loadings), abs=1e-9
    )


def test_factor_loadings_match_top_singular_vector(spark):
    assert_strongest_factor(
        bar_returns(read_table(spark, sample_archive("0.01"), "ticks"))
    )


@pytest.mark.parametrize(
    "series",
    [
        pytest.param(
            [[1, -2, 3], [-1, 2, -3], [2, 1, 0], [0, 0, 0]], id="opposite moves"
        ),
        pytest.param([[1, -2]], id="one stock"),
        pytest.param(
            np.eye(16) + np.random.default_rng(0).normal(0, 1e-3, (16, 16)),
            id="hardly any factor",
        ),
    ],
)
def test_factor_loadings_handle_edge_cases(spark, series):
    rows = [
        {
            "stock_symbol": f"S{symbol_index}",
            "window_start": at(300 * n),
            "bar_return": bar_return,
        }
        for symbol_index, returns in enumerate(series)
        for n, bar_return in enumerate(returns)
    ]
    assert_strongest_factor(make_dataframe(spark, RETURNS_SCHEMA, rows))


def test_factor_loadings_raise_on_non_convergence(spark):
    returns = np.ndenumerate(np.random.default_rng(0).normal(size=(4, 9)))
    rows = [
        {"stock_symbol": f"S{s}", "window_start": at(300 * n), "bar_return": x}
        for (s, n), x in returns
    ]
    with pytest.raises(ArithmeticError, match="stopped improving"):
        compute_factor_loadings(
            make_dataframe(spark, RETURNS_SCHEMA, rows), tolerance=-1
        )


def test_tuning_matches_individual_strategy_backtests(spark, odd_archive):
    ticks, news = read_tables(spark, odd_archive, "ticks", "news_scores")
    ticks = filter_in_range_ticks(ticks)
    grid = ParamGrid((2, 5), (3, 14), (30, 45), (70, 90), (0.002, 0.05), (0.2, 0.5))
    daily_scores = table(evaluate_grid_by_day(ticks, news, grid))
    report = records(run_walk_forward(ticks, news, grid).orderBy("trade_date"))
    assert [row["trade_date"] for row in report] == sorted(
        set(daily_scores.trade_date)
    )[1:]
    for row in report:
        training_scores = (
            daily_scores[daily_scores.trade_date < row["trade_date"]]
            .groupby(list(DEFAULT_PARAMS))[["lead", "gain"]]
            .sum()
        )
        selected = training_scores.loc[tuple(row[name] for name in DEFAULT_PARAMS)]
        assert row["training_lead"] == selected.lead == training_scores.lead.max()
        assert row["training_gain"] == pytest.approx(selected.gain)

    last_day = report[-1]
    for prefix, selected in (("tuned", last_day), ("default", DEFAULT_PARAMS)):
        rules = SignalRules(
            selected["overbought"],
            selected["oversold"],
            selected["band"],
            selected["sentiment"],
        )
        strategy = Strategy(
            selected["window_minutes"] * MINUTE, selected["ema_period"], rules=rules
        )
        bars = table(trading_signals(ticks, news, strategy).orderBy("window_start"))
        bars = bars[bars.window_start.dt.date == last_day["trade_date"]]
        forward_returns = np.log(
            bars.groupby("stock").closing_price.shift(-1) / bars.closing_price
        )
        gains = (forward_returns * bars.action.map({"BUY": 1, "SELL": -1})).dropna()
        actual = [
            last_day[f"{prefix}_{name}"] for name in ("trades", "hit_rate", "gain")
        ]
        assert actual == pytest.approx([len(gains), (gains > 0).mean(), gains.sum()])


def test_tuning_reports_large_returns_without_clipping(spark, tmp_path):
    # The drop to 100 makes the stock oversold, and the next window closes 30% higher.
    ticks = [
        tick(1, "A", 0, 101.0),
        tick(2, "A", 86_400, 100.0),
        tick(3, "A", 86_700, 130.0, high=1.0),
    ]
    report = walk_forward_rule_tuning(spark, write_archive(tmp_path, ticks=ticks))
    assert values(report, "default_trades", "default_gain") == [
        (1, pytest.approx(math.log(1.3)))
    ]


def test_tuning_supports_history_tables(spark, tmp_path):
    # Positive sentiment alone flips the flat window's signal from SELL to BUY, ahead of a 10% rise.
    ticks = [
        tick(1, "A", 0, 100.0),
        tick(2, "A", 86_410, 100.0),
        tick(3, "A", 86_710, 110.0),
    ]
    news = [make_event(1, "A", 86_400, sentiment_score=0.9, sentiment_magnitude=1.0)]
    data_dir = write_archive(tmp_path, tick_history=ticks, news_history=news)
    report = walk_forward_rule_tuning(spark, data_dir, history=True)
    assert values(report, "default_trades", "default_gain") == [
        (1, pytest.approx(math.log(1.1)))
    ]


def test_stable_market_is_labelled_calm_without_look_ahead_bias(spark):
    rng = random.Random(1)
    returns = [
        (-1) ** n * rng.uniform(1, 2) * (1 if n < 200 else 50) for n in range(300)
    ]
    rows = [
        {"stock_symbol": "A", "window_start": at(300 * n), "bar_return": bar_return}
        for n, bar_return in enumerate(returns)
    ]
    prefix_labels, all_labels = (
        values(
            label_regimes(make_dataframe(spark, RETURNS_SCHEMA, rows[:n])),
            "regime",
            order=KEY_COLUMNS,
        )
        for n in (200, 300)
    )
    assert prefix_labels == all_labels[:200] == ["unclassified"] * 7 + ["calm"] * 193
    assert all_labels[210] == "turbulent"


@pytest.mark.parametrize("trend", [1.5, 20])
def test_synthetic_regimes_are_recovered(spark, trend):
    rng, rows, expected = random.Random(4), [], {}
    for symbol, scale in (("QUIET", 1e-4), ("JUMPY", 1e-2)):
        for n in range(360):
            regime = ("calm", "trending", "turbulent")[n // 40 % 3]
            base_return = {
                "calm": (-1) ** n,
                "trending": trend,
                "turbulent": 8 * (-1) ** n,
            }[regime]
            bar_return = scale * base_return * rng.uniform(0.5, 1.5)
            rows.append(
                {
                    "stock_symbol": symbol,
                    "window_start": at(300 * n),
                    "bar_return": bar_return,
                }
            )
            if n % 40 >= 8:
                expected[symbol, at(300 * n)] = regime
    labelled_df = label_regimes(make_dataframe(spark, RETURNS_SCHEMA, rows))
    actual = {
        (symbol, start): regime
        for symbol, start, regime in values(labelled_df, *KEY_COLUMNS, "regime")
    }
    assert {key: actual[key] for key in expected} == expected


def test_signal_is_attributed_to_regime_of_last_completed_bar(spark):
    schema = "stock_symbol string, window_start timestamp, volatility double, efficiency double, regime string"
    regime_by_start = {0: "calm", 300: "turbulent"}
    bars = [
        {"stock_symbol": "A", "window_start": at(start), "regime": regime}
        for start, regime in regime_by_start.items()
    ]
    signals = make_dataframe(
        spark, "signal_posts", [signal(1, "A", "BUY", 599), signal(2, "A", "SELL", 600)]
    )
    ticks = make_dataframe(
        spark, "ticks", [tick(1, "A", 590, 100.0), tick(2, "A", 900, 110.0)]
    )
    report = build_regime_report(make_dataframe(spark, schema, bars), signals, ticks)
    assert values(report, "regime", "signal_count", "hit_rate", "mean_gain") == [
        ("calm", 1, 1.0, pytest.approx(math.log(1.1))),
        ("turbulent", 1, 0.0, pytest.approx(-math.log(1.1))),
    ]


def test_regime_report_counts_all_bars_and_signals_on_edge_case_data(
    spark, odd_archive
):
    report = table(market_regimes(spark, odd_archive))
    assert set(report.regime) == {"calm", "trending", "turbulent", "unclassified"}
    assert sorted(report[report.stock_symbol == "PEG"].regime) == [
        "calm",
        "unclassified",
    ]
    bars = run_sql(
        f"with {BARS_CTE} select stock_symbol from bars", odd_archive
    ).to_pandas()
    assert report.groupby("stock_symbol").bar_count.sum().loc[
        lambda n: n > 0
    ].to_dict() == Counter(bars.stock_symbol)
    trades = run_sql(
        f"with {SIGNALS_CTE} from signals where action in ('BUY', 'SELL')", odd_archive
    )
    assert report.signal_count.sum() + report.unpriced_signals.sum() == len(trades)
    assert (
        np.isfinite(report.mean_gain.dropna()).all() and report.signal_count.sum() > 0
    )


def test_injected_anomalies_get_highest_activity_scores(spark, tmp_path):
    rng, ticks, orders = random.Random(6), [], []
    volume_spike_start = 86_400 + 1500
    order_burst_start = 86_400 + 3000
    for start in (*range(0, 30_000, 300), *range(86_400, 92_400, 300)):
        volume = rng.randint(400, 600) * (100 if start == volume_spike_start else 1)
        closes = [100, 100 + rng.uniform(0.2, 0.3), math.nan, None]
        ticks += [
            tick(start + n, "A", start + n, close, volume=volume)
            for n, close in enumerate(closes)
        ]
        orders += 2 * [
            make_event(start + n, "A", start + n)
            for n in range(200 if start == order_burst_start else 3)
        ]
    ticks += [tick(1, "NEW", 86_400, 5.0, volume=1), tick(2, None, 86_400, 5.0)]
    scores = unusual_activity_scores(
        spark, write_archive(tmp_path, ticks=ticks, book_orders=orders)
    )
    assert scores.count() == 21
    assert values(
        scores.where("unusual"),
        *KEY_COLUMNS,
        "order_count",
        "history_windows",
        "main_cause",
    ) == [
        ("A", at(volume_spike_start), 3, 100, "volume"),
        ("A", at(order_burst_start), 200, 100, "order_count"),
        ("NEW", at(86_400), 0, 0, "volume"),
    ]
