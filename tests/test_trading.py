"""Tests for feature files and the classifiers trained on them."""

from __future__ import annotations

import math
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from skerry.operators.changes import FEATURES
from skerry.plans.trading import classifiers, features
from skerry.sources.outputs import Outputs
from tests import odd_rows
from tests.support import (
    column_values,
    read_input_rows,
    collect_rows,
    run_sql,
    stop_at_write,
    stored,
    write_tables,
)

KEY = ["symbol", "trade_date"]


def with_examples(df, source: str) -> pd.DataFrame:
    """Join a result to the example features, asserting that it has exactly one row per example."""
    result = df.toPandas()
    examples = run_sql("_examples", source).to_pandas()
    joined = result.merge(examples, on=[*KEY, "target"], validate="1:1")
    assert len(joined) == len(result) == len(examples)
    return joined


def best_threshold_accuracy(examples: pd.DataFrame) -> float:
    best_accuracy = 0.0
    for feature in FEATURES:
        cumulative_margin = (
            (2 * examples["target"] - 1).groupby(examples[feature]).sum().cumsum()
        )
        accuracies = (cumulative_margin + (examples["target"] == 0).sum()) / len(
            examples
        )
        best_accuracy = max(best_accuracy, accuracies.max(), 1 - accuracies.min())
    return best_accuracy


def symbol_files(output: str) -> list[Path]:
    return sorted(
        file
        for marker in Path(output).glob("features/*/_SUCCESS")
        for file in marker.parent.glob("*/*.csv")
    )


def test_pct_change_forward_fills_nulls_and_handles_division_by_zero(spark, tmp_path):
    bars = [
        dict(
            symbol="A",
            ts=odd_rows.at_hour(20 * step),
            open=1,
            high=1,
            low=1,
            close=close,
            volume=1,
        )
        for step, close in enumerate([1, None, 2, 0, 3])
    ]
    source = write_tables(
        tmp_path, minute_bars=odd_rows.with_sequential_ids("bar_id", bars)
    )
    rows = collect_rows(features.minute_features(spark, source), "ts")
    assert column_values(rows, "close_pct") == [0, 1, -1, math.inf]
    assert column_values(rows, "target") == [1, 0, 1, 0]


def test_feature_files_are_partitioned_by_symbol_and_sorted_by_date(spark, odd, output):
    result = (
        features.trade_features_from_bars(spark, odd, output)
        .toPandas()
        .sort_values(KEY)
    )
    (file,) = [
        file for file in symbol_files(output) if file.parent.name == "symbol=ZQST"
    ]
    expected = result.loc[
        result["symbol"] == "ZQST", [*FEATURES, "target"]
    ].reset_index(drop=True)
    pd.testing.assert_frame_equal(pd.read_csv(file), expected)
    inf_count = int(np.isinf(result[list(FEATURES)]).any(axis=1).sum())
    assert inf_count and stored(spark, output, "read_back") == [
        {"rows": len(result), "rows_with_infinity": inf_count}
    ]


def test_csv_export_reports_missing_symbols_and_skipped_lines(spark, odd, output):
    features.trade_features_from_csv(
        spark, odd, output, symbols=["aaa", "ccc", "never"]
    )
    assert [file.parent.name for file in symbol_files(output)] == ["symbol=AAA"]
    assert column_values(
        stored(spark, output, "symbols_without_download", "symbol"), "symbol"
    ) == ["CCC", "NEVER"]
    assert column_values(
        stored(spark, output, "skipped_lines", "line_no"), "line_no"
    ) == [4, 7, 8]


def test_newer_download_supersedes_previous_symbol_file(spark, output, tmp_path):
    def make_response(response_id: int, symbol: str, close: int) -> dict:
        body = f"Date,Open,High,Low,Close,Adj Close,Volume\n2024-01-02,1,1,1,1,1,1\n2024-01-03,1,1,1,{close},1,1\n"
        version = {
            "response_id": response_id,
            "fetched_at": odd_rows.at_hour(response_id),
        }
        return dict(version, symbol=symbol, endpoint="csv", status=200, body=body)

    responses = [
        make_response(1, "A", 2),
        make_response(2, "B", 3),
        make_response(3, "A", 5),
    ]
    for count in (2, 3):
        source = write_tables(tmp_path / str(count), api_responses=responses[:count])
        features.trade_features_from_csv(spark, source, output)
    current_df = features.current_feature_rows(Outputs(spark, output)).select(
        "symbol", "close_pct"
    )
    assert sorted(current_df.collect()) == [("A", 4), ("B", 2)]
    assert column_values(
        stored(spark, output, "finished_symbols", "symbol"), "response_id"
    ) == [3, 2]
    assert column_values(stored(spark, output, "retired_files"), "response_id") == [1]


def test_csv_export_resumes_without_reprocessing_symbols(spark, sample, output):
    with stop_at_write("features", 2):
        features.trade_features_from_csv(spark, sample, output, symbols_per_commit=5)
    first_run_files = symbol_files(output)
    result_df = features.trade_features_from_csv(spark, sample, output)
    partition_names = [file.parent.name for file in symbol_files(output)]
    assert first_run_files and set(first_run_files) < set(symbol_files(output))
    assert (
        len(partition_names)
        == len(set(partition_names))
        == result_df.select("symbol").distinct().count()
    )


def test_global_tree_probabilities_match_leaf_class_frequencies(spark, source, output):
    predictions = with_examples(
        classifiers.direction_tree(spark, source, output), source
    )
    train = predictions[predictions["split"] == "train"]
    leaves = train.groupby("probability")["target"].agg(["mean", "size"])
    assert len(leaves) <= 32 and leaves["size"].min() >= 2
    assert leaves["mean"].to_numpy() == pytest.approx(leaves.index.to_numpy())
    assert (predictions["prediction"] == (predictions["probability"] > 0.5)).all()
    assert (train["prediction"] == train["target"]).mean() >= best_threshold_accuracy(
        train
    ) - 0.01
    assert len(train) / len(predictions) == pytest.approx(
        0.8, abs=2 / math.sqrt(len(predictions))
    )
    assert stored(spark, output, "fit")[0]["train_rows"] == len(train)


def test_global_tree_is_reproducible_from_stored_feature_files(
    spark, odd, empty, output
):
    first_run = collect_rows(classifiers.direction_tree(spark, odd, output), *KEY)
    features_path = Outputs(spark, output).table("examples").newest()
    assert (
        collect_rows(
            classifiers.direction_tree(spark, empty, features=features_path), *KEY
        )
        == first_run
    )


def test_missing_feature_files_are_reported(spark, odd, tmp_path, caplog):
    assert (
        classifiers.direction_tree(
            spark, odd, features=str(tmp_path / "nowhere")
        ).count()
        == 0
    )
    assert "no feature files" in caplog.text


def test_trains_one_tree_per_symbol(spark, source, output):
    predictions = with_examples(
        classifiers.direction_tree_per_symbol(spark, source, output), source
    )
    skipped_symbols = column_values(stored(spark, output, "too_few_examples"), "symbol")
    for symbol, group in predictions.groupby("symbol"):
        train = group[group["split"] == "train"]
        assert len(group) - len(train) == math.ceil(len(group) / 5)
        assert (
            group["prediction"].isna().all()
            == (len(train) < 2)
            == (symbol in skipped_symbols)
        )
        assert (
            len(train) < 100 or (train["prediction"] == train["target"]).mean() >= 0.75
        )


def test_per_symbol_tree_is_independent_of_other_symbols(spark, odd, tmp_path):
    zqst_source = write_tables(
        tmp_path,
        daily_bars=[
            bar for bar in read_input_rows(odd, "daily_bars") if bar["symbol"] == "ZQST"
        ],
    )
    multi_symbol_result, single_symbol_result = (
        collect_rows(
            classifiers.direction_tree_per_symbol(spark, source).where(
                "symbol = 'ZQST'"
            ),
            *KEY,
        )
        for source in (odd, zqst_source)
    )
    assert multi_symbol_result == single_symbol_result


def test_confidence_counts_held_out_predictions_per_symbol(spark, odd, output):
    rows = collect_rows(classifiers.direction_confidence(spark, odd, output))
    held_out = stored(spark, output, "held_out")
    example_counts = (
        run_sql("_examples", odd).to_pandas()["symbol"].value_counts().to_dict()
    )
    assert {row["symbol"]: row["examples"] for row in rows} == example_counts
    for row in rows:
        is_correct = [
            pred["prediction"] == pred["target"]
            for pred in held_out
            if pred["symbol"] == row["symbol"]
        ]
        assert row["n"] == len(is_correct) == math.ceil(row["examples"] / 5) and row[
            "correct"
        ] == sum(is_correct)
        assert row["mean"] == pytest.approx(
            (sum(is_correct) + 1) / (len(is_correct) + 2)
        )


def test_held_out_accuracy_matches_best_single_threshold(spark, large_sample):
    result = classifiers.direction_confidence(spark, large_sample).toPandas()
    baseline_accuracy = best_threshold_accuracy(
        run_sql("_examples", large_sample).to_pandas()
    )
    assert result["correct"].sum() / result["n"].sum() >= baseline_accuracy - 0.02


def test_rule_search_scores_candidates_and_best_accuracy_never_decreases(spark, source):
    rules = classifiers.direction_rule_search(
        spark, source, generations=3, mutants=4
    ).toPandas()
    examples = run_sql("_examples", source).to_pandas()
    columns = list(classifiers.INITIAL_RULE_WEIGHTS)
    predictions = (
        rules[[f"{column}_weight" for column in columns]].to_numpy()
        @ examples[columns].to_numpy().T
        > 0
    )
    assert rules["accuracy"].to_numpy() == pytest.approx(
        (predictions == examples["target"].to_numpy()).mean(axis=1)
    )
    selected_rules = rules[rules["kept"]].sort_values("generation")
    assert (
        len(rules) == 15
        and len(selected_rules) == 3
        and selected_rules["accuracy"].is_monotonic_increasing
    )


def test_quantile_plot_pairs_two_sorted_samples(spark, source):
    points = (
        features.return_quantile_plot(spark, source).toPandas().sort_values("position")
    )
    bars = run_sql("_complete_days", source).to_pandas().query("open != 0")
    assert points["bar_return"].tolist() == sorted(
        (bars["close"] - bars["open"]) / bars["open"]
    )
    assert points["normal"].is_monotonic_increasing and points[
        "position"
    ].tolist() == list(range(len(bars)))
    assert (points["normal"].mean(), points["normal"].std()) == pytest.approx(
        (0, 1), abs=4 / math.sqrt(len(bars))
    )
