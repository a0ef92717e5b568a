"""Research workflows: feature serving, signal backtesting, direction model evaluation and forecasting."""

import datetime as dt
import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.functions.numeric import as_column
from barloom.functions.timeline import TICKER_DAYS
from barloom.jobs.store import UniverseStore
from barloom.models.classifiers import Classifier, Logistic
from barloom.models.evaluation import (
    rank_coefficients,
    fit_model,
    score_rows,
    score_walk_forward_folds,
)
from barloom.operators.backtest import (
    WEEKLY_QUINTILES,
    Strategy,
    compute_long_short_returns,
    performance,
)
from barloom.operators.datasets import build_dataset, compute_class_balance
from barloom.operators.features import MODEL_INPUTS, add_daily_features
from barloom.operators.metrics import report_scorecard, scorecard
from barloom.operators.panels import filter_date_range, get_latest_records
from barloom.operators.skipping import read_members
from barloom.operators.splits import TRAIN, split_dataset, build_walk_forward_folds
from barloom.operators.weighting import summarize_exposures
from barloom.sources.catalogues import require_universe_tickers
from barloom.sources.offenders import PartialResult, quarantine_records
from barloom.workspace import checkpoint

log = logging.getLogger(__name__)

LASSO = Logistic(c=0.1, l1_ratio=1.0)


def request_features(
    store: UniverseStore,
    universes: DataFrame,
    universe_name: str,
    start: dt.date,
    end: dt.date,
    skipped_dir: str | None = None,
) -> PartialResult:
    """Compute daily features for ``universe_name`` from ``start`` to ``end``, both inclusive, without a backfill.

    Bars come from the research table of ``store``, which must exist and is not modified; data skipping limits the scan
    to the universe's members. Each member's full stored history is used for warm-up, so feature values do not depend
    on the rest of the request. Members with no stored rows are saved and returned as ``skipped``, with a warning.
    """
    members = require_universe_tickers(universes, universe_name)
    history = read_members(store.research.read(), members)
    missing = members.join(history.select("ticker").distinct(), "ticker", "left_anti")
    skipped = quarantine_records(
        missing,
        f"members of {universe_name} without rows in {store.universe}",
        skipped_dir,
    )
    return PartialResult(
        filter_date_range(
            add_daily_features(filter_date_range(history, end=end)), start
        ),
        skipped,
    )


class BacktestResult(NamedTuple):
    """A strategy's returns per weighting scheme and period, and its performance metrics per weighting scheme."""

    returns: DataFrame
    performance: DataFrame


def run_backtest(
    panel: DataFrame,
    signal: Column | str,
    strategy: Strategy = WEEKLY_QUINTILES,
    signal_lag: int = 0,
) -> BacktestResult:
    """Backtest a signal on a panel with a ``ret`` column, and log the portfolio's mean net, long and short exposures.

    ``strategy.long_leg`` selects the quantile to buy. Pass ``signal_lag=1`` to avoid look-ahead bias when the signal
    uses the same day's bar.
    """
    if signal_lag < 0:
        raise ValueError("A negative lag would trade on future values")
    if signal_lag:
        panel = panel.withColumn("_unlagged", as_column(signal))
        signal = strategy.timeline.earlier("_unlagged", signal_lag)
    returns = checkpoint(compute_long_short_returns(panel, signal, strategy))
    for row in summarize_exposures(returns).collect():
        exposures = (row.mean_net, row.mean_long, row.mean_short)
        log.info(
            "Mean %s weight sums: net %s, long %s, short %s", row.scheme, *exposures
        )
    return BacktestResult(returns, performance(returns))


def backtest_universe(
    store: UniverseStore,
    signal: Column | str,
    strategy: Strategy = WEEKLY_QUINTILES,
    signal_lag: int = 0,
) -> BacktestResult:
    """Call ``run_backtest`` on a universe's research table, which must exist.

    No other table is read and the data is not cleaned again.
    """
    return run_backtest(store.research_features(), signal, strategy, signal_lag)


class StudyResult(NamedTuple):
    """A fitted classifier (None if the training set is missing a class), its scored rows and their scorecard."""

    model: Classifier | None
    scores: DataFrame
    scorecard: DataFrame


def run_direction_study(
    panel: DataFrame,
    classifier: Classifier = LASSO,
    features: Sequence[str] = MODEL_INPUTS,
    horizon: int = 1,
    test_fraction: float = 0.2,
    split_method: str = "time",
) -> StudyResult:
    """Train a classifier on a feature panel to predict direction ``horizon`` bars ahead, and evaluate it per split.

    Logs the dropped row count, class balance, scorecard and, for a logistic model, the coefficients by magnitude.
    """
    dataset = split_dataset(
        build_dataset_and_log_balance(panel, features, horizon),
        test_fraction,
        split_method,
    )
    model = fit_model(dataset, classifier, features)
    if isinstance(model, Logistic):
        ranking = (
            rank_coefficients(panel.sparkSession, model).orderBy("row_no").collect()
        )
        log.info(
            "Coefficients by size: %s",
            ", ".join(f"{row.feature} {row.coefficient:+.5f}" for row in ranking),
        )
    scores = score_rows(dataset, model)
    return StudyResult(model, scores, report_scorecard(scorecard(scores)))


def forecast_next_day(
    store: UniverseStore,
    classifier: Classifier = Logistic(),
    features: Sequence[str] = MODEL_INPUTS,
) -> DataFrame:
    """Train on the full research table, then score production rows after its last date using their stored features.

    Both tables must exist, and neither is modified. A row with a missing feature gets a null forecast. The result is
    empty if the training set is missing a class or the production table has not been updated since the backfill.
    """
    history = store.research_features()
    production = store.production.read()
    if not store.published_for():
        return score_rows(production.select("ticker", "trade_date"), None)
    model = fit_model(
        build_dataset_and_log_balance(history, features).withColumn(
            "split", F.lit(TRAIN)
        ),
        classifier,
        features,
    )
    cutoff_date = store.research.read().agg(F.max("trade_date")).first()[0]
    scored = score_rows(production.where(F.col("trade_date") > cutoff_date), model)
    return scored.select("ticker", "trade_date", "probability", "predicted")


def build_dataset_and_log_balance(
    panel: DataFrame, features: Sequence[str], horizon: int = 1
) -> DataFrame:
    """Build a dataset for predicting direction ``horizon`` bars ahead and log its class balance."""
    return log_class_balance(build_dataset(panel, features, horizon))


def log_class_balance(dataset: DataFrame) -> DataFrame:
    """Log the class balance of ``dataset`` and return it unchanged."""
    log.info(
        "Class balance: %d down, %d up, up ratio %s",
        *compute_class_balance(dataset).first(),
    )
    return dataset


def add_out_of_sample_probability(
    panel: DataFrame,
    classifier: Classifier,
    features: Sequence[str] = MODEL_INPUTS,
    n_folds: int = 5,
) -> DataFrame:
    """Join a feature panel's ``ret`` to the walk-forward ``probability`` of an up move, null outside the test dates.

    Where test periods overlap, the prediction from the most recently trained fold is used.
    """
    keys = [TICKER_DAYS.key, TICKER_DAYS.time]
    dataset = build_dataset(panel, features)
    scores = score_walk_forward_folds(
        dataset, classifier, build_walk_forward_folds(dataset, n_folds), features
    )
    forecasts = get_latest_records(
        scores.select(*keys, "fold", "probability"), keys, recency="fold"
    )
    return panel.select(*keys, "ret").join(forecasts, keys, "left")
