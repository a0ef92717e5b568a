"""Train direction models once and reuse the saved models to score the production table whenever it changes."""

import datetime as dt
import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.functions.timeline import TICKER_DAYS
from barloom.jobs.research import log_class_balance
from barloom.jobs.store import UniverseStore
from barloom.models.classifiers import Classifier
from barloom.models.evaluation import fit_models
from barloom.models.storage import StoredModel
from barloom.operators.datasets import add_target, build_dataset
from barloom.operators.features import MODEL_INPUTS, add_daily_features
from barloom.operators.metrics import scorecard
from barloom.operators.panels import filter_date_range, union_panels
from barloom.operators.splits import TRAIN
from barloom.workspace import materialize_to_parquet

log = logging.getLogger(__name__)


def build_research_dataset(
    store: UniverseStore,
    input_cols: Sequence[str] = MODEL_INPUTS,
    as_of: dt.date | None = None,
) -> DataFrame:
    """Build the next-day direction dataset from the research bars through ``as_of``.

    ``labelled_on`` is the date each row's label became known. Features have no look-ahead, so filtering on it
    reproduces the dataset exactly as of any earlier date.
    """
    panel = add_daily_features(filter_date_range(store.research.read(), end=as_of))
    return build_dataset(
        panel.withColumn("labelled_on", TICKER_DAYS.later("trade_date")),
        [*input_cols, "labelled_on"],
    )


def train_models(
    store: UniverseStore,
    classifiers: Mapping[str, Classifier],
    input_cols: Sequence[str] = MODEL_INPUTS,
    as_of: dt.date | None = None,
    examples: DataFrame | None = None,
) -> dict[str, StoredModel]:
    """Fit each classifier to next-day direction on the research table, and save it in the store under its name.

    Bars after ``as_of`` are excluded from both features and labels. If the training rows lack a class, nothing is
    saved or returned, and earlier model versions stay current. To reuse one dataset across several ``as_of`` dates,
    pass the output of ``build_research_dataset`` for the latest of those dates as ``examples``.
    """
    bars = filter_date_range(store.research.read(), end=as_of)
    examples = (
        build_research_dataset(store, input_cols, as_of)
        if examples is None
        else examples
    )
    dataset = log_class_balance(
        filter_date_range(examples, end=as_of, time="labelled_on")
    )
    trained_through, n_rows = dataset.agg(F.max("trade_date"), F.count("*")).first()
    known_through = bars.agg(F.max("trade_date")).first()[0]
    fitted = fit_models(
        dataset.withColumn("split", F.lit(TRAIN)), classifiers, input_cols
    )
    models = {
        name: StoredModel(fit, trained_through, n_rows, known_through)
        for name, fit in fitted.items()
    }
    for name, model in models.items():
        store.model(name).store(model)
        log.info(
            "Saved model %s of %s, trained through %s",
            name,
            store.universe,
            trained_through,
        )
    return models


def score_production(
    store: UniverseStore, name: str, new_only: bool = False, version: int | None = None
) -> DataFrame:
    """Score the production table with the saved model ``name``.

    Returns ``probability``, ``predicted`` and ``trained_through`` per row, with a null forecast if an input is null.
    Nothing is fitted, so neither labels nor the research table are needed. ``new_only`` restricts scoring to dates
    after the training period. Pass an earlier ``version`` to roll back a retraining.

    A missing model, table or input column raises an error. The production table only has its feature columns after a
    daily run has published it.
    """
    model = store.model(name).load(version)
    df = store.production.read()
    scored = model.score(
        df.where(F.col("trade_date") > model.trained_through) if new_only else df
    )
    trained_through = F.lit(model.trained_through).alias("trained_through")
    return scored.select(
        "ticker", "trade_date", "probability", "predicted", trained_through
    )


def score_production_models(store: UniverseStore, names: Sequence[str]) -> DataFrame:
    """Score the production table with several saved models in a single scan, without a shuffle.

    Like ``score_production``, but returns a ``<name>_probability`` per model and their latest ``trained_through``.
    """
    models, df = {
        name: store.model(name).load() for name in names
    }, store.production.read()
    non_key_cols = [
        column for column in df.columns if column not in ("ticker", "trade_date")
    ]
    for name, model in models.items():
        df = (
            model.score(df)
            .withColumnRenamed("probability", f"{name}_probability")
            .drop("predicted")
        )
    trained_through = max(model.trained_through for model in models.values())
    return df.drop(*non_key_cols).withColumn("trained_through", F.lit(trained_through))


def score_point_in_time(store: UniverseStore, name: str) -> DataFrame:
    """Score each production row with the version of model ``name`` that was available on its trade date.

    ``model_version`` is the version with the latest data cutoff on or before that date, so the row's ``target`` (the
    next-day direction) cannot leak into its forecast. Rows that predate every version have a null forecast, and each
    ticker's last row has a null target. The table is read once and partitioned by version, so the cost doesn't grow
    with the number of retrainings.
    """
    model_store = store.model(name)
    newest_first = reversed(model_store.succession().items())
    active_version = F.coalesce(
        *(
            F.when(F.col("trade_date") >= cutoff, version)
            for cutoff, version in newest_first
        )
    )
    df = add_target(store.production.read()).withColumn("model_version", active_version)
    versions = df.agg(F.collect_set("model_version")).first()[0]
    models = {version: model_store.load(version) for version in versions}

    input_cols = {
        column for model in models.values() for column in model.classifier.scaler.inputs
    }
    base_cols = ["ticker", "trade_date", "model_version", "target"]
    df = materialize_to_parquet(
        df.select(*base_cols, *sorted(input_cols.intersection(df.columns))),
        "rows-by-model",
        "model_version",
    )
    unscored = df.where(F.isnull("model_version")).withColumns(
        {
            "probability": F.lit(None).cast("double"),
            "predicted": F.lit(None).cast("int"),
        }
    )
    scored = (
        model.score(df.where(F.col("model_version") == version))
        for version, model in models.items()
    )
    return union_panels([unscored, *scored]).select(
        *base_cols, "probability", "predicted"
    )


def track_record(forecasts: DataFrame) -> DataFrame:
    """Compute a ``scorecard`` per ``model_version`` from the ``score_point_in_time`` forecasts with a known outcome."""
    return scorecard(
        forecasts.dropna(subset=["probability", "target"]), ["model_version"]
    )
