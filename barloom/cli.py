"""Command-line interface with one subcommand per job. See ``python -m barloom --help``."""

import argparse
import datetime as dt
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.errors import MissingModelError, MissingTableError
from barloom.jobs import loads, research, scoring
from barloom.jobs.backfill import run_backfill
from barloom.jobs.daily import run_daily_update
from barloom.jobs.store import UniverseStore
from barloom.jobs.upsert import upsert_bars
from barloom.operators.backtest import Strategy
from barloom.operators.cleaning import clean_bars
from barloom.operators.features import MODEL_INPUTS, add_daily_features
from barloom.operators.quotes import fill_quotes, report_quote_fill
from barloom.plans import (
    datasets,
    forecasts,
    ingestion,
    intraday,
    loading,
    panels,
    portfolios,
    profiles,
    validation,
)
from barloom.schemas import DAILY_BARS_SCHEMA
from barloom.session import build_session
from barloom.sources import macro
from barloom.sources.broker import ingest_broker_bars
from barloom.sources.catalogues import read_group_config, read_universe_config
from barloom.sources.landed import read_landed
from barloom.sources.tables import SnapshotTable
from barloom.streaming.daily_update import DailyUpdateStream
from barloom.streaming.delivery_checks import DeliveryChecksStream
from barloom.streaming.new_bars import NewBarsStream
from barloom.streaming.trade_bars import TradeBarsStream

log = logging.getLogger(__name__)

# Exit codes for schedulers to alert on. Python itself exits with 1 on an unhandled exception.
SUCCESS, BAD_REQUEST, BLOCKED = 0, 2, 3

Arguments = argparse.Namespace

QUERIES = {
    name: function
    for module in (
        ingestion,
        loading,
        validation,
        panels,
        intraday,
        profiles,
        portfolios,
        datasets,
        forecasts,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("barloom").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(f"barloom {args.command}")
    try:
        return args.run(spark, args) or SUCCESS
    except (
        ValueError,
        MissingModelError,
        MissingTableError,
        AnalysisException,
    ) as error:
        # Log only the first line, because Spark appends the full query plan to its error messages.
        log.error("%s", str(error).partition("\n")[0])
        return BAD_REQUEST


def _backfill(spark: SparkSession, args: Arguments) -> int:
    """Build a universe's research and production tables from its landed history."""
    bars = read_landed(spark, args.data, "daily_bars")
    result = run_backfill(
        bars,
        _load_universes(spark, args),
        args.store,
        args.universe,
        args.start,
        args.end,
    )
    if args.findings:
        _save_table(result.findings, args.findings)
    return BLOCKED if result.blocked_by else SUCCESS


def _daily_update(spark: SparkSession, args: Arguments) -> int:
    """Add a day's bars to a universe's production table and recompute its features."""
    bars = read_landed(spark, args.data, "daily_bars")
    universes = _load_universes(spark, args)
    result = run_daily_update(
        bars, universes, args.store, args.universe, args.as_of, args.per_ticker_marks
    )
    if args.offenders and result.offenders:
        _save_table(result.offenders(), args.offenders)
    return BLOCKED if result.blocked_by else SUCCESS


def _upsert(spark: SparkSession, args: Arguments) -> None:
    """Upsert new, late-arriving and revised bars into a bar table."""
    upsert_bars(
        spark.read.schema(DAILY_BARS_SCHEMA).parquet(args.incoming), args.output
    ).groupBy("outcome").count().show()


def _ingest_broker(spark: SparkSession, args: Arguments) -> None:
    """Ingest landed broker bars of one bar size and price type into a panel."""
    bars = read_landed(spark, args.data, "contract_bars")
    instruments = read_landed(spark, args.data, "instruments")
    request = (
        args.end,
        args.look_back,
        args.bar_size,
        args.what_to_show,
        not args.extended_hours,
    )
    _save_table(
        ingest_broker_bars(bars, instruments, *request, f"{args.output}/skipped").rows,
        args.output,
    )


def _ingest_downloads(spark: SparkSession, args: Arguments) -> None:
    """Union per-ticker downloads with varying schemas into a raw table."""
    load_fn = loads.intake_downloads if args.skip_incomplete else loads.load_downloads
    load_fn(
        spark,
        args.landing,
        args.output,
        args.start,
        args.end,
        args.tickers,
        args.quarantine,
    )


def _ingest_macro(spark: SparkSession, args: Arguments) -> None:
    """Ingest macroeconomic series, by group or individually, into one long-format table."""
    source = read_landed(spark, args.data, "macro_observations")
    request = args.start, args.end, f"{args.output}/skipped"
    if args.series:
        observations = macro.ingest_series(source, args.series, *request)
    else:
        groups = (
            read_group_config(spark, args.config)
            if args.config
            else read_landed(spark, args.data, "macro_groups")
        )
        observations = macro.ingest_groups(source, groups, args.groups, *request)
    _save_table(observations.rows, args.output)


def _load_securities(spark: SparkSession, args: Arguments) -> None:
    """Parse the research vendor's CSV extracts into one clean table, quarantining records with a wrong field count."""
    loads.load_security_file(
        spark, args.extracts, args.output, args.multiline, args.fail_on_long_records
    )


def _fill_quotes(spark: SparkSession, args: Arguments) -> None:
    """Deduplicate ticks, forward-fill the bid and ask, and save the result."""
    report_quote_fill(
        SnapshotTable(spark, args.output).replace(
            fill_quotes(read_landed(spark, args.data, "ticks"))
        )
    )


def _request(spark: SparkSession, args: Arguments) -> None:
    """Save a small universe's features for a date range, computed from a larger universe's research table."""
    store = UniverseStore(spark, args.store, args.universe)
    request = (args.members, args.start, args.end)
    features = research.request_features(
        store, _load_universes(spark, args), *request, f"{args.output}/skipped"
    )
    _save_table(features.rows, args.output)


def _backtest(spark: SparkSession, args: Arguments) -> None:
    """Backtest a weekly long/short quintile portfolio on any SQL expression over the feature panel."""
    strategy = Strategy(
        long_leg=args.long_leg,
        cost_per_turnover=args.cost,
        whole_periods=args.whole_periods,
    )
    result = research.run_backtest(
        _load_feature_panel(spark, args), F.expr(args.signal), strategy, args.signal_lag
    )
    if args.output:
        _save_table(result.returns, args.output)
    result.performance.orderBy("scheme").show()


def _study(spark: SparkSession, args: Arguments) -> None:
    """Fit a direction classifier and show its training and test scorecard."""
    panel = _load_feature_panel(spark, args)
    classifier = forecasts.MODELS[args.model]
    study = research.run_direction_study(
        panel, classifier, args.features, args.horizon, args.test_share
    )
    study.scorecard.orderBy(F.desc("split")).show()


def _forecast(spark: SparkSession, args: Arguments) -> None:
    """Train on a universe's research table and save next-day forecasts for the newer production bars."""
    store = UniverseStore(spark, args.store, args.universe)
    _save_table(
        research.forecast_next_day(store, forecasts.MODELS[args.model]), args.output
    )


def _train(spark: SparkSession, args: Arguments) -> int:
    """Fit a direction classifier to a universe's research table and save it in the store."""
    store = UniverseStore(spark, args.store, args.universe)
    classifiers = {args.name: forecasts.MODELS[args.model]}
    return (
        SUCCESS
        if scoring.train_models(store, classifiers, args.features, args.as_of)
        else BLOCKED
    )


def _score(spark: SparkSession, args: Arguments) -> None:
    """Score a universe's production table with a saved model, without retraining."""
    store = UniverseStore(spark, args.store, args.universe)
    _save_table(
        scoring.score_production(store, args.name, args.new_only, args.version),
        args.output,
    )


def _track_record(spark: SparkSession, args: Arguments) -> None:
    """Save production forecasts from the model version active on each day, and show a scorecard per version."""
    scored = scoring.score_point_in_time(
        UniverseStore(spark, args.store, args.universe), args.name
    )
    scoring.track_record(SnapshotTable(spark, args.output).replace(scored)).orderBy(
        F.desc("model_version")
    ).show()


def _stream(spark: SparkSession, args: Arguments) -> None:
    """Stream files from a landing directory to update new daily bars, trade bars or delivery counters."""
    jobs = {
        "new-bars": NewBarsStream,
        "trade-bars": TradeBarsStream,
        "delivery-checks": DeliveryChecksStream,
    }
    stream = jobs[args.job](
        spark, args.landing, args.output, max_files_per_batch=args.batch_files
    )
    stream.start(args.every).awaitTermination()


def _stream_update(spark: SparkSession, args: Arguments) -> None:
    """Update a universe's production table as files arrive in the landing directory."""
    universes = _load_universes(spark, args)
    stream = DailyUpdateStream(
        spark, args.landing, args.store, universes, args.universe, args.batch_files
    )
    stream.start(args.every).awaitTermination()
    if args.ledger:
        _save_table(stream.read_ledger(), args.ledger)


def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a predefined query, and save its result or show its first rows."""
    result = QUERIES[args.name](spark, args.data)
    if args.output:
        _save_table(result, args.output)
    else:
        result.show()


def _load_feature_panel(spark: SparkSession, args: Arguments) -> DataFrame:
    """Return the feature panel for a universe's research table or for all landed bars."""
    if args.store and args.universe and not args.data:
        return UniverseStore(spark, args.store, args.universe).research_features()
    if args.data and not (args.store or args.universe):
        return add_daily_features(
            clean_bars(read_landed(spark, args.data, "daily_bars"))
        )
    raise ValueError("Give either --store and --universe, or --data")


def _load_universes(spark: SparkSession, args: Arguments) -> DataFrame:
    return (
        read_universe_config(spark, args.config)
        if args.config
        else read_landed(spark, args.data, "universes")
    )


def _save_table(df: DataFrame, table_dir: str) -> None:
    SnapshotTable(df.sparkSession, table_dir).replace(df)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="barloom", description="Market-panel analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    date_kwargs = {"type": dt.date.fromisoformat, "metavar": "YYYY-MM-DD"}
    shared_options = {
        "data": {"help": "folder of the landed tables"},
        "store": {"help": "folder of the universes' research and production tables"},
        "universe": {"help": "name of the universe"},
        "name": {"help": "name of the saved model"},
        "config": {"help": "YAML catalogue to use instead of the landed one"},
        "landing": {"help": "folder in which files arrive"},
        "output": {"help": "folder of the table to write"},
        "every": {
            "help": "keep running at this interval, such as '1 minute', instead of stopping when caught up"
        },
        "batch-files": {
            "type": int,
            "help": "take at most this many landed files in one batch",
        },
        "start": date_kwargs,
        "end": date_kwargs,
        "as-of": date_kwargs,
    }

    def add_command(
        name: str, handler: Callable, required: str, optional: str = ""
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in (*required.split(), *optional.split()):
            subparser.add_argument(
                f"--{option}",
                required=option in required.split(),
                **shared_options[option],
            )
        return subparser

    backfill = add_command(
        "backfill", _backfill, "data store universe start end", "config"
    )
    backfill.add_argument(
        "--findings", help="folder of a table in which to save the findings by ticker"
    )

    daily = add_command(
        "daily-update", _daily_update, "data store universe as-of", "config"
    )
    daily.add_argument(
        "--per-ticker-marks", action="store_true", help="let lagging tickers catch up"
    )
    daily.add_argument(
        "--offenders",
        help="folder of a table in which to save the tickers behind the findings",
    )

    upsert = add_command("upsert", _upsert, "output")
    upsert.add_argument("incoming", help="Parquet file or folder of daily bars")

    broker = add_command("ingest-broker", _ingest_broker, "data output end")
    broker.add_argument(
        "--look-back", default="1 Y", help="such as '5 D', '2 W', '6 M' or '1 Y'"
    )
    broker.add_argument(
        "--bar-size", default="1 day", help="such as '5 mins', '1 hour' or '1 day'"
    )
    broker.add_argument("--what-to-show", default="TRADES", help="the kind of price")
    broker.add_argument("--extended-hours", action="store_true")

    downloads = add_command(
        "ingest-downloads", _ingest_downloads, "landing output", "start end"
    )
    downloads.add_argument("--tickers", nargs="+")
    downloads.add_argument(
        "--skip-incomplete",
        action="store_true",
        help="list those that lack a column, and go on",
    )
    downloads.add_argument(
        "--quarantine",
        action="store_true",
        help="set ragged and undated records aside, and go on",
    )

    series = add_command(
        "ingest-macro", _ingest_macro, "data output", "config start end"
    )
    selection = series.add_mutually_exclusive_group(required=True)
    selection.add_argument("--groups", nargs="+")
    selection.add_argument("--series", nargs="+")

    securities = add_command("load-securities", _load_securities, "output")
    securities.add_argument("extracts", nargs="+", help="CSV files, folders or globs")
    securities.add_argument(
        "--multiline", action="store_true", help="allow line breaks inside values"
    )
    securities.add_argument(
        "--fail-on-long-records",
        action="store_true",
        help="stop at a record with too many fields",
    )

    add_command("fill-quotes", _fill_quotes, "data output")

    request = add_command(
        "request", _request, "data store universe start end output", "config"
    )
    request.add_argument(
        "--members",
        required=True,
        help="name of the universe whose features are wanted",
    )

    backtest = add_command("backtest", _backtest, "", "store universe data output")
    backtest.add_argument("--signal", default="mom_21_252")
    backtest.add_argument(
        "--signal-lag",
        type=int,
        default=0,
        help="use 1 for a signal that needs its own day's bar",
    )
    backtest.add_argument(
        "--long-leg", type=int, choices=(1, 5), default=5, help="the quintile to buy"
    )
    backtest.add_argument(
        "--cost",
        type=float,
        default=Strategy.cost_per_turnover,
        help="per unit of turnover",
    )
    backtest.add_argument(
        "--whole-periods",
        action="store_true",
        help="also earn on days without a signal",
    )

    study = add_command("study", _study, "", "store universe data")
    study.add_argument("--model", choices=forecasts.MODELS, default="lasso_strong")
    study.add_argument("--features", nargs="+", default=MODEL_INPUTS)
    study.add_argument("--horizon", type=int, default=1, help="in bars")
    study.add_argument("--test-share", type=float, default=0.2)

    forecast = add_command("forecast", _forecast, "store universe output")
    forecast.add_argument("--model", choices=forecasts.MODELS, default="logistic")

    train = add_command("train", _train, "store universe name", "as-of")
    train.add_argument("--model", choices=forecasts.MODELS, default="logistic")
    train.add_argument("--features", nargs="+", default=MODEL_INPUTS)

    score = add_command("score", _score, "store universe name output")
    score.add_argument(
        "--new-only",
        action="store_true",
        help="only the days after the model's training rows",
    )
    score.add_argument(
        "--version",
        type=int,
        help="number of an earlier version to use instead of the newest",
    )

    add_command("track-record", _track_record, "store universe name output")

    stream = add_command("stream", _stream, "landing output", "every batch-files")
    stream.add_argument("job", choices=("new-bars", "trade-bars", "delivery-checks"))

    update = add_command(
        "stream-update",
        _stream_update,
        "data landing store universe",
        "config every batch-files",
    )
    update.add_argument(
        "--ledger",
        help="folder of a table in which to save the reconciled ledger when caught up",
    )

    query = add_command("query", _query, "data", "output")
    query.add_argument("name", choices=sorted(QUERIES), metavar="NAME")
    query.formatter_class = argparse.RawDescriptionHelpFormatter
    summaries = (
        f"  {name:29}{function.__doc__.splitlines()[0]}"
        for name, function in QUERIES.items()
    )
    query.epilog = "\n".join(["queries:", *summaries])
    return parser
