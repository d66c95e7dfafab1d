"""Run the jobs and queries from a command line."""

from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from barloom.columns import BAR_KEY, MODELS
from barloom.jobs.analysis import Analysis, analyse, export_report
from barloom.jobs.bar_store import BarStore
from barloom.jobs.close_series import read_close_series
from barloom.jobs.feature_store import FeatureStore
from barloom.jobs.price_history import PriceHistory
from barloom.jobs.quote_export import (
    COMBINED_DIR,
    export_labels,
    export_quotes,
    read_export,
    summarize_export,
)
from barloom.jobs.saved_models import SavedModels
from barloom.operators.history import ANALYSIS_DAYS, select_history
from barloom.operators.quotes import EXPORT_DAYS
from barloom.operators.report import preview
from barloom.plans.catalogue import QUERIES
from barloom.plans.inputs import load_design_matrix, snapshot_labels
from barloom.session import create_session
from barloom.sources import tables
from barloom.sources.csv_files import read_labels, read_price_folder, write_csv
from barloom.streaming.per_symbol import (
    IndicatorBoard,
    ModelSignals,
    Portfolios,
    SignalAlerts,
)
from barloom.streaming.rollups import DailyRollup, ModelAccuracy
from barloom.streaming.stores import StreamingBarStore, StreamingPriceFileStore


def run_analysis(spark: SparkSession, args: Namespace) -> None:
    """Train, compare and backtest models per symbol, and export the dashboard report."""
    symbols = args.symbols or tables.WATCHLIST.read(spark, args.data)
    raw_bars = tables.DAILY_BARS.read(spark, args.data)
    bars = select_history(raw_bars, symbols, args.as_of, args.days or ANALYSIS_DAYS)
    config = Analysis(
        buy_below=args.buy_below,
        sell_above=args.sell_above,
        split_by_time=args.out_of_time,
        held_out_only=args.out_of_time,
        capital=args.capital,
    )
    report = export_report(analyse(bars, config), args.output, args.single_file)
    backtest_columns = [name for name in report.columns if name.startswith("backtest_")]
    report.select(
        "symbol", *(f"{model}_accuracy" for model in MODELS), *backtest_columns
    ).distinct().show()
    preview(report).show()


def run_quote_export(spark: SparkSession, args: Namespace) -> None:
    """Export the watchlist's unadjusted quotes as CSV, per symbol and combined."""
    quotes = tables.RAW_QUOTES.read(spark, args.data)
    watchlist = tables.WATCHLIST.read(spark, args.data)
    export_quotes(quotes, watchlist, args.output, args.as_of, args.days or EXPORT_DAYS)
    export_labels(watchlist, args.output)
    summarize_export(read_export(spark, args.output, COMBINED_DIR), watchlist).show()


def run_ingest(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the validated bar table and its quarantine table."""
    BarStore(spark, args.output).ingest(tables.DAILY_BARS.read(spark, args.data))


def run_upsert(spark: SparkSession, args: Namespace) -> None:
    """Upsert a batch of daily bars into the stored price history."""
    PriceHistory(spark, args.output).merge(tables.DAILY_BARS.read(spark, args.data))


def run_refresh(spark: SparkSession, args: Namespace) -> None:
    """Refresh the stored feature table with a batch of daily bars."""
    FeatureStore(spark, args.output).refresh(tables.DAILY_BARS.read(spark, args.data))


def run_file_merge(spark: SparkSession, args: Namespace) -> None:
    """Merge new CSV files from the data directory into the stored daily series."""
    file_stream = read_price_folder(
        spark, args.data, read_labels(spark, args.labels), stream=True
    )
    StreamingPriceFileStore(spark, args.output).start(
        file_stream, args.every
    ).awaitTermination()


def run_close_series(spark: SparkSession, args: Namespace) -> None:
    """Write the close-price chart series for the labelled CSV files in the data directory."""
    points = read_close_series(args.data, read_labels(spark, args.labels), args.output)
    write_csv(points, args.output, "close_series", ["symbol", "point_no"])


def run_training(spark: SparkSession, args: Namespace) -> None:
    """Fit and save a model per symbol on the days before the as-of date."""
    training_df = load_design_matrix(spark, args.data).filter(
        col("bar_date") < args.as_of
    )
    models = SavedModels(spark, args.output)
    (models.train_winners if args.best else models.train)(training_df)


def run_scoring(spark: SparkSession, args: Namespace) -> None:
    """Score days on or after the as-of date with the saved models, and write the signals as CSV."""
    scoring_df = load_design_matrix(spark, args.data).filter(
        col("bar_date") >= args.as_of
    )
    write_csv(
        SavedModels(spark, args.output).score(scoring_df),
        args.output,
        "signals",
        BAR_KEY,
    )


def run_stream(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update an output table as files are added to an input table."""
    job_class, source = STREAMS[args.stream]
    if job_class is ModelSignals:
        job = ModelSignals(
            spark, args.output, SavedModels(spark, args.output), args.as_of
        )
    elif job_class is ModelAccuracy:
        job = ModelAccuracy(spark, args.output, snapshot_labels(spark, args.data))
    else:
        job = job_class(spark, args.output)
    input_stream = source.stream(spark, args.data, args.files_per_batch)
    job.start(input_stream, args.every).awaitTermination()


def run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query, and show its first rows or save the full result."""
    result = QUERIES[args.query](spark, args.data)
    if args.save_as:
        result.write.parquet(args.save_as)
    else:
        result.show(truncate=False)


STREAMS = {
    "bars": (StreamingBarStore, tables.DAILY_BARS),
    "board": (IndicatorBoard, tables.DAILY_BARS),
    "alerts": (SignalAlerts, tables.DAILY_BARS),
    "signals": (ModelSignals, tables.DAILY_BARS),
    "accuracy": (ModelAccuracy, tables.MODEL_SCORES),
    "portfolios": (Portfolios, tables.TRADE_SIGNALS),
    "rollup": (DailyRollup, tables.INTRADAY_BARS),
}

ARGUMENTS = {
    "query": {"choices": QUERIES, "metavar": "QUERY", "help": "one of those below"},
    "stream": {"choices": STREAMS},
    "--data": {"required": True, "help": "folder of the input"},
    "--conf": {
        "action": "append",
        "default": [],
        "metavar": "KEY=VALUE",
        "help": "Spark setting",
    },
    "--output": {"required": True, "help": "folder in which the job keeps its results"},
    "--labels": {
        "required": True,
        "help": "CSV list of 'file,symbol', with paths below --data",
    },
    "--best": {
        "action": "store_true",
        "help": "save the best of five models, not a forest",
    },
    "--save-as": {"help": "new Parquet folder for the result"},
    "--symbols": {"nargs": "+", "help": "default: the watchlist"},
    "--as-of": {
        "type": date.fromisoformat,
        "default": date.today(),
        "help": "default: today",
    },
    "--days": {"type": int, "help": "look-back in calendar days"},
    "--buy-below": {
        "type": float,
        "default": Analysis.buy_below,
        "help": "change in percent",
    },
    "--sell-above": {
        "type": float,
        "default": Analysis.sell_above,
        "help": "change in percent",
    },
    "--capital": {
        "type": float,
        "default": Analysis.capital,
        "help": "starting cash per symbol",
    },
    "--out-of-time": {
        "action": "store_true",
        "help": "test and trade on the last days only",
    },
    "--single-file": {
        "action": "store_true",
        "help": "write one CSV file; for small reports",
    },
    "--every": {"help": "keep running, at an interval such as '1 minute'"},
    "--files-per-batch": {"type": int, "help": "most input files in one micro-batch"},
}

COMMANDS = {
    "analyse": (
        run_analysis,
        "--output --symbols --as-of --days --buy-below --sell-above --capital --out-of-time"
        " --single-file",
    ),
    "export-quotes": (run_quote_export, "--output --as-of --days"),
    "ingest": (run_ingest, "--output"),
    "upsert": (run_upsert, "--output"),
    "refresh": (run_refresh, "--output"),
    "merge-files": (run_file_merge, "--labels --output --every"),
    "close-series": (run_close_series, "--labels --output"),
    "train": (run_training, "--output --as-of --best"),
    "score": (run_scoring, "--output --as-of"),
    "stream": (run_stream, "stream --output --as-of --every --files-per-batch"),
    "query": (run_query, "query --save-as"),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    parser = ArgumentParser(prog="barloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, arguments) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in ("--data", *arguments.split(), "--conf"):
            subparser.add_argument(argument, **ARGUMENTS[argument])
    query_parser = subparsers.choices["query"]
    query_parser.formatter_class = RawDescriptionHelpFormatter
    query_parser.epilog = "\n".join(
        f"{name}\n    {query_fn.__doc__.splitlines()[0]}"
        for name, query_fn in QUERIES.items()
    )
    args = parser.parse_args(argv)
    args.run(create_session(dict(setting.split("=", 1) for setting in args.conf)), args)
