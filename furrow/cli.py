"""Command-line interface: ``python -m furrow COMMAND --help``. Options are derived from each job's signature."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from furrow import plans
from furrow.jobs import (
    Report,
    download,
    full_refresh,
    handoff,
    live,
    modeling,
    preparation,
    updates,
)
from furrow.session import build_session
from furrow.settings import YearRange
from furrow.sources.csv_files import write_csv
from furrow.sources.tables import write_parquet

_MAX_DISPLAY_ROWS = 40


def run_query(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> Report:
    """Run a named query on a data directory; show its first rows, or save the full result as CSV or Parquet."""
    result_df = plans.get_named_queries()[name](spark, data_dir)
    if output is None:
        return {name: result_df}
    write = write_csv if output.endswith(".csv") else write_parquet
    write(result_df, output)
    return {name: f"Saved to {output}."}


COMMANDS = {
    "clean-yield": preparation.clean_export,
    "clean-weather": preparation.clean_archive,
    "scan-files": preparation.scan_deliveries,
    "fetch-weather": download.fetch_weather,
    "ingest-weather": download.ingest_responses,
    "resume-ingest": download.resume_ingest,
    "build-panel": preparation.save_panel,
    "panel-rate-sum": preparation.save_rate_sum_panel,
    "profile": preparation.profile_panel,
    "state": preparation.describe_state,
    "split": preparation.save_split,
    "train": modeling.train_model,
    "tune": modeling.tune_model,
    "evaluate": modeling.evaluate_model,
    "score-scenarios": modeling.answer_scenarios,
    "backtest": modeling.backtest,
    "backtest-state": modeling.backtest_state,
    "forecast": modeling.forecast,
    "export-handoff": handoff.export_handoff_files,
    "merge-yield-files": updates.merge_yield_files,
    "merge-weather": updates.merge_weather_download,
    "refresh-panel": updates.refresh_panel,
    "refresh-all": full_refresh.refresh_all,
    "stream": live.follow_stream,
    "query": run_query,
}

_YEAR_RANGE_OPTION = {"type": YearRange.parse, "metavar": "FIRST-LAST"}
_OPTIONS = {
    "connections": {"help": "requests that may be under way at once", "type": int},
    "data_dir": {"help": "folder with one NAME.parquet per input table"},
    "depths": {"help": "tree depths to try", "type": int, "nargs": "+"},
    "download_path": {"help": "monthly table written by ingest-weather"},
    "endpoint": {"help": "address of the weather service"},
    "every": {
        "help": "keep running, with a batch at this interval, such as '1 minute'"
    },
    "export_path": {"help": "raw yield export with year, state and value"},
    "files_path": {"help": "folder of delivered CSV files, or a Parquet table of them"},
    "files_per_batch": {"help": "most input files to take into one batch", "type": int},
    "fresh": {"help": "redo finished stages too", "action": "store_true"},
    "handoff_headers": {
        "help": "write Year, State, Month, T2M and PRECTOTCORR as headers",
        "action": "store_true",
    },
    "keep_versions": {
        "help": "delete this run's folders once so many latest versions do not need them",
        "type": int,
    },
    "locations_path": {"help": "table with state, lat and lon"},
    "max_depth": {"help": "depth of the trees", "type": int},
    "model_path": {"help": "model folder, or a forest's node table"},
    "months": {"help": "months of the growing season", "type": int, "nargs": "+"},
    "name": {
        "help": "one of: %(choices)s",
        "choices": sorted(plans.get_named_queries()),
        "metavar": "NAME",
    },
    "only_failed": {
        "help": "skip the states whose last landed response is usable",
        "action": "store_true",
    },
    "output": {"help": "folder to write to"},
    "panel_path": {"help": "saved panel"},
    "payloads_path": {"help": "Parquet table of landed responses"},
    "quarantine": {"help": "folder for the discarded rows"},
    "replay_path": {"help": "answer from these landed responses, without any network"},
    "requests_path": {"help": "what-if requests"},
    "requests_per_commit": {"help": "responses to land at a time", "type": int},
    "requests_per_second": {
        "help": "pace of the whole job; 0 for no limit",
        "type": float,
    },
    "single_files": {
        "help": "write each table as one file instead of a folder of parts",
        "action": "store_true",
    },
    "state": {"help": "state name, in any case"},
    "stream": {"help": "the table to keep current", "choices": live.STREAMS},
    "strict": {"help": "fail on a year with a fraction", "action": "store_true"},
    "table_path": {"help": "folder of the stored table"},
    "test_years": {"help": "years to test on", **_YEAR_RANGE_OPTION},
    "train_years": {"help": "years to train on", **_YEAR_RANGE_OPTION},
    "trees": {"help": "number of trees", "type": int},
    "variables": {"help": "variables to request", "nargs": "+"},
    "weather_path": {
        "help": "monthly weather with state, year, month, t2m and prectotcorr"
    },
    "year": {"help": "test year", "type": int},
    "years": {"help": "years of weather", **_YEAR_RANGE_OPTION},
    "yields_path": {"help": "cleaned yields, or the raw export"},
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="furrow", description="Crop-yield and weather analytics on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master, such as local[8]; leave out under spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, job in COMMANDS.items():
        summary = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(job=job)
        for param in list(inspect.signature(job).parameters.values())[1:]:
            flag = "--" + param.name.removesuffix("_path").replace("_", "-")
            flag_kwargs = (
                {"required": True}
                if param.default is param.empty
                else {"default": param.default}
            )
            subparser.add_argument(
                flag, dest=param.name, **flag_kwargs, **_OPTIONS[param.name]
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and print its report."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    spark = build_session(options.pop("master"))
    for title, content in job(spark, **options).items():
        print(f"{title}:")
        if isinstance(content, str):
            print(content)
        else:
            content.show(_MAX_DISPLAY_ROWS, truncate=False)
