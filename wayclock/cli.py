"""Command-line interface: one subcommand per job, each operating on an output directory."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wayclock.functions.dates import DAY_FIRST_FORMATS
from wayclock.models.training import Settings
from wayclock.operators.detections import RAW_SCHEMA
from wayclock.operators.series import SHUFFLE_SEED, full_days
from wayclock.operators.topology import RoadNetwork
from wayclock.operators.traffic import Traffic
from wayclock.period import Period
from wayclock.plans import (
    backfill,
    corridors,
    end_to_end,
    extraction,
    ingestion,
    late_uploads,
    modelling,
)
from wayclock.queries.catalog import discover_queries
from wayclock.session import build_session
from wayclock.sources.corridor_lists import read_corridor_files
from wayclock.sources.holiday_lists import read_holiday_lists
from wayclock.sources.tables import save_table
from wayclock.streaming.replay import arrivals
from wayclock.streaming.travel_times import route_profiles

# A command's options are the parameters of its function; those with a default value are optional.
_OPTIONS = {
    "logs": {"help": "folder of daily logs, such as 2017_1_BTdata/Datajan7.csv"},
    "corridor_lists": {"help": "folder of corridor lists, such as Corridor_M.csv"},
    "series": {"help": "folder of series files, such as Sat/route_2_Sat.csv"},
    "holidays": {
        "help": "CSV file or folder with the header date_text,holiday_list,holiday_name"
    },
    "detections": {"help": "Parquet table of raw or landed detections"},
    "uploads": {"help": "Parquet table of late uploads"},
    "inbox": {"help": "folder in which Parquet files of raw detections arrive"},
    "data": {"help": "dataset folder"},
    "name": {
        "help": "the query to run; see --list-queries",
        "choices": sorted(discover_queries()),
        "metavar": "NAME",
    },
    "output": {"help": "folder for what the job writes"},
    "start": {"help": "first day, as yyyy-mm-dd", "type": date.fromisoformat},
    "end": {"help": "last day, included", "type": date.fromisoformat},
    "routes": {"help": "route ids; all by default", "nargs": "+"},
    "weekdays": {"help": "Mon to Sun; all by default", "nargs": "+"},
    "max_epochs": {"help": "most epochs per model", "type": int},
    "shuffle_seed": {
        "help": "draw the training days at random with this seed, instead of by date",
        "type": int,
    },
    "date_format": {
        "help": "Spark pattern of the series files' dates, such as 'd/M/yy[ H:mm]'"
    },
    "date_forms": {
        "help": "accepted forms of dates; all by default",
        "nargs": "+",
        "choices": list(DAY_FIRST_FORMATS),
    },
    "corridor": {"help": "the corridor's name"},
    "direction": {"help": "the direction of travel", "choices": ["left", "right"]},
    "resume": {
        "help": "skip the days that earlier runs with this option finished",
        "action": "store_true",
    },
}


def extract_files(
    spark: SparkSession,
    logs: str,
    corridor_lists: str,
    start: date,
    end: date,
    output: str,
) -> None:
    """Build one wide CSV file per route and day from daily logs and corridor lists."""
    extraction.extract_files(spark, logs, corridor_lists, Period(start, end), output)


def ingest_logs(
    spark: SparkSession, logs: str, start: date, end: date, output: str
) -> None:
    """Ingest daily logs into the landed_detections table."""
    ingestion.ingest_logs(spark, logs, Period(start, end), output)


def load_corridors(spark: SparkSession, corridor_lists: str, output: str) -> None:
    """Load corridor lists as the output directory's corridor table."""
    corridors.ingest_corridor_files(read_corridor_files(spark, corridor_lists), output)


def update_corridors(spark: SparkSession, corridor_lists: str, output: str) -> None:
    """Upsert corridors from newer lists, and show a summary of link changes."""
    changes = corridors.update_corridors(
        read_corridor_files(spark, corridor_lists), output
    )
    changes.groupBy("status").count().show()


def backfill_routes(
    spark: SparkSession,
    corridor_lists: str,
    detections: str,
    start: date,
    end: date,
    output: str,
) -> None:
    """Apply newer corridor lists, and backfill the stored profiles of the affected routes."""
    files = read_corridor_files(spark, corridor_lists)
    backfill.backfill_routes(
        files, spark.read.parquet(detections), Period(start, end), output
    ).show()


def clean(
    spark: SparkSession, detections: str, start: date, end: date, output: str
) -> None:
    """Write the valid detections at corridor sensors to the clean_detections table."""
    extraction.store_clean_detections(
        _load_traffic(spark, detections, Period(start, end), output), output
    )


def extract(
    spark: SparkSession,
    detections: str,
    start: date,
    end: date,
    output: str,
    resume: bool = False,
) -> None:
    """Build the route_profiles table from detections, using the output directory's corridors."""
    job = extraction.extract_resumably if resume else extraction.extract_profiles
    job(_load_traffic(spark, detections, Period(start, end), output), output)


def wide_profile(
    spark: SparkSession,
    detections: str,
    corridor: str,
    direction: str,
    start: date,
    end: date,
    output: str,
) -> None:
    """Write one route's profiles to the wide_profile table, with one column per link."""
    traffic = _load_traffic(spark, detections, Period(start, end), output)
    save_table(
        extraction.wide_route_profile(traffic, corridor, direction),
        output,
        "wide_profile",
    )


def store_detections(spark: SparkSession, detections: str, output: str) -> None:
    """Write raw detections to the table that late uploads are merged into."""
    late_uploads.store_detections(spark.read.parquet(detections), output)


def apply_uploads(
    spark: SparkSession, uploads: str, start: date, end: date, output: str
) -> None:
    """Merge late uploads into the stored detections, and refresh the profiles of the affected days."""
    late_uploads.refresh_profiles(
        spark.read.parquet(uploads),
        _load_network(spark, output),
        Period(start, end),
        output,
    )


def follow(
    spark: SparkSession, inbox: str, start: date, end: date, output: str
) -> None:
    """Bring live/route_profiles up to date with the detections that have arrived since the last call."""
    route_profiles(
        arrivals(spark, inbox, RAW_SCHEMA),
        _load_network(spark, output),
        Period(start, end),
        output,
    ).catch_up()


def export_series(spark: SparkSession, output: str) -> None:
    """Export the stored route profiles as series files."""
    extraction.export_series(extraction.profile_table(spark, output).read(), output)


def import_series(
    spark: SparkSession,
    series: str,
    output: str,
    date_forms: Sequence[str] = tuple(DAY_FIRST_FORMATS),
) -> None:
    """Import series files with varying headers and date formats into the imported_series table."""
    ingestion.import_series_exports(spark, series, output, date_forms).groupBy(
        "reason"
    ).count().show()


def score(
    spark: SparkSession,
    series: str,
    holidays: str,
    output: str,
    routes: Sequence[str] | None = None,
    weekdays: Sequence[str] | None = None,
    max_epochs: int = Settings().max_epochs,
    shuffle_seed: int | None = None,
    date_format: str | None = None,
) -> None:
    """Fit an autoencoder to each series file and score every point."""
    calendar = _load_calendar(spark, holidays, output)
    settings = Settings(max_epochs=max_epochs)
    points = modelling.score_series_files(
        spark,
        series,
        calendar,
        output,
        routes,
        weekdays,
        settings,
        shuffle_seed,
        date_format,
    )
    modelling.store_cross_errors(
        points, output, modelling.build_series_filter(routes, weekdays)
    )


def evaluate(
    spark: SparkSession,
    series: str,
    holidays: str,
    output: str,
    max_epochs: int = Settings().max_epochs,
    shuffle_seed: int = SHUFFLE_SEED,
) -> None:
    """Fit each series on a random three quarters of its days, and show the mean error of each split."""
    lines = ingestion.read_usable_series(spark, series, output)
    calendar = _load_calendar(spark, holidays, output)
    days = modelling.evaluate_on_random_days(
        lines, calendar, output, Settings(max_epochs=max_epochs), shuffle_seed
    )
    days.groupBy("split").avg("mae_h").show()


def score_new_days(
    spark: SparkSession, series: str, holidays: str, output: str
) -> None:
    """Score the days after the training period with the stored models, without retraining."""
    days = full_days(ingestion.read_usable_series(spark, series, output))
    modelling.score_new_days(days, _load_calendar(spark, holidays, output), output)


def score_detections(
    spark: SparkSession,
    detections: str,
    holidays: str,
    start: date,
    end: date,
    output: str,
    max_epochs: int = Settings().max_epochs,
) -> None:
    """Run extraction and scoring to compute an error per route and day. A restart skips completed stages."""
    traffic = _load_traffic(spark, detections, Period(start, end), output)
    calendar = _load_calendar(spark, holidays, output)
    end_to_end.score_detections(
        traffic, calendar, output, Settings(max_epochs=max_epochs)
    )


def refresh_scores(
    spark: SparkSession,
    uploads: str,
    holidays: str,
    start: date,
    end: date,
    output: str,
    max_epochs: int = Settings().max_epochs,
) -> None:
    """Merge late uploads into the stored detections, and update the affected profiles, models and scores."""
    network = _load_network(spark, output)
    calendar = _load_calendar(spark, holidays, output)
    settings = Settings(max_epochs=max_epochs)
    end_to_end.refresh_scores(
        spark.read.parquet(uploads),
        network,
        Period(start, end),
        calendar,
        output,
        settings,
    )


def query(spark: SparkSession, name: str, data: str, output: str | None = None) -> None:
    """Run a query on a dataset directory; write the result to a new Parquet directory or show its first rows."""
    result = discover_queries()[name](spark, data)
    if output is None:
        result.show()
    else:
        result.write.parquet(output)


_COMMANDS: tuple[Callable[..., None], ...] = (
    *(
        extract_files,
        ingest_logs,
        load_corridors,
        update_corridors,
        backfill_routes,
        clean,
        extract,
        wide_profile,
    ),
    *(store_detections, apply_uploads, follow),
    *(
        export_series,
        import_series,
        score,
        evaluate,
        score_new_days,
        score_detections,
        refresh_scores,
        query,
    ),
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    parser = _build_parser()
    arguments = vars(parser.parse_args(argv))
    if arguments.pop("list_queries"):
        for name, function in discover_queries().items():
            print(f"{name:30}{inspect.getdoc(function)}")
        return
    if "command" not in arguments:
        parser.error("name a command")
    if "start" in arguments and arguments["end"] < arguments["start"]:
        parser.error("--end must not be before --start")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("wayclock").setLevel(logging.INFO)
    arguments.pop("command")(
        SparkSession.getActiveSession() or build_session(), **arguments
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wayclock", description="Road travel times from sensor detections."
    )
    parser.add_argument(
        "--list-queries",
        action="store_true",
        help="say what each query returns, and exit",
    )
    subparsers = parser.add_subparsers(metavar="command")
    for command in _COMMANDS:
        summary = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=summary, description=summary
        )
        subparser.set_defaults(command=command)
        for parameter in list(inspect.signature(command).parameters.values())[1:]:
            kwargs = (
                {"required": True}
                if parameter.default is parameter.empty
                else {"default": parameter.default}
            )
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                **_OPTIONS[parameter.name],
                **kwargs,
            )
    return parser


def _load_network(spark: SparkSession, output: str) -> RoadNetwork:
    return RoadNetwork(corridors.load_current_corridors(spark, output))


def _load_traffic(
    spark: SparkSession, detections: str, period: Period, output: str
) -> Traffic:
    return Traffic(spark.read.parquet(detections), _load_network(spark, output), period)


def _load_calendar(spark: SparkSession, holidays: str, output: str) -> DataFrame:
    return ingestion.ingest_holidays(read_holiday_lists(spark, holidays), output)
