"""Backfill job that updates the stored profiles to match a new corridor survey."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from wayclock.operators.keys import ROUTE_KEY, ROUTE_DAY_KEY
from wayclock.operators.profiles import route_profiles
from wayclock.operators.skew import as_lookup
from wayclock.operators.topology import RoadNetwork
from wayclock.operators.traffic import Traffic
from wayclock.period import Period
from wayclock.plans import corridors
from wayclock.plans.extraction import profile_table
from wayclock.sources.storage import materialize
from wayclock.sources.tables import save_table


def backfill_routes(
    files: DataFrame, detections: DataFrame, period: Period, output_dir: str
) -> DataFrame:
    """Upsert new corridor lists and rebuild the period's profiles for routes whose links changed.

    Returns the changed routes. Added routes are fully backfilled, and removed routes have their history deleted.
    Changes to coordinates, streets or ranks that preserve the sensor order do not trigger a rebuild.
    ``reports/backfill_coverage`` records which days of the rebuilt routes were skipped.

    The corridor table is written last, so retrying an interrupted run detects the same changes.
    """
    current = corridors.load_current_corridors(files.sparkSession, output_dir)
    updated = materialize(corridors.upsert_corridors(current, files, output_dir))
    changed_links = corridors.diff_links(current, updated).filter(
        col("status") != "same"
    )
    changed_routes = as_lookup(changed_links.select(*ROUTE_KEY).distinct())
    if not changed_routes.isEmpty():
        _rebuild_profiles(
            Traffic(
                detections, RoadNetwork(updated).limited_to(changed_routes), period
            ),
            output_dir,
        )
    corridors.store_corridors(updated, output_dir)
    return changed_routes


def _rebuild_profiles(traffic: Traffic, output_dir: str) -> None:
    coverage = save_table(
        traffic.coverage(), output_dir, f"reports/backfill_coverage/{traffic.period}"
    )
    curves = traffic.route_curves(
        coverage.filter(col("status") == "ok").select(*ROUTE_DAY_KEY)
    )
    profiles = route_profiles(materialize(curves.drop("links"))).withColumn(
        "run_no", lit(None).cast("int")
    )
    profile_table(profiles.sparkSession, output_dir).replace_keys(
        profiles, traffic.network.routes, traffic.period.days()
    )
