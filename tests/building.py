"""Helpers for building small test inputs. All device ids and values are synthetic."""

from datetime import date, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wayclock.functions.file_names import log_file_name
from wayclock.operators.topology import RoadNetwork
from wayclock.operators.traffic import Traffic
from wayclock.period import Period
from wayclock.queries.dataset import SCHEMAS

SATURDAY = date(2017, 1, 7)
SUNDAY = date(2017, 1, 8)
MONDAY = date(2017, 1, 9)
LONG_WEEKEND = Period(SATURDAY, MONDAY)


def make_arrow_table(rows: list[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    selected_df = df.select(*(columns or df.columns))
    return [tuple(row) for row in selected_df.orderBy(*selected_df.columns).collect()]


def list_data_files(directory: str) -> set[Path]:
    return set(Path(directory).rglob("part-*"))


def make_three_sensor_network(spark: SparkSession) -> RoadNetwork:
    """Build corridor M with sensors ordered 101, 102, 103 in the left direction and reversed in the right."""
    rows = [("M", 101 + i, None, None, None, 1.0 + i, 3.0 - i) for i in range(3)]
    return RoadNetwork(make_df(spark, rows, SCHEMAS["corridor_nodes"]))


def make_detection_rows(
    day: date, detections: list[tuple], first_record: int = 1
) -> list[tuple]:
    """Build raw detection rows from (device, sensor, hour, dwell) tuples."""
    return [
        (record_id, device, node, str(day), time_h, dwell_s, log_file_name(day))
        for record_id, (device, node, time_h, dwell_s) in enumerate(
            detections, first_record
        )
    ]


def make_single_trip_rows(day: date, link_h: float = 0.125) -> list[tuple]:
    """Build records 1 to 3 of a day for one device passing all three sensors, starting at 08:00."""
    return make_detection_rows(
        day, [("A", 101 + i, 8.0 + i * link_h, 0.0) for i in range(3)]
    )


def make_traffic(
    spark: SparkSession, rows: list[tuple], period: Period = LONG_WEEKEND
) -> Traffic:
    return Traffic(
        make_df(spark, rows, SCHEMAS["detections"]),
        make_three_sensor_network(spark),
        period,
    )


def nth_saturday(week: int) -> date:
    return SATURDAY + timedelta(weeks=week)


def make_days_with_peak(route_id: str, n_days: int, seed: int = 0) -> list[tuple]:
    """Generate complete Saturday travel-time series with noise and a morning peak of varying height."""
    rng = np.random.default_rng(seed)
    peak = np.exp(-(((np.arange(180) - 30) / 12) ** 2))
    curves = (
        0.2 + rng.uniform(0.1, 0.3) * peak + rng.normal(0, 0.003, 180)
        for _ in range(n_days)
    )
    return [
        (route_id, "Sat", nth_saturday(week), curve.tolist())
        for week, curve in enumerate(curves)
    ]


def make_days_df(spark: SparkSession, days: list[tuple]) -> DataFrame:
    return make_df(
        spark,
        days,
        "route_id string, weekday string, service_date date, observed_h array<double>",
    )


def make_calendar_df(spark: SparkSession, *holidays: date) -> DataFrame:
    return make_df(spark, [(day,) for day in holidays], "holiday_date date")
