"""Write all dashboard datasets for a date range."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.defaults import FIRST_RUN, PUBLICATION_LAG_DAYS
from daybook.functions.dates import freshness_label
from daybook.functions.measures import HEADLINE_METRICS
from daybook.operators import dashboard
from daybook.operators.filters import date_range_filter, published_range
from daybook.plans.daily_load import LoadSettings, catch_up
from daybook.session import run_concurrently
from daybook.sources.files import FileSystem
from daybook.sources.store import EventStore

# Completion marker file, written after all of a report's datasets.
COMPLETE = "_COMPLETE"


@dataclass(frozen=True)
class Report:
    """A report's datasets, each stored in a subfolder of `path` named after the dataset."""

    path: str
    table: DataFrame | None
    points: DataFrame
    frames: DataFrame
    headline: DataFrame
    fatalities: DataFrame
    actors: DataFrame
    about: DataFrame

    def panels(self) -> DataFrame:
        """Return all panel metrics in long format: `panel`, `event_date`, `series` and `value`."""

        def to_panel(
            df: DataFrame, name: str, series: Column, value_col: str
        ) -> DataFrame:
            return df.select(
                F.lit(name).alias("panel"),
                "event_date",
                series.alias("series"),
                F.col(value_col).alias("value"),
            )

        kpis = self.headline.unpivot([], HEADLINE_METRICS, "name", "number")
        undated_kpis = kpis.withColumn("event_date", F.lit(None).cast("date"))
        points_per_day = self.points.groupBy("event_date").count()
        return (
            to_panel(undated_kpis, "headline", F.col("name"), "number")
            .union(
                to_panel(
                    self.fatalities, "fatalities", F.col("event_type"), "fatalities"
                )
            )
            .union(to_panel(self.actors, "actors", F.col("actor"), "n_events"))
            .union(to_panel(points_per_day, "map", F.lit("points"), "count"))
        )


def write_report(
    events: DataFrame,
    start: date,
    end: date,
    folder: str,
    as_of: date | None = None,
    raw_table: bool = True,
) -> Report:
    """Write the dashboard datasets for `start` through `end` to a new subfolder of `folder`.

    The event table is scanned once, to write the raw table or, if `raw_table` is false, the map
    points. The other datasets are derived from that snapshot, so they stay consistent even during a
    concurrent load. `about` holds the range and the "last updated" label for `as_of`, which
    defaults to the first date on which `end` is published. Reruns are safe because readers use
    `latest_report`.
    """
    spark = events.sparkSession
    fs = FileSystem(spark, folder)
    existing = fs.children(folder, "report-[0-9]*")
    path = f"{folder}/report-{int(existing[-1].rpartition('-')[2]) + 1 if existing else 1:06}"

    def write_dataset(name: str, df: DataFrame) -> DataFrame:
        df.write.parquet(f"{path}/{name}")
        return spark.read.schema(df.schema).parquet(f"{path}/{name}")

    def write_points(df: DataFrame) -> DataFrame:
        return write_dataset("points", dashboard.with_labels(dashboard.map_points(df)))

    if raw_table:
        table = write_dataset("table", dashboard.range_query(events, start, end))
        snapshot = table.withColumn("event_date", F.col("event_date").cast("date"))
    else:
        table, snapshot = None, write_points(date_range_filter(events, start, end))
    report_date = F.lit(as_of or end + timedelta(days=PUBLICATION_LAG_DAYS))
    metadata = spark.range(1, numPartitions=1).select(
        F.lit(start).alias("start_date"),
        F.lit(end).alias("end_date"),
        freshness_label(report_date).alias("last_updated"),
    )
    datasets = run_concurrently(
        spark,
        lambda: write_points(snapshot) if raw_table else snapshot,
        lambda: write_dataset(
            "frames", dashboard.with_labels(dashboard.timelapse_frames(snapshot))
        ),
        lambda: write_dataset("headline", dashboard.kpi_summary(snapshot)),
        lambda: write_dataset(
            "fatalities", dashboard.daily_fatalities_by_type(snapshot)
        ),
        lambda: write_dataset("actors", dashboard.actor_comparison(snapshot)),
        lambda: write_dataset("about", metadata),
    )
    fs.write_text(f"{path}/{COMPLETE}", "")
    return Report(path, table, *datasets)


def latest_report(spark: SparkSession, folder: str) -> str | None:
    """Return the path of the latest complete report in `folder`, or None if there is none."""
    markers = FileSystem(spark, folder).descendants(folder, f"report-[0-9]*/{COMPLETE}")
    return max(markers).removesuffix(f"/{COMPLETE}") if markers else None


def publish(
    store: EventStore, as_of: date, folder: str, raw_table: bool = False
) -> Report:
    """Write a report for the date range that the dashboard shows on `as_of`."""
    with store.events.tuned():
        events = store.read_by_name()
        return write_report(events, *published_range(as_of), folder, as_of, raw_table)


def feed_to_dashboard(
    responses: DataFrame,
    store: EventStore,
    as_of: date,
    folder: str,
    first_run: date = FIRST_RUN,
    settings: LoadSettings = LoadSettings(),
) -> tuple[DataFrame, Report]:
    """Run all daily loads through `as_of`, then publish the report for that date.

    Returns the run statuses and the report. A failed load adds no data and does not block the rest.
    """
    return catch_up(responses, store, first_run, as_of, settings), publish(
        store, as_of, folder
    )
