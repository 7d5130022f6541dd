"""Streaming jobs for race results and result pages.

Rows can arrive months late and must still be processed, so these streams have no watermark. State
that would grow without bound is persisted in tables instead, using merge rules that are
independent of arrival order.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from raceform.functions.dates import to_race_date, utc_date
from raceform.operators.joins import look_up
from raceform.operators.keyed import descending, keep_last, top_n_per_key, upsert
from raceform.operators.layout import ensure_min_partitions
from raceform.operators.ordered import sort_key, max_group_rows_per_task
from raceform.plans.features import (
    HISTORY_ORDER,
    with_finish_targets,
    with_parsed_dates,
)
from raceform.plans.form import closing_form
from raceform.plans.pages import PARSED_COLUMNS, barren_pages, parse_pages
from raceform.plans.versions import filter_identified_drivers, latest
from raceform.schemas import CAR_COLUMNS, RESULT_KEY
from raceform.session import run_concurrently
from raceform.sources.buckets import Bucketing
from raceform.sources.scratch import materialize
from raceform.sources.warehouse import Warehouse
from raceform.streaming.feeds import REPLAY, Feed, run_stream
from raceform.streaming.tables import StreamTable, into, newest_by

FORM_SPAN = 10
RETAINED_RACES = 2 * FORM_SPAN

# A key lookup for a large batch moves more rows than scanning a history this many times its size.
_HISTORY_PER_BATCH = 4

# A result that is loaded more than this many days after its race is late.
LATE_AFTER_DAYS = 7

_CURRENT_VALUES = (
    "row_id",
    "race_date",
    *CAR_COLUMNS,
    "start_pos",
    "finish_pos",
    "pts",
    "status",
)


def stream_page_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    feed: Feed = REPLAY
) -> DataFrame:
    """Parse incoming pages into ``live_page_results``, keeping the latest page's row per key.

    Pages that yield no rows are recorded, with the reason, in ``live_pages_set_aside``.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    deduplicate = partial(keep_last, keys=RESULT_KEY, order=["page_id", "row_pos"])
    results = StreamTable(warehouse.outputs / "live_page_results", deduplicate)
    rejected_pages = StreamTable(warehouse.outputs / "live_pages_set_aside")

    def ingest_batch(pages: DataFrame, batch_id: int) -> None:
        pages = ensure_min_partitions(pages)
        parsed = parse_pages(pages).select(
            *RESULT_KEY, "page_id", "row_pos", *PARSED_COLUMNS
        )
        run_concurrently(
            spark,
            lambda: results.add(parsed, batch_id),
            lambda: rejected_pages.add(barren_pages(pages), batch_id),
        )

    def build_writer(pages: DataFrame) -> DataStreamWriter:
        return pages.writeStream.foreachBatch(ingest_batch)

    run_stream(warehouse, "page_ingest", build_writer, ["result_pages"], feed)
    return results.read()


def _merge_versions(rows: DataFrame) -> DataFrame:
    return (
        rows.groupBy(*RESULT_KEY)
        .agg(
            F.max_by(F.struct(*_CURRENT_VALUES), "row_id").alias("current"),
            F.sum("n_versions").alias("n_versions"),
            F.min("first_loaded_at").alias("first_loaded_at"),
        )
        .select(*RESULT_KEY, "current.*", "n_versions", "first_loaded_at")
    )


def stream_results_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    feed: Feed = REPLAY
) -> DataFrame:
    """Upsert the latest row per race and driver into ``live_results``, with a version count."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    table = StreamTable(warehouse.outputs / "live_results", _merge_versions)

    def build_writer(results: DataFrame) -> DataStreamWriter:
        versions = results.select(
            *RESULT_KEY,
            *_CURRENT_VALUES,
            F.lit(1).alias("n_versions"),
            F.col("loaded_at").alias("first_loaded_at"),
        )
        return versions.writeStream.foreachBatch(table.add)

    run_stream(warehouse, "results_upsert", build_writer, ["race_results"], feed)
    return table.read()


def _merge_recent_races(
    outcomes: DataFrame, existing: DataFrame | None = None
) -> DataFrame:
    """Merge ``outcomes`` into the ``existing`` state and return each driver's latest ``races``.

    The array holds every race at or after the sort key ``floor``, or the driver's full history if
    ``floor`` is null.
    """
    race = F.struct(*outcomes.columns)
    order_key = sort_key(HISTORY_ORDER)
    if existing is None:
        outcomes = outcomes.withColumn("floor", F.when(F.lit(False), order_key))
    else:
        outcomes = latest(outcomes.unionByName(existing.select(F.inline("races"))))
        outcomes = look_up(
            outcomes, existing.select("driver_id", "floor"), ["driver_id"]
        )
    recent = top_n_per_key(
        outcomes, ["driver_id"], descending(HISTORY_ORDER), RETAINED_RACES, "age"
    )
    in_complete_range = F.isnull("floor") | (order_key >= F.col("floor"))
    lower_bound = F.greatest("floor", F.when(F.col("age") == RETAINED_RACES, order_key))
    return recent.groupBy("driver_id").agg(
        F.collect_list(F.when(in_complete_range, race)).alias("races"),
        F.max(lower_bound).alias("floor"),
    )


def _with_form(recent: DataFrame) -> DataFrame:
    """Add form metrics computed from each driver's ``races``."""
    # Reuse the outer row's driver_id so Spark preserves the partitioning and avoids a shuffle.
    races = recent.select(F.col("driver_id").alias("_driver"), F.inline_outer("races"))
    races = races.drop("driver_id").withColumnRenamed("_driver", "driver_id")
    form = closing_form(races, [FORM_SPAN]).withColumn(
        "n_recent", F.col("n_recent").cast("int")
    )
    return form.join(recent, "driver_id")


def stream_driver_form(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    feed: Feed = REPLAY
) -> DataFrame:
    """Maintain each driver's form over their last ten races in ``live_driver_form``.

    Each micro-batch reads only its own races from ``live_outcomes``, plus its drivers' last twenty.
    The extra ten are a buffer for corrections, which can backdate a race and bring an older one
    back into the form window. A driver's full history is read only when that buffer is exhausted.
    A batch that makes up much of the history skips the key lookup and triggers a full recompute
    in one pass.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    history = StreamTable(
        warehouse.outputs / "live_outcomes", latest, Bucketing(["sked_id"])
    )
    form_table_args = newest_by("driver_id"), Bucketing(["driver_id"])
    form_table = StreamTable(
        warehouse.outputs / "live_driver_form", *form_table_args, settled=True
    )

    def update_form(batch: DataFrame, batch_id: int) -> DataFrame:
        history.add(batch, batch_id)
        if batch.count() > max(
            max_group_rows_per_task(spark, 0), history.most_rows() // _HISTORY_PER_BATCH
        ):
            return materialize(_with_form(_merge_recent_races(history.read())))
        existing = form_table.read(only=batch.select("driver_id")) if batch_id else None
        batch_outcomes = history.read(only=batch.select(*RESULT_KEY))
        updated_form = materialize(
            _with_form(_merge_recent_races(batch_outcomes, existing))
        )
        drivers_to_recompute = updated_form.filter(
            F.isnotnull("floor") & (F.size("races") < FORM_SPAN)
        )
        if drivers_to_recompute.isEmpty():
            return updated_form
        driver_history = history.read(only=drivers_to_recompute.select("driver_id"))
        return materialize(
            upsert(
                updated_form,
                _with_form(_merge_recent_races(driver_history)),
                ["driver_id"],
            )
        )

    def build_writer(results: DataFrame) -> DataStreamWriter:
        dated_results = with_parsed_dates(filter_identified_drivers(results)).filter(
            F.col("race_date").isNotNull()
        )
        outcomes = with_finish_targets(dated_results).select(
            "row_id",
            "driver_id",
            *HISTORY_ORDER,
            "target_finish",
            "target_top10",
            "target_dnf",
        )
        return outcomes.writeStream.foreachBatch(into(form_table, update_form))

    run_stream(warehouse, "driver_form", build_writer, ["race_results"], feed)
    return form_table.read().drop("races", "floor")


def load_quality(results: DataFrame) -> DataFrame:
    """Count ingested rows and data quality issues per load date and source."""
    load_day = utc_date("loaded_at")
    return results.groupBy(load_day.alias("load_day"), "source_name").agg(
        F.count("*").alias("n_rows"),
        F.count_if(to_race_date().isNull()).alias("n_bad_dates"),
        F.count_if(F.isnull("driver_id")).alias("n_no_driver_id"),
        F.count_if(F.isnull("finish_pos")).alias("n_no_finish"),
        F.count_if(F.datediff(load_day, to_race_date()) > LATE_AFTER_DAYS).alias(
            "n_late"
        ),
    )


def stream_load_quality(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    feed: Feed = REPLAY
) -> DataFrame:
    """Maintain daily data quality metrics for incoming results in ``live_load_quality``.

    The streaming state is one row of counts per day and source.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    report = StreamTable(
        warehouse.outputs / "live_load_quality", newest_by("load_day", "source_name")
    )

    def build_writer(results: DataFrame) -> DataStreamWriter:
        return (
            load_quality(results)
            .writeStream.outputMode("update")
            .foreachBatch(report.add)
        )

    run_stream(warehouse, "load_quality", build_writer, ["race_results"], feed)
    return report.read()
