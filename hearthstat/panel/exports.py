"""CSV exports of the panel for a dashboard, written by the executors."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthstat.functions.values import deterministic_uniform
from hearthstat.operators.copies import explode_copies
from hearthstat.operators.sampling import ROW_KEY, sample_rows
from hearthstat.operators.staging import checkpoint, stage
from hearthstat.panel.prices import HOME_VALUES, PRICE_COLUMNS
from hearthstat.panel.star import PANEL_COLUMNS, Panel
from hearthstat.session import shuffle_partitions, tasks_for
from hearthstat.storage.csv_files import read_csv
from hearthstat.storage.workspace import Workspace


def sort_by_date(panel: Panel, single_file: bool = False) -> DataFrame:
    """Sort the panel's rows so that the output files, read in name order, ascend by date.

    Null dates come first, and one date may span several files. The sort and the join each run
    only once.
    """
    if single_file:
        counted_df = panel.counted_rows(*PANEL_COLUMNS).repartition(1)
    elif panel.regions.fits_broadcast and stage(panel.indicators).fits_broadcast:
        counted_df = _sort_then_join(panel)
    else:
        counted_df = _join_then_partition_by_date(panel)
    return explode_copies(counted_df.sortWithinPartitions("date"))


def _sort_then_join(panel: Panel) -> DataFrame:
    """Sort the four price columns, then join. Spark knows that broadcast joins preserve order."""
    sorted_df = (
        panel.keyed_observations().orderBy("date", ROW_KEY).select(*PRICE_COLUMNS)
    )
    # This nondeterministic no-op filter stops the optimizer from removing the sort below the join.
    barrier_df = sorted_df.where(F.spark_partition_id() >= 0)
    return replace(panel, observations=barrier_df).counted_rows(*PANEL_COLUMNS)


def _join_then_partition_by_date(panel: Panel) -> DataFrame:
    """Range-partition by date using row counts, as sampling the bounds would rerun the join."""
    spark = panel.observations.sparkSession
    date_counts = checkpoint(
        panel.observations.groupBy(F.col("date").alias("day")).count()
    )
    [n_rows] = date_counts.agg(F.sum("count")).first()
    n_files = max(shuffle_partitions(spark), tasks_for(spark, n_rows or 0))
    files_per_row = n_files / F.sum("count").over(Window.partitionBy())
    running_count = F.sum("count").over(Window.orderBy("day"))
    bounds = {
        "start": (running_count - F.col("count")) * files_per_row,
        "end": running_count * files_per_row,
    }
    file_ranges = date_counts.withColumns(bounds).drop("count")

    joined_df = panel.keyed_observations().join(
        stage(file_ranges).for_join(), F.expr("date <=> day")
    )
    position = F.least(
        F.col("start") + deterministic_uniform(0, ROW_KEY) * F.expr("end - start"),
        "end",
    )
    file_id = F.least(position.cast("int"), F.lit(n_files - 1)).alias("file")
    # Assign files before the panel join, since the random row keys would not compress in a shuffle.
    assigned_panel = replace(
        panel, observations=joined_df.select(*PRICE_COLUMNS, file_id)
    )
    counted_df = assigned_panel.counted_rows(*PANEL_COLUMNS, "file")
    return counted_df.repartitionById(n_files, F.col("file")).drop("file")


def export_panel(
    panel: Panel,
    workspace: Workspace,
    name: str,
    single_file: bool = False,
    compression: str | None = None,
) -> DataFrame:
    """Overwrite the export ``name`` with the panel's rows in date order, and read them back."""
    sorted_df = sort_by_date(panel, single_file)
    return read_csv(
        workspace.spark,
        workspace.export_csv(name, sorted_df, compression),
        sorted_df.schema,
    )


def draw_samples(panel: Panel, fraction: float, seed: int) -> DataFrame:
    """Draw two independent samples in one pass: "both" (all rows) and "house" (home values)."""
    sample_names_sql = (
        f"if(category = '{HOME_VALUES}', array('both', 'house'), array('both'))"
    )
    candidates = panel.keyed_rows().selectExpr(
        f"explode({sample_names_sql}) AS sample_name", "*"
    )
    return sample_rows(candidates, fraction, seed, "sample_name")


def export_samples(
    panel: Panel, workspace: Workspace, fraction: float, seed: int
) -> DataFrame:
    """Export both samples and return their rows. The home value export is sorted by date."""
    samples = checkpoint(draw_samples(panel, fraction, seed))
    panel_sample, home_value_sample = (
        samples.where(f"sample_name = '{name}'").drop("sample_name")
        for name in ("both", "house")
    )
    workspace.export_csv("sample_both", panel_sample.drop(ROW_KEY))
    workspace.export_csv(
        "sample_house", home_value_sample.orderBy("date", ROW_KEY).drop(ROW_KEY)
    )
    return samples.drop(ROW_KEY)
