"""Multi-stage jobs. Rerunning a job with the same ``out_dir`` resumes where it stopped."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hearthstat.operators.parallel import map_concurrently
from hearthstat.panel import jobs as panel_jobs
from hearthstat.panel.inputs import Inputs
from hearthstat.panel.prices import RENTALS
from hearthstat.panel.star import Panel, read_panel
from hearthstat.plans.refresh import RentMedians
from hearthstat.plans.study import RentStudy
from hearthstat.regions import jobs as region_jobs
from hearthstat.sources import jobs as source_jobs
from hearthstat.sources.tables import Tables
from hearthstat.storage.workspace import Workspace
from hearthstat.trends.levels import compute_metro_medians_from_stored

# Stages in the same group are independent and can run concurrently.
_REFRESH_STAGE_ORDER = (
    ("ingest", "snapshot"),
    ("merge", "regions"),
    ("panel",),
    ("medians",),
)


def rent_study_end_to_end(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the full study from the raw downloads and return the median rents by metro and year."""
    return RentStudy(Tables(spark, data_dir), Workspace(spark, out_dir)).run()


def rent_medians_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh the stored median rents with new and restated prices."""
    medians = RentMedians(Panel.load(spark, data_dir), Workspace(spark, out_dir))
    medians.load_once()
    medians.refresh(Tables(spark, data_dir)["observation_updates"])
    return medians.read()


def rent_study_from_stored_outputs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    stages: Sequence[str] | None = None,
) -> DataFrame:
    """Refresh the median rents with separate jobs, each reading the stored upstream outputs.

    ``stages`` selects a subset of ingest, snapshot, merge, regions, panel and medians. The result
    of the last stage is returned. All stages write to ``out_dir``; to use separate directories,
    run the underlying jobs directly.
    """
    workspace = Workspace(spark, out_dir)
    out_path = workspace.path

    def write_medians() -> DataFrame:
        rentals_df = read_panel(workspace.table("panel"), RENTALS)
        return workspace.table("refreshed_median_rents").replace(
            compute_metro_medians_from_stored(rentals_df)
        )

    steps = {
        "ingest": partial(source_jobs.price_csv_ingest, spark, data_dir, out_path),
        "snapshot": partial(
            source_jobs.region_snapshot_reload, spark, data_dir, out_path
        ),
        "merge": partial(
            panel_jobs.observation_upsert,
            spark,
            data_dir,
            out_path,
            prices_from=out_path,
        ),
        "regions": partial(
            region_jobs.region_enrich, spark, data_dir, out_path, snapshot_from=out_path
        ),
        "panel": partial(
            panel_jobs.price_panel,
            spark,
            Inputs(data_dir, out_path, out_path),
            out_path,
        ),
        "medians": write_medians,
    }
    selected_stages = set(stages or steps)
    if not selected_stages <= steps.keys():
        raise ValueError(f"Choose stages from {list(steps)}, not {stages}.")
    results = []
    for stage_group in _REFRESH_STAGE_ORDER:
        pending_steps = [steps[name] for name in stage_group if name in selected_stages]
        results += map_concurrently(spark, lambda step: step(), pending_steps)
    return results[-1]
