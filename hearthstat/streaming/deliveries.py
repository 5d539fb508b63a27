"""Incrementally update tables from the stream of price deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthstat.functions.values import all_not_null
from hearthstat.operators.copies import COPIES_COLUMN
from hearthstat.operators.joins import join_lookup
from hearthstat.operators.staging import stage
from hearthstat.panel.prices import (
    PRICE_COLUMNS,
    PRICE_KEY,
    SERIES,
    filter_valid_prices,
    with_indicator_columns,
)
from hearthstat.panel.star import PANEL_COLUMNS, Panel
from hearthstat.storage.workspace import Workspace
from hearthstat.streaming.batches import append_deduplicated, run_foreach_batch

_DELIVERY_DAY = "to_date(delivered_at) AS delivered_on"


def append_to_panel(panel: Panel, workspace: Workspace) -> DataFrame:
    """Append the rows of a streaming panel to ``live_panel``, with their delivery date."""
    table = workspace.table("live_panel")
    columns = (*PANEL_COLUMNS, "delivered_on")
    return run_foreach_batch(
        panel.observations.selectExpr(*PRICE_COLUMNS, _DELIVERY_DAY),
        table,
        lambda batch_df, label: table.append(panel.over(batch_df).rows(columns), label),
    )


def upsert_latest_values(deliveries: DataFrame, workspace: Workspace) -> DataFrame:
    """Upsert each series' latest row by date, breaking ties by latest delivery, then highest value.

    Streaming state holds one row per series, and each batch writes only the series it updated.
    """
    table = workspace.table("latest_values", SERIES)
    latest_df = (
        filter_valid_prices(deliveries)
        .groupBy(*SERIES)
        .agg(F.expr("max(struct(date, delivered_at, value)) AS latest"))
        .select(*SERIES, "latest.*")
        .selectExpr(*PRICE_COLUMNS, _DELIVERY_DAY)
    )
    # Omit the label: a replayed batch must run to advance the state, and the upsert is idempotent.
    return run_foreach_batch(
        latest_df, table, lambda batch_df, _: table.upsert(batch_df), "update"
    )


def update_metro_monthly_stats(panel: Panel, workspace: Workspace) -> DataFrame:
    """Update monthly rent statistics per metro from a streaming panel, ignoring duplicate rows."""
    keys = ("metro", "month")
    table = workspace.table("metro_months", keys)
    seen = workspace.table("metro_months_counted")
    metro_panel = panel.where_region("metro IS NOT NULL")

    def aggregate_stats(stats_df: DataFrame) -> DataFrame:
        return stats_df.groupBy(*keys).agg(
            F.expr("sum(n_values) AS n_values"),
            F.expr("sum(total) AS total"),
            F.expr("min(min_rent) AS min_rent"),
            F.expr("max(max_rent) AS max_rent"),
        )

    def write_batch(batch_df: DataFrame, label: str) -> None:
        new_df = append_deduplicated(batch_df, seen, label, near="delivered_at")
        values_df = metro_panel.over(new_df).values_by(
            "metro", "trunc(date, 'month') AS month"
        )
        stats_df = values_df.selectExpr(
            *keys,
            f"{COPIES_COLUMN} AS n_values",
            f"{COPIES_COLUMN} * value AS total",
            "value AS min_rent",
            "value AS max_rent",
        )
        table.merge(stats_df, aggregate_stats, label)

    return run_foreach_batch(
        filter_valid_prices(panel.observations), table, write_batch
    ).selectExpr(
        *keys, "n_values", "total / n_values AS mean_rent", "min_rent", "max_rent"
    )


def monitor_quality(
    deliveries: DataFrame,
    indicators: DataFrame,
    regions: DataFrame,
    workspace: Workspace,
) -> DataFrame:
    """Update data quality metrics per delivery date and category."""
    keys = ("delivered_on", "category")
    table = workspace.table("delivery_quality", keys)
    known_regions = stage(regions.selectExpr("region_id", "true AS known"))
    conditions = {
        "n_rows": F.lit(True),
        "n_missing_value": F.expr("value IS NULL OR isnan(value)"),
        "n_null_key": ~all_not_null(*PRICE_KEY),
        "n_unknown_region": F.expr("region_id IS NOT NULL AND known IS NULL"),
    }

    def aggregate_metrics(metrics_df: DataFrame) -> DataFrame:
        sums = [F.sum(name).alias(name) for name in conditions]
        return metrics_df.groupBy(*keys).agg(
            *sums, F.expr("max(max_age_days) AS max_age_days")
        )

    def write_batch(batch_df: DataFrame, label: str) -> None:
        enriched_df = with_indicator_columns(batch_df, indicators, "category")
        metrics_df = join_lookup(
            enriched_df, known_regions, ["region_id"], "left"
        ).select(
            *keys,
            *[
                condition.cast("bigint").alias(name)
                for name, condition in conditions.items()
            ],
            F.expr("datediff(delivered_on, date) AS max_age_days"),
        )
        table.merge(metrics_df, aggregate_metrics, label)

    return run_foreach_batch(
        deliveries.selectExpr(*PRICE_COLUMNS, _DELIVERY_DAY), table, write_batch
    )


def append_jump_alerts(
    deliveries: DataFrame, observations: DataFrame, workspace: Workspace, factor: float
) -> DataFrame:
    """Append one alert per new price that differs from its baseline by more than ``factor`` times.

    The baseline is the series' latest valid price in ``observations``.
    """
    table = workspace.table("price_alerts")
    baselines = stage(
        filter_valid_prices(observations)
        .groupBy(*SERIES)
        .agg(F.expr("max(struct(date AS base_date, value AS base_value)) AS base"))
        .select(*SERIES, "base.*")
        .where("base_value > 0")
    )
    jump_condition = (
        f"value > base_value * {factor!r}D OR value < base_value / {factor!r}D"
    )

    def write_batch(batch_df: DataFrame, label: str) -> None:
        alerts = (
            join_lookup(batch_df, baselines, SERIES)
            .where(f"date > base_date AND ({jump_condition})")
            .selectExpr(
                *PRICE_COLUMNS, "base_date", "base_value", "value / base_value AS ratio"
            )
        )
        append_deduplicated(alerts, table, label, near="date")

    return run_foreach_batch(filter_valid_prices(deliveries), table, write_batch)
