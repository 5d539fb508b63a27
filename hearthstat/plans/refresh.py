"""Incrementally refresh the stored metro medians as new and restated prices arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hearthstat.operators.copies import collapse_and_checkpoint, sum_copies
from hearthstat.operators.joins import join_lookup
from hearthstat.operators.medians import grouped_median
from hearthstat.operators.staging import Staged, stage
from hearthstat.panel.prices import RENTALS, SERIES
from hearthstat.panel.star import Panel
from hearthstat.panel.updates import PriceStore
from hearthstat.storage.workspace import Workspace
from hearthstat.trends.levels import METRO_YEAR, select_metro_year_values


class RentMedians:
    """Maintains a workspace's current rents (one per key) and their medians by metro and year."""

    def __init__(self, panel: Panel, workspace: Workspace):
        self._panel = panel
        self._rents = PriceStore(workspace, "current_rents")
        self._medians = workspace.table("current_rent_medians", METRO_YEAR)

    def load_once(self) -> None:
        """Run the initial load of the panel's rents and their medians, unless already stored."""
        self._rents.load_once(self._panel.of(RENTALS).observations)
        if not self._medians.exists():
            self._medians.replace(
                _medians(
                    _metro_year_values_with_status(self._panel.over(self._rents.read()))
                )
            )

    def refresh(self, updates_df: DataFrame) -> None:
        """Upsert the updates and recompute the medians for the affected metro-year groups only.

        The groups are derived from the updates rather than from the rows the merge changed, so a
        retry after a failure between the two writes still repairs the medians.
        """
        updates_panel = self._panel.over(updates_df).of(RENTALS)
        self._rents.merge(updates_panel.observations)
        affected_keys = _stage_metro_year_keys(updates_panel)
        recomputed_df = _medians(self._values_in(affected_keys))
        # A group with no remaining values is upserted with nulls, as a tombstone for its old row.
        self._medians.upsert(
            affected_keys.rows.join(recomputed_df, list(METRO_YEAR), "left")
        )

    def read(self) -> DataFrame:
        """Return the medians with each group's total value count and count from updates."""
        return self._medians.read().where("n_values IS NOT NULL")

    def _values_in(self, group_keys: Staged) -> DataFrame:
        """Return the groups' values, reading only their years and joining only their regions."""
        years = [
            row.year for row in group_keys.rows.select("year").distinct().collect()
        ]
        metros = group_keys.select("metro")
        regions = self._panel.regions.narrowed(
            lambda df: join_lookup(df, metros, ["metro"], "left_semi")
        )
        pruned_panel = Panel(self._rents.read(years), regions, self._panel.indicators)
        return join_lookup(
            _metro_year_values_with_status(pruned_panel),
            group_keys,
            METRO_YEAR,
            "left_semi",
        )


def _metro_year_values_with_status(panel: Panel) -> DataFrame:
    return select_metro_year_values(panel, "status")


def _stage_metro_year_keys(panel: Panel) -> Staged:
    years_df = panel.observations.where("date IS NOT NULL").selectExpr(
        *SERIES, "year(date) AS year"
    )
    with_metro_df = panel.where_region("metro IS NOT NULL").describe(
        years_df.distinct()
    )
    return stage(with_metro_df.select(*METRO_YEAR).distinct())


def _medians(values_df: DataFrame) -> DataFrame:
    count_exprs = [
        sum_copies("n_values"),
        sum_copies("n_delivered", "status <> 'kept'"),
    ]
    return grouped_median(
        collapse_and_checkpoint(values_df), METRO_YEAR, "median_rent", *count_exprs
    )
