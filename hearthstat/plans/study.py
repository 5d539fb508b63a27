"""The whole rent study, from the raw downloads to the medians and the scored models."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cache, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthstat.models.experiments import compare_models
from hearthstat.operators.copies import explode_copies
from hearthstat.operators.joins import hot_keys
from hearthstat.operators.parallel import map_concurrently
from hearthstat.operators.staging import checkpoint, stage
from hearthstat.panel import exports, profiles
from hearthstat.panel.prices import RENTALS
from hearthstat.panel.star import Panel, write_panel
from hearthstat.regions import audits, enrichment
from hearthstat.sources import metro_pages, price_download, region_extracts
from hearthstat.sources.tables import Tables
from hearthstat.storage.files import Folder
from hearthstat.storage.workspace import Workspace
from hearthstat.trends.levels import compute_yearly_medians

log = logging.getLogger(__name__)

FINISHED_STAGES = "_finished_stages"


@dataclass(frozen=True)
class SharedPanel:
    """The panel, with what several stages need of it: its rentals and its counts per series."""

    panel: Panel
    rentals: Panel
    series: DataFrame

    @classmethod
    def of(cls, panel: Panel) -> SharedPanel:
        """Count the prices and pick out the rentals, each in one pass for all stages."""
        series = profiles.count_by_series(panel.observations)
        hot_regions = cache(partial(hot_keys, series, ["region_id"], size="sum(n)"))
        if not panel.regions.fits_broadcast:
            # Stages that start together would each look for them before any had the answer.
            hot_regions()
        panel = replace(
            panel, indicators=checkpoint(panel.indicators), hot_regions=hot_regions
        )
        rentals = panel.of(RENTALS)
        return cls(
            panel,
            replace(rentals, observations=checkpoint(rentals.observations)),
            series,
        )


class RentStudy:
    """One run of the study. Its workspace holds every output and remembers the finished stages.

    Stages hand over their results through the workspace only, so a restart picks up after the
    last finished one. A stage that was cut short runs again and replaces what it had written.
    New downloads need a new workspace.
    """

    def __init__(self, tables: Tables, workspace: Workspace):
        self._tables = tables
        self._workspace = workspace
        self._finished = Folder(workspace.spark, workspace.path_of(FINISHED_STAGES))

    def run(self) -> DataFrame:
        """Run the unfinished stages, independent ones side by side, and return the medians."""
        self._run_once([self.load_prices, self.load_regions, self.scrape_metros])
        self._run_once([self.match_regions])
        analyses = [self.fit_models, self.compute_medians, self.count_rows]
        outputs = [self.clean_regions, self.build_panel, self.export_rentals]
        if due := self._unfinished(analyses + outputs):
            self._run_once(due, SharedPanel.of(self._panel()))
        return self._read("median_rents")

    def load_prices(self) -> None:
        table = self._workspace.table(price_download.LINES_TABLE)
        price_download.ingest_lines(self._tables["price_lines"], table)

    def load_regions(self) -> None:
        extracts = region_extracts.ingest_extracts(
            self._tables["region_pages"], self._workspace
        )
        day, regions = region_extracts.get_latest_extract(extracts)
        self._store("regions", regions)
        if day is not None:
            region_extracts.save_snapshot(regions, self._workspace, day)

    def scrape_metros(self) -> None:
        metro_pages.save_metro_list(self._tables["metro_pages"], self._workspace)

    def match_regions(self) -> None:
        self._store(
            "paired_regions",
            enrichment.load_regions_with_lookups(self._tables, self._read("regions")),
        )
        self._store(
            "lookup_agreement", audits.lookup_agreement(self._read("paired_regions"))
        )

    def clean_regions(self, shared: SharedPanel) -> None:
        self._store(
            enrichment.CLEAN_REGIONS_TABLE, explode_copies(shared.panel.regions.rows)
        )
        self._store(
            "backfill_effect", audits.backfill_effect(self._read("paired_regions"))
        )

    def build_panel(self, shared: SharedPanel) -> None:
        located = shared.series.where("region_id IS NOT NULL")
        sizes = located.groupBy("region_id").agg(F.expr("sum(n) AS count"))
        write_panel(shared.panel, self._workspace.table("panel"), sizes)

    def export_rentals(self, shared: SharedPanel) -> None:
        exports.export_panel(shared.rentals, self._workspace, "rentals")

    def compute_medians(self, shared: SharedPanel) -> None:
        self._store("median_rents", compute_yearly_medians(shared.rentals))

    def fit_models(self, shared: SharedPanel) -> None:
        self._store("model_errors", compare_models(shared.rentals))

    def count_rows(self, shared: SharedPanel) -> None:
        counts = profiles.row_counts(shared.panel, self._read("regions"), shared.series)
        self._store("row_counts", counts)

    def _panel(self) -> Panel:
        prices = price_download.get_loaded_prices(
            self._read(price_download.LINES_TABLE)
        )
        regions = stage(enrichment.backfill(self._read("paired_regions")))
        return Panel(
            prices,
            regions,
            self._tables["indicators"],
            F.struct(*price_download.LINEAGE_COLUMNS),
        )

    def _run_once(
        self, steps: Sequence[Callable[..., None]], *arguments: object
    ) -> None:
        def run(step: Callable[..., None]) -> None:
            step(*arguments)
            self._finished.write_text(step.__name__, "")
            log.info("Finished stage %s", step.__name__)

        map_concurrently(self._workspace.spark, run, self._unfinished(steps))

    def _unfinished(
        self, steps: Sequence[Callable[..., None]]
    ) -> list[Callable[..., None]]:
        return [step for step in steps if not self._finished.has(step.__name__)]

    def _store(self, name: str, rows: DataFrame) -> None:
        self._workspace.table(name).replace(rows)

    def _read(self, name: str) -> DataFrame:
        return self._workspace.table(name).read()
