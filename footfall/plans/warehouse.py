"""Layered warehouse: a raw CSV table, a cleaned detail table partitioned by day, three marts and dashboard panels."""

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import marts
from footfall.operators.activity import ActivitySummary
from footfall.operators.cleansing import build_detail
from footfall.plans.dashboard import PANEL_PREFIX, refresh_dashboard
from footfall.schema import DETAIL_SCHEMA
from footfall.session import run_concurrently
from footfall.sources import files
from footfall.sources.detail import DETAIL_TABLE, DetailTable
from footfall.sources.metastore import (
    register_raw_view,
    register_release,
    register_table,
)
from footfall.sources.raw import RAW_TABLE, read_raw
from footfall.sources.releases import (
    Release,
    get_current_release,
    create_draft_release,
    require_current_release,
)
from footfall.sources.scratch import temporary_folders
from footfall.window import BusinessWindow

FUNNEL_MART = "ads_funnel"
DAILY_MART = "ads_daily"
CATEGORY_MART = "ads_category_top"

MARTS = (FUNNEL_MART, DAILY_MART, CATEGORY_MART)


def get_detail_table(release: Release) -> DetailTable:
    """Return the detail table of a warehouse release."""
    return DetailTable(release.spark, release.path_of("detail"))


def stage_marts(detail_df: DataFrame, draft: Release, window: BusinessWindow) -> None:
    """Compute the marts and write them to ``draft``. All events in ``detail_df`` must fall within ``window``."""
    with temporary_folders(draft.spark):
        activity = ActivitySummary(detail_df, window)
        run_concurrently(
            draft.spark,
            lambda: draft.write(FUNNEL_MART, activity.funnel()),
            lambda: draft.write(DAILY_MART, activity.days().drop("events")),
            lambda: draft.write(CATEGORY_MART, marts.category_mart(detail_df)),
        )


class Warehouse:
    """A warehouse stored in the ``releases`` and ``dashboard`` directories under a root path.

    Each release contains the detail table and its marts. A failed or interrupted build never affects the current
    release.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self._releases = f"{root}/releases"
        self._dashboard = f"{root}/dashboard"

    def stage(self, csv_dir: str, window: BusinessWindow) -> Release:
        """Build the detail table and marts from raw CSV into a draft release, hidden from readers until ``publish``."""
        draft = create_draft_release(self.spark, self._releases)
        draft.notes["raw"] = files.qualify_path(self.spark, csv_dir)
        stage_marts(
            get_detail_table(draft).rebuild(
                build_detail(read_raw(self.spark, csv_dir), window)
            ),
            draft,
            window,
        )
        return draft

    def build(self, csv_dir: str, window: BusinessWindow) -> None:
        """Build and publish all layers from raw CSV without a quality gate, and register them as temp views."""
        self.stage(csv_dir, window).publish()
        self.register()

    def register(self) -> None:
        """Register the ``tables`` as temp views in the current session."""
        for name, df in self.tables().items():
            df.createOrReplaceTempView(name)

    def is_published(self) -> bool:
        """Return whether a release has been published."""
        return get_current_release(self.spark, self._releases) is not None

    @property
    def detail(self) -> DetailTable:
        """The detail table of the current release."""
        return get_detail_table(require_current_release(self.spark, self._releases))

    def mart(self, name: str) -> DataFrame:
        """Read one of the ``MARTS`` from the current release."""
        return require_current_release(self.spark, self._releases).read(name)

    def tables(self) -> dict[str, DataFrame]:
        """Return the raw table, detail table and marts of the current release, keyed by table name."""
        release = require_current_release(self.spark, self._releases)
        base_tables = {
            RAW_TABLE: read_raw(self.spark, release.notes["raw"]),
            DETAIL_TABLE: get_detail_table(release).read(),
        }
        return base_tables | {name: release.read(name) for name in MARTS}

    def refresh_dashboard(self, window: BusinessWindow) -> None:
        """Rebuild the dashboard panels from the published detail table."""
        refresh_dashboard(self.detail.read(), self._dashboard, window)

    def declare(self, database: str) -> None:
        """Register all layers and any dashboard panels in the catalog. Call this again after each publish."""
        release = require_current_release(self.spark, self._releases)
        register_raw_view(self.spark, database, release.notes["raw"])
        register_table(
            self.spark,
            database,
            DETAIL_TABLE,
            DETAIL_SCHEMA,
            get_detail_table(release).path,
            ["dt"],
        )
        register_release(database, release)
        if dashboard_release := get_current_release(self.spark, self._dashboard):
            register_release(database, dashboard_release, PANEL_PREFIX)
