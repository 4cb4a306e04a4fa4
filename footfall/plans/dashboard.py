"""Job that builds the dashboard datasets: active-user trend, conversion funnel and top categories."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.events import has_known_behavior, count_behaviors
from footfall.operators import marts
from footfall.operators.ranking import top_n
from footfall.schema import BEHAVIORS
from footfall.session import run_concurrently
from footfall.sources.releases import Release, create_draft_release
from footfall.window import BusinessWindow

PANELS = ("dau", "funnel", "category")

# Prefix for panel names in the catalog.
PANEL_PREFIX = "panel_"


def _active_users(detail: DataFrame, window: BusinessWindow) -> DataFrame:
    return top_n(marts.daily_mart(detail), len(window.dates), ["dt"]).select(
        "place", "dt", "dau"
    )


def _build_funnel_panel(detail: DataFrame) -> DataFrame:
    user_counts = marts.funnel(detail.filter(has_known_behavior())).agg(
        *count_behaviors("users")
    )
    steps = (
        F.struct(F.lit(position), F.lit(name), F.try_divide(name, "pv"))
        for position, name in enumerate(BEHAVIORS, 1)
    )
    return user_counts.select(F.inline(F.array(*steps)))


def _build_category_panel(detail: DataFrame) -> DataFrame:
    return marts.best_categories(marts.category_mart(detail)).select(
        "place", "category_id", "cvr"
    )


def refresh_dashboard(detail: DataFrame, root: str, window: BusinessWindow) -> Release:
    """Publish one table of ``place``, ``label`` and ``amount`` per panel, from the window's partitions.

    All three tables are replaced atomically. If the refresh fails, the previous release stays readable.
    """
    events = detail.filter(window.holds_dt())
    builders = dict(
        zip(
            PANELS,
            (
                partial(_active_users, window=window),
                _build_funnel_panel,
                _build_category_panel,
            ),
        )
    )
    draft = create_draft_release(detail.sparkSession, root)

    def write_panel(name: str) -> None:
        panel = builders[name](events).toDF("place", "label", "amount")
        draft.write(
            name,
            panel.select(
                "place", panel.label.cast("string"), panel.amount.cast("double")
            ),
        )

    run_concurrently(
        detail.sparkSession, *(partial(write_panel, name) for name in PANELS)
    )
    draft.publish()
    return draft
