"""Streaming jobs evict their state, honor late-data guarantees, and resume after a restart."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from footfall.queries import streams
from footfall.schema import FEED_SCHEMA
from footfall.session import session_settings
from footfall.sources.detail import DetailTable
from footfall.sources.releases import Release
from footfall.sources.tables import load_table
from footfall.streaming import ingest
from footfall.streaming.ingest import LiveDetail, RawIngest
from footfall.streaming.job import StreamJob
from footfall.streaming.marts import (
    HotItems,
    LiveDailyMart,
    LiveUserTotals,
    QualityMonitor,
)
from footfall.streaming.replay import replay_feed, replay_lines
from footfall.streaming.visits import CartFollowUp, LiveVisits
from footfall.window import DEFAULT_WINDOW
from tests.odd_rows import EDGE_CASE_LINES, EDGE_CASE_FILE_NAMES
from tests.support import (
    START,
    SimulatedCrash,
    assert_matches_sql,
    get_parquet_mtimes,
    make_df,
    collect_sorted_rows,
    stopping_at,
)

NOON = START + 43_200
NEXT_DAY = NOON + 86_400


def make_job(spark, tmp_path, job_class: type[StreamJob], **options) -> StreamJob:
    return job_class(
        spark, f"{tmp_path}/landing", f"{tmp_path}/job", DEFAULT_WINDOW, **options
    )


def write_landing_file(job: StreamJob, *rows: tuple) -> None:
    """Land one file of (user_id, item_id, behavior, ts, arrival_ts)."""
    feed_rows = [
        (user_id, item_id, 1, behavior, ts, arrival_ts, "")
        for user_id, item_id, behavior, ts, arrival_ts in rows
    ]
    make_df(job.spark, feed_rows, FEED_SCHEMA).coalesce(1).write.mode("append").parquet(
        job.landing
    )


def state_rows_after_run(job: StreamJob) -> list[int]:
    queries = job.start()
    for query in queries:
        query.awaitTermination()
    return sorted(
        operator.numRowsTotal for operator in queries[0].lastProgress.stateOperators
    )


@pytest.mark.parametrize(
    ("kind", "owner", "last_step", "sql"),
    [
        (LiveDetail, DetailTable, "append", streams.STREAM_DETAIL_DEDUP_SQL),
        (LiveDailyMart, Release, "publish", streams.STREAM_DAILY_MART_SQL),
        (LiveUserTotals, Release, "publish", streams.STREAM_USER_RFM_STATE_SQL),
        (HotItems, Release, "publish", streams.STREAM_HOT_ITEMS_SQL),
        (QualityMonitor, Release, "publish", streams.STREAM_QUALITY_MONITOR_SQL),
    ],
    ids=["detail", "daily mart", "user totals", "hot items", "quality"],
)
def test_replaying_written_but_uncommitted_batch_is_idempotent(
    spark, odd_data, tmp_path, monkeypatch, kind, owner, last_step, sql
):
    job = make_job(spark, tmp_path, kind)
    feed_df = load_table(spark, odd_data, "behavior_feed")
    original_method = getattr(owner, last_step)

    def call_then_crash(*args, **kwargs):
        original_method(*args, **kwargs)
        raise SimulatedCrash

    feed_df.filter("load_dt < '2017-11-30'").write.parquet(f"{job.landing}/first")
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(owner, last_step, call_then_crash)
        job.run()
    feed_df.filter("load_dt >= '2017-11-30'").write.parquet(f"{job.landing}/second")
    job.run()
    assert_matches_sql(job.result(), sql, odd_data)


def test_batch_is_reprocessed_after_crash_before_publish(spark, tmp_path):
    job = make_job(spark, tmp_path, LiveDailyMart)
    write_landing_file(job, (1, 1, "pv", NOON, NOON), (1, 1, "pv", NEXT_DAY, NEXT_DAY))
    job.run()
    write_landing_file(
        job,
        (1, 1, "pv", NOON, NEXT_DAY + 1),
        (1, 2, "buy", NOON, NEXT_DAY + 1),
        (2, 1, None, NOON, NEXT_DAY + 1),
    )
    with stopping_at(Release, "publish", raises=StreamingQueryException):
        job.run()
    assert collect_sorted_rows(job.result()) == [
        ("2017-11-25", 1, 1, 0, 0, 0),
        ("2017-11-26", 1, 1, 0, 0, 0),
    ]
    job.run()
    assert collect_sorted_rows(job.result()) == [
        ("2017-11-25", 2, 1, 0, 0, 1),
        ("2017-11-26", 1, 1, 0, 0, 0),
    ]


def test_local_job_caps_state_partitions_at_core_count(spark, tmp_path):
    job = make_job(spark, tmp_path, LiveDetail)
    write_landing_file(job, (1, 1, "pv", NOON, NOON))
    with session_settings(spark, {"spark.sql.shuffle.partitions": "5000"}):
        (query,) = job.start()
        query.awaitTermination()
    assert (
        query.lastProgress.stateOperators[0].numShufflePartitions
        == spark.sparkContext.defaultParallelism
    )


def test_out_of_order_event_merges_two_sessions(spark, tmp_path):
    job = make_job(spark, tmp_path, LiveVisits)
    write_landing_file(
        job,
        (1, 1, "pv", NOON, NOON),
        (1, 1, "pv", NOON + 3600, NOON + 3600),
        (2, 1, "pv", *[NOON + 9000] * 2),
    )
    job.run()
    assert (job.finished().count(), job.unfinished().count()) == (0, 3)
    on_time_event = (1, 1, "buy", NOON + 1800, NOON + 9000)
    late_event = (1, 1, "buy", NOON + 1799, NOON + 9000)
    write_landing_file(
        job,
        on_time_event,
        late_event,
        (3, 1, "pv", NEXT_DAY + 1, NEXT_DAY),
        (4, 1, "pv", NEXT_DAY, NEXT_DAY),
    )
    # Only the latest event remains in state; it does not start a session until the watermark passes it.
    assert state_rows_after_run(job) == [0, 1]
    assert collect_sorted_rows(job.finished()) == [
        (1, NOON, NOON + 3600, 3, 1),
        (2, NOON + 9000, NOON + 9000, 1, 0),
    ]
    assert collect_sorted_rows(job.unfinished()) == [(4, NEXT_DAY, NEXT_DAY, 1, 0)]
    assert collect_sorted_rows(job.untimely().select("user_id", "reason")) == [
        (1, "late"),
        (3, "early"),
    ]


def test_open_session_includes_events_before_and_after_watermark(spark, tmp_path):
    job = make_job(spark, tmp_path, LiveVisits)
    write_landing_file(
        job,
        *(
            (1, 1, "buy" if step % 9 == 0 else "pv", *[NOON + 1800 * step] * 2)
            for step in range(10)
        ),
    )
    assert state_rows_after_run(job) == [1, 5]
    assert collect_sorted_rows(job.unfinished()) == [(1, NOON, NOON + 16_200, 10, 2)]


def test_short_sessionization_runs_write_snapshots_instead_of_changelogs(
    spark, tmp_path
):
    job = make_job(spark, tmp_path, LiveVisits)
    for ts in (NOON, NEXT_DAY):
        write_landing_file(job, (1, 1, "pv", ts, ts))
        job.run()
    suffixes = {
        path.suffix for path in Path(job.checkpoint("visits"), "state").rglob("*")
    }
    assert ".zip" in suffixes and ".changelog" not in suffixes
    assert collect_sorted_rows(job.result()) == [
        (1, NOON, NOON, 1, 0),
        (1, NEXT_DAY, NEXT_DAY, 1, 0),
    ]


def test_sessionization_drops_duplicate_and_invalid_rows_across_checkpoint_modes(
    spark, tmp_path
):
    job = make_job(spark, tmp_path, LiveVisits)
    invalid_rows = [
        (None, 1, "pv", NOON),
        (1, None, "pv", NOON),
        (1, 1, None, NOON),
        (1, 1, "", NOON),
        (1, 1, "pv", None),
    ]
    for step, run_job in enumerate(
        [state_rows_after_run, LiveVisits.run, state_rows_after_run]
    ):
        now = NOON + 60 * step
        write_landing_file(
            job,
            *(
                (*row, now)
                for row in [
                    *invalid_rows,
                    (1, 1, "buy", NOON),
                    (1, 2, "pv", now),
                    (1, 2, "pv", now),
                ]
            ),
        )
        state_row_counts = run_job(job)
        assert collect_sorted_rows(job.result()) == [(1, NOON, now, step + 2, 1)]
    assert state_row_counts == [0, 4]


def test_carts_are_finalized_once_and_evicted_from_state(spark, tmp_path):
    job = make_job(spark, tmp_path, CartFollowUp)
    write_landing_file(job, (1, 1, "buy", NOON + 3600, NOON + 3600))
    job.run()
    write_landing_file(
        job,
        *(
            (1, 1, "cart", NOON + offset, NOON + 7000)
            for offset in (-1, 0, 0, 3600, 3601)
        ),
    )
    write_landing_file(job, (2, 1, "cart", NEXT_DAY, NEXT_DAY))
    assert state_rows_after_run(job) == [1]
    finalized_rows = [
        (1, 1, NOON - 1, None, "remind"),
        (1, 1, NOON, NOON + 3600, "bought"),
        (1, 1, NOON + 3600, NOON + 3600, "bought"),
        (1, 1, NOON + 3601, None, "remind"),
    ]
    Path(job.landing).rename(tmp_path / "archive")
    assert collect_sorted_rows(job.settled()) == finalized_rows
    assert collect_sorted_rows(job.result()) == [
        *finalized_rows,
        (2, 1, NEXT_DAY, None, "remind"),
    ]


def test_hot_items_retain_rankings_and_evict_state_for_closed_windows(spark, tmp_path):
    job = make_job(spark, tmp_path, HotItems)
    write_landing_file(
        job, *((1, item_id, "pv", NOON, NOON) for item_id in range(1, 8))
    )
    assert state_rows_after_run(job) == [7] and job.open_quarters().count() == 7
    write_landing_file(
        job,
        (2, 7, "pv", NOON, NOON + 7200),
        (1, 6, "pv", NOON, NOON + 7200),
        (1, 1, "pv", NEXT_DAY, NEXT_DAY),
    )
    assert state_rows_after_run(job) == [1] and collect_sorted_rows(
        job.open_quarters()
    ) == [(NEXT_DAY, 1, 1)]
    for window_start in (NOON - 2700, NOON):
        ranking_df = (
            job.result().filter(f"window_start = {window_start}").drop("window_start")
        )
        assert collect_sorted_rows(ranking_df) == [
            (1, 7, 2),
            (2, 1, 1),
            (3, 2, 1),
            (4, 3, 1),
            (5, 4, 1),
        ]


@pytest.mark.parametrize("deliveries", [1, 7])
@pytest.mark.parametrize(
    ("kind", "sql"),
    [
        (LiveVisits, streams.STREAM_SESSIONS_SQL),
        (CartFollowUp, streams.STREAM_CART_FOLLOWUP_SQL),
        (HotItems, streams.STREAM_HOT_ITEMS_SQL),
    ],
    ids=["visits", "carts", "hot items"],
)
def test_results_are_independent_of_batch_boundaries(
    spark, odd_data, tmp_path, kind, sql, deliveries
):
    result_df = replay_feed(
        load_table(spark, odd_data, "behavior_feed"),
        make_job(spark, tmp_path, kind),
        deliveries,
    )
    assert_matches_sql(result_df, sql, odd_data)


def test_running_ingest_picks_up_plain_files(spark, tmp_path):
    job = make_job(spark, tmp_path, RawIngest, max_files=1)
    queries = job.start("100 milliseconds")
    try:
        for name, text in {
            "first.csv": f"1,2,3,pv,{NOON}\n\n",
            "second.csv": "x,2,3,buy,5\n",
        }.items():
            (tmp_path / name).write_text(text)
            (tmp_path / name).rename(Path(job.landing, name))
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    job.run()
    assert collect_sorted_rows(job.accepted()) == [
        (1, 2, 3, "pv", NOON, "2017-11-25", "first.csv")
    ]
    assert collect_sorted_rows(job.quarantined()) == [
        ("first.csv", "", "field_count"),
        ("second.csv", "x,2,3,buy,5", "outside_window"),
    ]


def test_edge_case_file_names_and_lines_are_quarantined_unchanged(spark, tmp_path):
    input_rows = [
        (name, line) for name in EDGE_CASE_FILE_NAMES for line in EDGE_CASE_LINES
    ]
    job = make_job(spark, tmp_path, RawIngest)
    replay_lines(
        make_df(spark, input_rows, "file_name string, line string").coalesce(1),
        job,
        deliveries=2,
    )
    assert collect_sorted_rows(job.quarantined().drop("outcome")) == sorted(input_rows)


def test_daily_partition_file_count_stays_bounded_after_many_batches(spark, tmp_path):
    job = make_job(spark, tmp_path, LiveDetail, max_files=1)
    feed_df = make_df(
        spark,
        [(user_id, 1, 1, "pv", NOON, NEXT_DAY, "") for user_id in range(50)],
        FEED_SCHEMA,
    )
    feed_df.write.option("maxRecordsPerFile", 1).parquet(job.landing)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        job.run()
    assert len(get_parquet_mtimes(Path(job.root, "detail"))) <= ingest.MAX_EXTRA_FILES
    assert collect_sorted_rows(job.result().select("user_id")) == [
        (user_id,) for user_id in range(50)
    ]
