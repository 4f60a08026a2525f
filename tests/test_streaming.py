"""Check that streaming jobs match batch results despite out-of-order data and crashes."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from functools import partial

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from chaffline.operators.classifier import TextClassifier
from chaffline.operators.scoring import LinearModel
from chaffline.plans import cars, corpus, evaluation, inbox
from chaffline.sources import folders, message_index, models
from chaffline.sources.ledger import AppendOnlyTable
from chaffline.sources.tables import SCHEMAS, create_local_df, stream_table, table_path
from chaffline.streaming import adaptation, aggregates, watch
from chaffline.streaming.corpus import read_ingested_corpus
from chaffline.streaming.inbox import route_messages, read_routed_messages
from chaffline.streaming.launch import CACHED_PLAN_REPARTITION_KEY, start_foreach_batch
from chaffline.workspace import cached
from tests.compare import assert_rows_equal, pairwise_auc, collect_sorted_rows
from tests.crashes import crash_on_call
from tests.made_up import (
    EDGE_CASE_LINES,
    make_edge_case_tables,
    hours_after_start,
    make_labelled_lines,
    make_message,
    write_tables,
)

TABLES = make_edge_case_tables()
NUM_DELIVERIES = 3


@pytest.fixture
def land(spark, tmp_path):
    """Return a function that appends rows to a table's landing directory as one Parquet file."""

    def write(table_name: str, rows: list[tuple]) -> None:
        df = create_local_df(spark, rows, SCHEMAS[table_name])
        df.coalesce(1).write.parquet(str(tmp_path / table_name), mode="append")

    return write


@pytest.fixture
def replay(spark, tmp_path, land):
    """Return a function that writes input in batches and runs a job after each batch.

    The job must crash exactly once. The function returns the result of one final run.
    """

    def run(job, tables: dict[str, list[tuple]], *args):
        landing_dirs = [str(tmp_path / name) for name in tables]
        run_job = partial(job, spark, *landing_dirs, *args, str(tmp_path / "out"))
        n_crashes = 0
        for batch_index in range(NUM_DELIVERIES):
            for name, rows in tables.items():
                land(name, rows[batch_index::NUM_DELIVERIES])
            try:
                run_job()
            except StreamingQueryException as exc:
                assert "Crash" in str(exc)
                n_crashes += 1
        assert n_crashes == 1
        return run_job()

    return run


def select_tables(*names: str) -> dict[str, list[tuple]]:
    return {name: TABLES[name] for name in names}


def test_small_micro_batch_is_coalesced_when_cached(spark, land, tmp_path, configure):
    configure("spark.sql.shuffle.partitions", 200)
    configure(CACHED_PLAN_REPARTITION_KEY, "false")
    partition_counts = []

    def record_partition_count(batch_df, _batch_id):
        with cached(batch_df.distinct()) as cached_df:
            partition_counts.append(cached_df.rdd.getNumPartitions())

    land("cars", TABLES["cars"])
    stream_df = stream_table(spark, str(tmp_path / "cars"), "cars")
    start_foreach_batch(
        stream_df, record_partition_count, str(tmp_path / "out"), None
    ).awaitTermination()
    assert (
        partition_counts == [1]
        and spark.conf.get(CACHED_PLAN_REPARTITION_KEY) == "false"
    )


def test_corpus_ingest_matches_batch(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    output_dir = str(tmp_path / "out")
    landing_dir.mkdir()
    run_job = partial(
        watch.watch_corpus,
        spark,
        str(landing_dir),
        output_dir,
        watch.MicroBatchConfig(None, 1),
    )
    assert run_job().count() == 0
    for i, lines in enumerate(
        [EDGE_CASE_LINES, ["header only"], make_labelled_lines(50)]
    ):
        (landing_dir / f"{i}.csv").write_text("\n".join(lines))
        (landing_dir / f"{i}-again.csv").write_text("\n".join(lines))
        run_job()

    expected_df = corpus.load_corpus(spark, str(landing_dir)).drop("line_id")
    assert collect_sorted_rows(
        read_ingested_corpus(spark, output_dir).drop("line_id")
    ) == collect_sorted_rows(expected_df)
    summary = run_job().collect()
    assert sum(row.n_records for row in summary) == expected_df.count()
    assert sum(row.total_length for row in summary) == sum(
        len(row.text) for row in expected_df.collect()
    )


def test_routing_matches_batch_predictions(
    spark, awkward_dir, replay, tmp_path, monkeypatch
):
    crash_on_call(monkeypatch, AppendOnlyTable, "append", 2, after=True)
    routed_df = replay(watch.watch_inbox, select_tables("sms_inbox"), awkward_dir)
    routes = {1.0: "spam", 0.0: "ham", None: "unreadable"}
    predictions = inbox.inbox_batch_scoring(spark, awkward_dir).collect()
    assert_rows_equal(
        routed_df,
        [
            (row.message_id, row.probability, routes[row.prediction])
            for row in predictions
        ],
    )
    spam_df = spark.read.parquet(str(tmp_path / "out" / "routed" / "route=spam"))
    assert spam_df.count() == sum(row.prediction == 1 for row in predictions)


def test_running_stream_switches_to_promoted_model(spark, awkward_dir, land, tmp_path):
    registry_dir = str(tmp_path / "registry")
    output_dir = str(tmp_path / "out")
    vectors = models.load_vectors(spark, awkward_dir)

    def promote_model_and_write_messages(
        model_id: int, intercept: float, message_ids: list[int]
    ) -> None:
        model = LinearModel(intercept, (0.0,) * vectors.width)
        models.publish_classifier(
            registry_dir, model_id, TextClassifier(vectors, model)
        )
        land(
            "sms_inbox",
            [
                (message_id, 1, 1, None, hours_after_start(0), "win")
                for message_id in message_ids
            ],
        )

    promote_model_and_write_messages(9, -1.0, [1])
    stream_df = stream_table(spark, str(tmp_path / "sms_inbox"), "sms_inbox")
    query = route_messages(
        stream_df, registry_dir, output_dir, interval="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        promote_model_and_write_messages(10, 1.0, [1, 2])
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(
        read_routed_messages(spark, output_dir).drop("probability"),
        [(1, "ham"), (2, "spam")],
    )


@pytest.mark.parametrize(
    "owner, name, after",
    [
        (folders, "publish", False),
        (AppendOnlyTable, "append", False),
        (AppendOnlyTable, "append", True),
    ],
    ids=["before the counts", "between counts and ids", "after the ids"],
)
def test_hourly_counts_are_correct_after_crash(
    spark, awkward_dir, replay, monkeypatch, owner, name, after
):
    predictions_by_id = {
        row[0]: row[3]
        for row in inbox.inbox_batch_scoring(spark, awkward_dir).collect()
    }
    expected = defaultdict(lambda: np.zeros(3, int))
    for message_id, _, _, sent_at, received_at, text in set(TABLES["sms_inbox"]):
        if sent_at is not None and text is not None:
            is_late = received_at - sent_at > dt.timedelta(hours=1)
            hour = sent_at.replace(minute=0, second=0, microsecond=0)
            expected[hour] += 1, int(predictions_by_id[message_id]), is_late

    crash_on_call(monkeypatch, owner, name, 2, after)
    counts_df = replay(watch.watch_hourly_spam, select_tables("sms_inbox"), awkward_dir)
    assert_rows_equal(counts_df, [(hour, *counts) for hour, counts in expected.items()])


def test_class_recall_matches_batch(spark, awkward_dir, replay, monkeypatch):
    crash_on_call(monkeypatch, folders, "publish", 2, after=True)
    recall_df = replay(watch.watch_class_recall, select_tables("score_log"))
    scores_by_time = sorted(TABLES["score_log"], key=lambda row: row[2])
    latest_scored_at = {
        (classifier, label): scored_at
        for _, classifier, scored_at, label, _, prediction in scores_by_time
        if prediction is not None
    }
    expected = [
        (*row[:2], row.n_actual, row.n_correct, row.recall, latest_scored_at[row[:2]])
        for row in evaluation.class_recall_and_precision(spark, awkward_dir).collect()
        if row.n_actual
    ]
    assert_rows_equal(recall_df, expected)


def test_car_means_match_batch(spark, awkward_dir, replay, monkeypatch):
    crash_on_call(monkeypatch, folders, "publish", 2)
    means_df = replay(watch.watch_car_means, select_tables("cars"))
    assert_rows_equal(
        means_df.drop("n_rows"),
        collect_sorted_rows(cars.car_cylinder_means(spark, awkward_dir)),
    )
    assert sum(row.n_rows for row in means_df.collect()) == len(TABLES["cars"])


def test_running_stream_publishes_after_each_micro_batch(spark, land, tmp_path):
    output_dir = str(tmp_path / "out")
    land("cars", TABLES["cars"][:40])
    land("cars", [])
    stream_df = stream_table(spark, str(tmp_path / "cars"), "cars", bytes_per_batch=1)
    query = aggregates.track_car_means(
        stream_df, output_dir, interval="100 milliseconds"
    )
    try:
        for expected_count in (40, 80):
            query.processAllAvailable()
            published_rows = aggregates.read_car_means(spark, output_dir).collect()
            assert sum(row.n_rows for row in published_rows) == expected_count
            land("cars", TABLES["cars"][:40])
        query.processAllAvailable()
    finally:
        query.stop()


@pytest.mark.parametrize(
    "call", [4, 6], ids=["after storing one side", "after the examples"]
)
def test_report_message_join_is_correct_after_crash(replay, monkeypatch, call):
    crash_on_call(monkeypatch, AppendOnlyTable, "append", call, after=True)
    examples_df = replay(
        watch.watch_report_matches, select_tables("sms_inbox", "sms_reports")
    )
    expected = {
        (report_id, message_id, text, label)
        for report_id, reported_message_id, label, reported_at, _ in TABLES[
            "sms_reports"
        ]
        for message_id, _, _, _, received_at, text in TABLES["sms_inbox"]
        if reported_message_id == message_id and label in (0, 1) and text is not None
        if received_at <= reported_at <= received_at + dt.timedelta(days=7)
    }
    assert_rows_equal(examples_df, [*expected])


def test_adaptation_trains_on_each_report_exactly_once(
    spark, replay, tmp_path, monkeypatch
):
    rng = random.Random(4)
    labels = [float(rng.random() < 0.4) for _ in range(900)]
    messages = [
        (n, 1, 1, None, hours_after_start(0), make_message(rng, label))
        for n, label in enumerate(labels)
    ]
    reports = [
        (n, n, labels[n], hours_after_start(1), hours_after_start(n % 50))
        for n in range(601)
    ]
    invalid_reports = [
        (-1, None, 1.0, hours_after_start(1), hours_after_start(1)),
        (-2, 5, -1.0, hours_after_start(1), hours_after_start(1)),
    ]
    model_tables = select_tables("token_vectors", "spam_models")
    data_dir = write_tables(
        spark, tmp_path / "data", sms_inbox=messages * 2, **model_tables
    )

    crash_on_call(monkeypatch, AppendOnlyTable, "append", 2)
    input_tables = {"sms_reports": reports + reports[:200] + invalid_reports}
    history = sorted(replay(watch.watch_and_adapt, input_tables, data_dir).collect())
    base_model_id, _ = models.load_active_model(spark, data_dir)
    assert [version.model_id - base_model_id for version in history] == [1, 2, 3]
    assert sum(version.n_examples for version in history) == len(reports)
    assert all(version.loss_after < version.loss_before for version in history)
    assert history[-1].loss_before < history[0].loss_before / 2

    scores_df = inbox.inbox_batch_scoring(
        spark, data_dir, model_dir=str(tmp_path / "out" / "model")
    )
    holdout_scores = [row[2] for row in collect_sorted_rows(scores_df)[len(reports) :]]
    assert pairwise_auc(labels[len(reports) :], holdout_scores) > 0.97


def test_report_stays_pending_until_late_message_arrives(spark, land, tmp_path):
    initial_message, late_message = (
        (n, 1, 1, None, hours_after_start(0), "win cash") for n in (1, 2)
    )
    model_tables = select_tables("token_vectors", "spam_models")
    data_dir = write_tables(
        spark, tmp_path / "data", sms_inbox=[initial_message], **model_tables
    )
    landing_dir = str(tmp_path / "sms_reports")
    output_dir = str(tmp_path / "out")

    def process_report(report_id: int, message_id: int) -> list[int]:
        land(
            "sms_reports",
            [(report_id, message_id, 1.0, hours_after_start(1), hours_after_start(1))],
        )
        history_df = watch.watch_and_adapt(spark, landing_dir, data_dir, output_dir)
        return [version.n_examples for version in sorted(history_df.collect())]

    assert process_report(report_id=1, message_id=2) == []
    late_df = create_local_df(spark, [late_message], SCHEMAS["sms_inbox"])
    late_df.write.parquet(table_path(data_dir, "sms_inbox"), mode="append")
    assert process_report(report_id=2, message_id=1) == [2]
    assert process_report(report_id=1, message_id=2) == [2]


def test_unreadable_and_expired_reports_are_excluded_from_later_scans(
    spark, land, tmp_path, monkeypatch
):
    monkeypatch.setattr(message_index, "BUCKET_MESSAGES", 10)
    messages = [
        (2 * n, 1, 1, None, hours_after_start(0), "win cash" if n else None)
        for n in range(100)
    ]
    model_tables = select_tables("token_vectors", "spam_models")
    data_dir = write_tables(
        spark, tmp_path / "the data", sms_inbox=messages, **model_tables
    )
    landing_dir = str(tmp_path / "sms_reports")
    output_dir = str(tmp_path / "out")
    scanned_row_counts = []

    def read_buckets_spy(session, buckets):
        scanned_row_counts.append(message_index.read_buckets(session, buckets).count())
        return message_index.read_buckets(session, buckets)

    def process_reports(day: int, *message_ids: int) -> dict[int, str]:
        land(
            "sms_reports",
            [
                (n, n, 1.0, hours_after_start(0), hours_after_start(24 * day))
                for n in message_ids
            ],
        )
        watch.watch_and_adapt(spark, landing_dir, data_dir, output_dir, patience_days=3)
        return {
            row[0]: row.outcome
            for row in adaptation.settled_reports(spark, output_dir).collect()
        }

    monkeypatch.setattr(adaptation, "read_buckets", read_buckets_spy)
    assert process_reports(1, 0, 1) == {0: "unreadable"}
    assert process_reports(5, 198) == {
        0: "unreadable",
        1: "unknown_message",
        198: "learned",
    }
    assert scanned_row_counts == [10, 10] and folders.list_folder(
        spark, f"{output_dir}/message_index"
    ) == ["0"]
