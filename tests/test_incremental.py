"""Merges and streams must converge to the same table regardless of batching, ordering, replays or interruptions."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException, StreamingQueryException
from pyspark.sql.functions import lit, raise_error

from farelake.jobs.maintenance import BookingTable, CustomerTable
from farelake.operators import encoding
from farelake.operators.cleaning import conform_schema
from farelake.plans.inputs import load_history
from farelake.sources import files
from farelake.sources.layers import Layer
from farelake.sources.tables import create_literal_df, read_table, table_path
from farelake.sources.upserts import UpsertStore
from farelake.streaming.aggregate_jobs import (
    CleaningAuditJob,
    CustomerStateJob,
    DailySalesJob,
)
from farelake.streaming.append_jobs import BronzeAppendJob, SilverAppendJob
from tests.comparing import assert_same_table, run_reference_sql, to_sorted_rows

OLD_MTIME = 1_000_000_000


def make_overlapping_batches(data_dir, table_name):
    """Split a table's shuffled rows into three overlapping batches."""
    arrow_table = pq.read_table(table_path(data_dir, table_name))
    third = arrow_table.num_rows // 3
    return [
        arrow_table.slice(2 * third),
        arrow_table.slice(0, third + 50),
        arrow_table.slice(third),
    ]


def stop(*_):
    raise InterruptedError


def test_upserts_overwrite_existing_keys_and_are_compacted(spark, tmp_path):
    layer = Layer(spark, str(tmp_path))
    store = UpsertStore(layer, {"items": ["key"]}, max_runs=3)
    expected = {}
    for step in range(6):
        changes = {step: step, step + 1: step, 100: step}
        store.upsert(
            items=create_literal_df(spark, changes.items(), "key int, value int")
        )
        expected |= changes
        assert to_sorted_rows(store.read("items")) == sorted(expected.items())
        assert len(layer.current().runs) <= 3


def test_small_upserts_are_compacted_without_rewriting_base_table(spark, tmp_path):
    layer = Layer(spark, str(tmp_path))
    store = UpsertStore(layer, {"items": ["id"]}, max_runs=2)
    store.replace(items=spark.range(1000).withColumn("step", lit(0)))
    first_run = layer.current().run
    for step in (1, 2, 3):
        store.upsert(items=spark.range(step, step + 2).withColumn("step", lit(step)))
    assert layer.current().earlier_runs == [first_run]
    assert to_sorted_rows(store.read("items").groupBy("step").count()) == [
        (0, 996),
        (1, 1),
        (2, 1),
        (3, 2),
    ]


def test_failed_upsert_leaves_all_tables_unchanged(spark, tmp_path):
    store = UpsertStore(
        Layer(spark, str(tmp_path)), {"sound": ["id"], "broken": ["id"]}
    )
    store.replace(sound=spark.range(1), broken=spark.range(1))
    with pytest.raises(PySparkException):
        store.upsert(
            sound=spark.range(5),
            broken=spark.range(5).where(raise_error("stop").isNull()),
        )
    assert (
        to_sorted_rows(store.read("sound"))
        == to_sorted_rows(store.read("broken"))
        == [(0,)]
    )


@pytest.mark.parametrize(
    ("table_type", "source", "statement"),
    [
        (BookingTable, "purchase_revisions", "merge_revisions"),
        (CustomerTable, "purchase_feed", "refresh_customer_table"),
    ],
)
def test_merges_tolerate_out_of_order_batches_replays_and_interruptions(
    spark, messy_dir, tmp_path, monkeypatch, table_type, source, statement
):
    table = table_type(Layer(spark, str(tmp_path)))
    table.load(read_table(spark, messy_dir, "purchases"))
    first_batch, *later_batches = (
        spark.createDataFrame(batch)
        for batch in make_overlapping_batches(messy_dir, source)
    )
    table.merge(first_batch)

    before_failure = table.read().toArrow()
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "create_text", stop)
        table.merge(later_batches[0])
    assert_same_table(table.read().toArrow(), before_failure)

    for batch in (*later_batches, first_batch):
        table.merge(batch)
    assert_same_table(table.read().toArrow(), run_reference_sql(messy_dir, statement))


def test_rows_with_null_booking_id_are_quarantined_once(spark, messy_dir, tmp_path):
    purchases_df, revisions_df = (
        read_table(spark, messy_dir, name)
        for name in ("purchases", "purchase_revisions")
    )
    table = BookingTable(Layer(spark, str(tmp_path)))
    table.load(purchases_df)
    table.merge(revisions_df)
    table.merge(revisions_df.union(revisions_df))
    null_key_counts = [
        df.where("nk_ota_localizer_id IS NULL").count()
        for df in (purchases_df, revisions_df)
    ]
    assert to_sorted_rows(table.quarantine().groupBy("source").count()) == [
        ("purchase", null_key_counts[0]),
        ("revision", null_key_counts[1]),
    ]


def test_extend_dictionaries_is_idempotent(spark, messy_dir):
    extended_df = spark.createDataFrame(
        run_reference_sql(messy_dir, "extend_dictionaries")
    )
    feed_df = conform_schema(
        read_table(spark, messy_dir, "purchase_feed"), keep=["delivery_id"]
    )
    rerun_df = encoding.extend_dictionaries(extended_df, feed_df, "delivery_id")
    assert to_sorted_rows(rerun_df.drop("is_new")) == to_sorted_rows(
        extended_df.drop("is_new")
    )


def test_duplicate_burst_is_mostly_deduplicated_before_state_store(
    spark, messy_dir, tmp_path
):
    duplicates = pq.read_table(table_path(messy_dir, "purchase_feed")).take(
        [0] * 30_000
    )
    pq.write_to_dataset(duplicates, tmp_path / "landing")
    job = BronzeAppendJob(spark, str(tmp_path / "job"))
    query = job.start(str(tmp_path / "landing"), state_partitions=2)
    query.awaitTermination()
    assert job.read().count() == 1
    assert (
        query.lastProgress.stateOperators[0].customMetrics["numDroppedDuplicateRows"]
        < 30
    )


def run_batch_by_batch(job_factory, data_dir, landing_dir):
    """Write one batch to the landing directory per job run. Later files get an old mtime to simulate restored files."""
    landing_dir.mkdir()
    for batch_index, batch in enumerate(
        make_overlapping_batches(data_dir, "purchase_feed")
    ):
        pq.write_table(batch, landing_dir / f"{batch_index}.parquet")
        if batch_index:
            os.utime(landing_dir / f"{batch_index}.parquet", (OLD_MTIME, OLD_MTIME))
        job_factory().start(str(landing_dir), state_partitions=3).awaitTermination()
    return job_factory()


@pytest.mark.parametrize(
    ("job_type", "statement"),
    [
        (BronzeAppendJob, "stream_bronze_append"),
        (CleaningAuditJob, "stream_cleaning_audit"),
        (DailySalesJob, "stream_daily_sales"),
        (CustomerStateJob, "stream_customer_state"),
    ],
)
def test_streams_deduplicate_redeliveries_across_restarts(
    spark, messy_dir, tmp_path, job_type, statement
):
    job = run_batch_by_batch(
        lambda: job_type(spark, str(tmp_path / "job")), messy_dir, tmp_path / "landing"
    )
    assert_same_table(job.read().toArrow(), run_reference_sql(messy_dir, statement))
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_silver_stream_quarantines_rejected_rows(spark, messy_dir, tmp_path):
    history = load_history(spark, messy_dir)
    encoder = encoding.DictionaryEncoder(
        spark.createDataFrame(run_reference_sql(messy_dir, "code_dictionaries"))
    )
    job_args = (
        spark,
        str(tmp_path / "job"),
        encoder,
        history.popularity,
        history.calendar,
    )
    job = run_batch_by_batch(
        lambda: SilverAppendJob(*job_args), messy_dir, tmp_path / "landing"
    )
    assert_same_table(
        job.read().toArrow(), run_reference_sql(messy_dir, "stream_silver_rows")
    )
    rejected_pdf = (
        run_reference_sql(messy_dir, "checked_records")
        .to_pandas()
        .query("source == 'feed' and outcome != 'ok'")
    )
    expected = sorted(zip(rejected_pdf.delivery_id, rejected_pdf.outcome, strict=True))
    assert to_sorted_rows(job.quarantine(), "delivery_id", "outcome") == expected


def test_crash_between_upsert_and_checkpoint_commit_does_not_double_count(
    spark, messy_dir, tmp_path, monkeypatch
):
    job = DailySalesJob(spark, str(tmp_path / "job"))
    landing_dir = tmp_path / "landing"
    original_upsert = UpsertStore.upsert
    landing_dir.mkdir()
    for batch_index, batch in enumerate(
        make_overlapping_batches(messy_dir, "purchase_feed")
    ):
        pq.write_table(batch, landing_dir / f"{batch_index}.parquet")
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(
                UpsertStore,
                "upsert",
                lambda store, **changes: stop(original_upsert(store, **changes)),
            )
            job.start(str(landing_dir), state_partitions=2).awaitTermination()
        job.start(str(landing_dir)).awaitTermination()
    assert_same_table(
        job.read().toArrow(), run_reference_sql(messy_dir, "stream_daily_sales")
    )
