from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
import pytest

from farelake.cli import main
from farelake.jobs import gold
from farelake.jobs.lake import CORE_LAYERS, LAYER_DEPENDENCIES, Lake
from farelake.plans.ingestion import all_layers_run
from farelake.sources.layers import LayerNotBuilt
from farelake.sources.tables import table_path
from farelake.streaming.aggregate_jobs import DailySalesJob
from tests.comparing import assert_same_table, run_reference_sql, to_sorted_rows
from tests.samples import format_csv_line, record, write_tables


def write_export(data_dir, export_dir):
    export_dir.mkdir()
    lines_pdf = pd.read_parquet(table_path(data_dir, "export_lines")).sort_values(
        "line_id"
    )
    for file_name, lines in lines_pdf.groupby("file_name").line_text:
        (export_dir / file_name).write_text("\n".join(lines) + "\n", encoding="utf-8")
    return str(export_dir)


@pytest.fixture
def lake(spark, data_dir, tmp_path):
    export_path = write_export(data_dir, tmp_path / "export")
    return Lake(
        spark,
        str(tmp_path / "lake"),
        export_path,
        table_path(data_dir, "holiday_calendar"),
    )


def compute_reference_summary(data_dir, staging_dir):
    write_tables(staging_dir)
    pq.write_table(
        run_reference_sql(data_dir, "bronze_ingest"),
        table_path(staging_dir, "purchases"),
    )
    pq.write_table(
        pq.read_table(table_path(data_dir, "holiday_calendar")),
        table_path(staging_dir, "holiday_calendar"),
    )
    silver_pdf = run_reference_sql(staging_dir, "silver_build").to_pandas()
    gmv_by_table = {
        "bronze": run_reference_sql(data_dir, "bronze_ingest").to_pandas().gmv_success,
        "silver": silver_pdf.gmv,
        "customers": run_reference_sql(staging_dir, "customer_rfm")
        .to_pandas()
        .gmv_total,
        **dict(list(silver_pdf.groupby("split").gmv)),
    }
    row_count_statements = {
        "dictionaries": "code_dictionaries",
        "cluster_features": "cluster_features",
        "segments": "cluster_features",
    }
    return sorted(
        [
            (name, len(values), pytest.approx(values.sum()))
            for name, values in gmv_by_table.items()
        ]
        + [
            (name, run_reference_sql(staging_dir, statement).num_rows, None)
            for name, statement in row_count_statements.items()
        ]
    )


@pytest.fixture(scope="module")
def expected_summary(data_dir, tmp_path_factory):
    return compute_reference_summary(data_dir, tmp_path_factory.mktemp("ingested"))


def test_all_layers_reconcile(spark, folder, tmp_path):
    assert to_sorted_rows(all_layers_run(spark, folder)) == compute_reference_summary(
        folder, tmp_path
    )


def test_restart_reuses_completed_layers_and_ignores_partial_writes(
    lake, expected_summary, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(gold, "store_cluster_features", raise_interrupted)
        lake.run()
    assert list(Path(lake.root).glob("customers/run-*/customers/*.parquet"))
    with pytest.raises(LayerNotBuilt):
        lake.run(["segments"])

    assert lake.run() == ["customers", "segments"]
    assert lake.run() == []
    (orphaned_dir,) = lake.layer("customers").unused_folders()
    assert not lake.current("customers").path("").startswith(orphaned_dir)
    assert to_sorted_rows(lake.summary()) == expected_summary


def test_rebuilt_layer_or_new_input_file_invalidates_downstream_layers(
    lake, expected_summary
):
    lake.run()
    assert lake.run(["customers"], force=True) == ["customers"]
    assert lake.run() == ["segments"]
    assert to_sorted_rows(lake.summary()) == expected_summary

    count_before = lake.current("silver").read("purchases").count()
    (Path(lake.export_path) / "late.csv").write_text(format_csv_line(record()))
    assert lake.run() == list(CORE_LAYERS)
    assert lake.current("silver").read("purchases").count() == count_before + 1


def test_silver_is_partitioned_by_split_and_sorted_by_date(lake, monkeypatch):
    monkeypatch.setattr("farelake.jobs.silver.MAX_ROWS_PER_FILE", 300)
    lake.run(["bronze", "silver"])
    root = Path(lake.current("silver").path("purchases"))
    part_files = [
        part
        for split in ("train", "val", "test")
        for part in sorted(root.glob(f"split={split}/*.parquet"))
    ]
    dates = [
        day
        for part in part_files
        for day in pq.read_table(part)["purchase_date"].to_pylist()
    ]
    assert len(part_files) > 3 and dates == sorted(dates)


def test_cli_builds_all_layers_with_statutory_calendar(lake, capsys):
    size_args = ["--test-size", "340", "--val-size", "170"]
    main(
        [
            "build",
            lake.root,
            "--export",
            lake.export_path,
            *size_args,
            "--layers",
            *LAYER_DEPENDENCIES,
        ]
    )
    assert [line.split()[:2] for line in capsys.readouterr().out.splitlines()] == [
        [n, "built"] for n in LAYER_DEPENDENCIES
    ]
    split_counts = dict(
        to_sorted_rows(
            lake.current("silver").read("purchases").groupBy("split").count()
        )
    )
    assert (split_counts["test"], split_counts["val"]) == (340, 170)
    assert ("Natal",) in to_sorted_rows(
        lake.current("reports").read("holiday_ranking"), "holiday_name"
    )
    assert (
        lake.current("repurchase").read("dataset").count()
        == lake.current("segments").read("segments").count()
    )
    assert lake.current("diagnostics").read("spearman").count() == 136
    assert 0 < lake.current("model").notes["holdout"][0]["auc_roc"] <= 1
    assert (
        lake.current("campaign").read("scores").select("decile").distinct().count()
        == 10
    )


def test_changing_holiday_lead_days_rebuilds_silver_but_not_bronze(spark, tmp_path):
    (tmp_path / "export.csv").write_text(format_csv_line(record(day="2025-12-17")))
    for lead_days, expected_layers, near_holiday in [
        (5, ["bronze", "silver"], 0),
        (8, ["silver"], 1),
    ]:
        lake = Lake(
            spark,
            str(tmp_path / "lake"),
            str(tmp_path / "export.csv"),
            lead_days=lead_days,
        )
        assert lake.run(["bronze", "silver"]) == expected_layers
        assert to_sorted_rows(
            lake.current("silver").read("purchases"), "near_holiday"
        ) == [(near_holiday,)]


def test_cli_lists_and_runs_queries(data_dir, tmp_path, capsys):
    main(["list"])
    assert "top_routes" in capsys.readouterr().out
    main(["query", "top_routes", data_dir, "--output", str(tmp_path / "routes")])
    assert_same_table(
        pq.read_table(tmp_path / "routes"), run_reference_sql(data_dir, "top_routes")
    )


def test_cli_stream_processes_all_available_data(spark, data_dir, tmp_path):
    pq.write_to_dataset(
        pq.read_table(table_path(data_dir, "purchase_feed")), tmp_path / "landing"
    )
    main(["stream", "daily_sales", str(tmp_path / "landing"), str(tmp_path / "job")])
    daily_sales_df = DailySalesJob(spark, str(tmp_path / "job")).read()
    assert_same_table(
        daily_sales_df.toArrow(), run_reference_sql(data_dir, "stream_daily_sales")
    )
