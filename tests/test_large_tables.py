"""Test that large-table code paths match small-table results with far less data movement. All data is synthetic."""

import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import create_map, expr, lit, octet_length

from closebook import schemas
from closebook.jobs import load, merge
from closebook.operators.claims import extract_claims
from closebook.operators.cleaning import count_duplicates
from closebook.operators.star import reconcile_model
from closebook.plans.catalog import PLANS
from closebook.scaling import frames, joins, screens
from closebook.scaling.medians import median_and_deviation
from closebook.scaling.scratch import materialize
from closebook.sources.inputs import read_inputs
from closebook.sources.store import TableStore
from closebook.sources.warehouse import read_warehouse
from closebook.streaming.corrections import RESTATED_PNL, make_correction_applier
from tests.support.tables import (
    assert_same_table,
    create_df,
    sort_rows,
    collect_sorted_rows,
    run_sql,
    write_inputs,
)

CANDIDATE_PREFILTER_PATTERN = re.compile(
    r"[Cc]ondition ?: [^\n]*_bits.*?hashpartitioning\(document_no", re.DOTALL
)
GROUP_BY_HASH_PATTERN = re.compile(r"Keys \[1\]: \[_?hash#")
DOCUMENT_SHUFFLE_PATTERN = re.compile(
    r"hashpartitioning\(document_no.*ENSURE_REQUIREMENTS"
)
OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


@pytest.fixture
def as_if_large(monkeypatch):
    """Force the large-table code path for every stored table."""
    monkeypatch.setattr(frames, "LARGE_BYTES", 0)


@pytest.fixture
def written_plans(spark, monkeypatch, plan_of):
    """Provide a function that returns the query plans of all DataFrames written during the test."""
    df_class, written_dfs = type(spark.range(0)), []
    get_writer = df_class.write.fget
    monkeypatch.setattr(
        df_class, "write", property(lambda df: written_dfs.append(df) or get_writer(df))
    )
    return lambda: "\n".join(map(plan_of, written_dfs))


@pytest.fixture
def rebalanced_loads(monkeypatch):
    """Record whether the first append to each table was rebalanced with a shuffle."""
    rebalanced_by_table = {}
    original_append = TableStore.append

    def append_spy(store, table, *args, **kwargs):
        rebalanced_by_table.setdefault(table, kwargs.get("rebalance", True))
        return original_append(store, table, *args, **kwargs)

    monkeypatch.setattr(TableStore, "append", append_spy)
    return rebalanced_by_table


@pytest.fixture
def default_writers(spark):
    """Unset the limit on concurrent output file writers before and after the test."""
    spark.conf.unset(OPEN_FILES_SETTING)
    yield
    spark.conf.unset(OPEN_FILES_SETTING)


def run_and_verify_report(spark, name, data_dir):
    """Run the named report, assert that it matches its reference SQL, and return it."""
    report = PLANS[name](spark, data_dir)
    assert_same_table(report.toArrow(), run_sql(name, data_dir))
    return report


def make_rent_line(line_id, amount="5"):
    return (
        line_id,
        f"D{line_id}",
        "2026-09-01",
        "HQ",
        "Rent",
        amount,
        "memo",
        datetime(2026, 9, 2),
    )


def write_ledger_inputs(data_dir, document_numbers):
    """Write inputs with one null-memo ledger line per document number. Repeated numbers produce duplicates."""
    data_dir.mkdir(exist_ok=True)
    lines = [
        (line_id, *make_rent_line(number)[1:6], None, datetime(2026, 9, 2))
        for line_id, number in enumerate(document_numbers)
    ]
    return write_inputs(data_dir, {"gl_raw": lines})


def max_partition_rows(df):
    return max(df.rdd.glom().map(len).collect())


def create_ledger_file_df(spark, file_id, line):
    content = "\n".join(
        ",".join(map(str, record)) for record in (schemas.RAW_LEDGER, line)
    )
    return create_df(
        spark,
        schemas.CSV_FILES,
        [(file_id, "name", "ledger", datetime(2026, 10, file_id), content)],
    )


def test_prefilter_finds_all_duplicate_groups(spark):
    contents = [
        *((str(n), None) for n in range(3000)),
        (None, "7"),
        ("7", ""),
        ("7", None),
        *[(None, None)] * 500,
    ]
    rows = [(line_id or None, *content) for line_id, content in enumerate(contents)]
    ledger = create_df(
        spark,
        {"line_id": "bigint", "document_no": "string", "memo": "string"},
        rows + rows[:3],
    )
    ledger = ledger.withColumn("tags", create_map(lit("memo"), "memo"))
    prefiltered_df, baseline_df = (
        count_duplicates(ledger, screened=prefilter).drop("tags")
        for prefilter in (True, False)
    )
    assert (prefiltered_df.dtypes, collect_sorted_rows(prefiltered_df)) == (
        baseline_df.dtypes,
        collect_sorted_rows(baseline_df),
    )


def test_large_load_shuffles_only_duplicate_candidates(
    spark, small_dir, tmp_path, as_if_large, written_plans
):
    store = TableStore(spark, str(tmp_path))
    with pytest.raises(load.LoadRejectedError, match="has 9 lines, expected 11"):
        load.load_warehouse(small_dir, store, "2026-09", control_total=11)
    checkpoint = load.load_warehouse(small_dir, store, "2026-09", control_total=9)
    assert_same_table(checkpoint.toArrow(), run_sql("warehouse_build", small_dir))
    assert CANDIDATE_PREFILTER_PATTERN.search(written_plans())


def test_upsert_rewrites_large_partitions_only_after_patches_accumulate(
    spark, tmp_path, as_if_large
):
    def open_store():
        return TableStore(spark, str(tmp_path / "my 100% store"))

    def upsert_and_verify(updates):
        change = open_store().upsert(
            "table",
            create_df(spark, schema, list(updates.items())),
            ["key"],
            partition_expr,
            patch=True,
        )
        assert collect_sorted_rows(change.before) == sort_rows(
            row for row in expected.items() if row[0] in updates
        )
        assert collect_sorted_rows(change.after) == sort_rows(updates.items())
        expected.update(updates)
        assert collect_sorted_rows(open_store().read("table")) == sort_rows(
            expected.items()
        )
        return initial_files - set(open_store().read("table").inputFiles())

    schema = {"key": "bigint", "value": "bigint"}
    partition_expr = expr("key div 100")
    expected = dict.fromkeys([None, *range(200)], 0)
    initial_files = set(
        open_store()
        .append(
            "table", create_df(spark, schema, list(expected.items())), partition_expr
        )
        .inputFiles()
    )
    assert not upsert_and_verify({None: 1, 5: 1, 6: 1, 105: None, 300: 1})
    assert not upsert_and_verify({5: 2, 7: 2})
    assert len(upsert_and_verify(dict.fromkeys(range(6, 60), 3))) == 1
    assert collect_sorted_rows(open_store().read("table", [None, 3])) == [
        (None, 1),
        (300, 1),
    ]
    assert len(open_store().unused_folders("table")) == 1
    with pytest.raises(ValueError, match="compact it first"):
        open_store().paths("table")
    open_store().compact("table")
    assert collect_sorted_rows(
        spark.read.parquet(*open_store().paths("table"))
    ) == sort_rows(expected.items())


def test_corrections_give_same_result_for_large_and_small_ledgers(
    spark, messy_dir, monkeypatch
):
    expected = collect_sorted_rows(PLANS["stream_extract_upsert"](spark, messy_dir))
    monkeypatch.setattr(frames, "LARGE_BYTES", 0)
    monkeypatch.setattr("closebook.sources.store._PATCH_SHARE", 100)
    assert (
        collect_sorted_rows(PLANS["stream_extract_upsert"](spark, messy_dir))
        == expected
    )


def test_restatement_writes_large_ledger_once(spark, small_dir, tmp_path, as_if_large):
    correction = (
        4,
        "D",
        "2026-09-01",
        "HQ",
        "Rent",
        "7",
        "memo",
        datetime(2026, 10, 2),
    )
    content = "\n".join(
        ",".join(map(str, line)) for line in (schemas.RAW_LEDGER, correction)
    )
    files = create_df(
        spark,
        schemas.CSV_FILES,
        [(1, "name", "ledger", datetime(2026, 10, 3), content)],
    )
    (ledger,) = read_inputs(spark, small_dir, "gl_raw")
    merged = merge.merge_ledger(ledger, files, TableStore(spark, str(tmp_path)))
    assert collect_sorted_rows(merged, *schemas.RAW_LEDGER) == [
        correction if row[0] == 4 else row for row in collect_sorted_rows(ledger)
    ]
    assert (
        spark.read.parquet(str(tmp_path / "_versions" / "ledger")).count()
        == ledger.count() + 1
    )


def test_large_increments_deduplicate_without_full_shuffle(
    spark, messy_dir, tmp_path, monkeypatch, written_plans
):
    monkeypatch.setattr(load, "LARGE_INCREMENT_ROWS", 0)
    ledger, chart = read_inputs(spark, messy_dir, "gl_raw", "chart_of_accounts")
    store = TableStore(spark, str(tmp_path))
    for batch_df in (ledger.filter("line_id % 2 = 0"), ledger):
        load.load_increment(batch_df, chart, store)
    lines = store.read(load.LINES_TABLE).select(
        *schemas.FACT, "document_no", "entered_at"
    )
    assert_same_table(lines.toArrow(), run_sql("stream_ledger_to_fact", messy_dir))
    assert "REBALANCE" not in written_plans()


def test_large_batch_overrun_alerts_match_reference_sql(
    spark, messy_dir, monkeypatch, as_if_large
):
    monkeypatch.setattr(load, "LARGE_INCREMENT_ROWS", 0)
    run_and_verify_report(spark, "stream_budget_overruns", messy_dir)


def test_duplicate_audit_joins_only_duplicate_candidates(
    spark, messy_dir, as_if_large, plan_of
):
    assert re.search(
        r"[Cc]ondition ?: .*_bits",
        plan_of(run_and_verify_report(spark, "duplicate_audit", messy_dir)),
    )


def test_reconciliation_does_not_group_by_cost_center(
    spark, messy_dir, as_if_large, plan_of
):
    assert not re.search(
        r"Keys \[\d+\]: .*cost_center",
        plan_of(run_and_verify_report(spark, "bi_reconciliation", messy_dir)),
    )


def test_dedup_audit_compares_only_duplicate_candidates(
    spark, messy_dir, as_if_large, plan_of
):
    assert CANDIDATE_PREFILTER_PATTERN.search(
        plan_of(run_and_verify_report(spark, "dedup_audit", messy_dir))
    )


def test_double_postings_compares_only_duplicate_candidates(
    spark, messy_dir, as_if_large, written_plans
):
    run_and_verify_report(spark, "double_postings", messy_dir)
    assert CANDIDATE_PREFILTER_PATTERN.search(written_plans())


def test_cleaning_compares_only_duplicate_candidates(
    spark, messy_dir, as_if_large, plan_of
):
    assert CANDIDATE_PREFILTER_PATTERN.search(
        plan_of(run_and_verify_report(spark, "ledger_clean", messy_dir))
    )


def test_amounts_are_repartitioned_before_median_aggregation(
    spark, messy_dir, as_if_large, plan_of
):
    plan = plan_of(run_and_verify_report(spark, "posting_outliers", messy_dir))
    assert re.search(
        r"hashpartitioning\(cost_center#\d+, account#\d+, \d+\), REPARTITION_BY_NUM",
        plan,
    )


def test_report_pack_repartitions_fact_before_fine_grained_aggregations(
    spark, small_dir, as_if_large, written_plans
):
    assert not run_and_verify_report(spark, "report_pack", small_dir).isEmpty()
    assert (
        len(
            re.findall(
                r"hashpartitioning\(.*cost_center.*REPARTITION_BY_NUM", written_plans()
            )
        )
        == 6
    )


def test_claim_check_partition_count_scales_with_text_size(
    spark, messy_dir, as_on_a_cluster, monkeypatch
):
    baseline_df = PLANS["commentary_claim_check"](spark, messy_dir)
    (docs,) = read_inputs(spark, messy_dir, "commentaries")
    (text_bytes,) = docs.agg(F.sum(octet_length("text"))).first()
    monkeypatch.setattr(
        "closebook.operators.claims._TEXT_BYTES_PER_JOIN_TASK", text_bytes // 10
    )
    scaled_df = PLANS["commentary_claim_check"](spark, messy_dir)
    assert collect_sorted_rows(scaled_df) == collect_sorted_rows(baseline_df)
    assert scaled_df.rdd.getNumPartitions() > 10


def test_large_fact_is_written_without_rebalancing(
    spark, small_dir, tmp_path, as_if_large, default_writers, written_plans
):
    checkpoint = load.load_warehouse(
        small_dir, TableStore(spark, str(tmp_path)), "2026-09"
    )
    assert_same_table(checkpoint.toArrow(), run_sql("warehouse_build", small_dir))
    assert (tmp_path / "fact_pnl" / "period=2026-09").is_dir()
    assert "REBALANCE" not in written_plans()
    assert int(spark.conf.get(OPEN_FILES_SETTING)) > 0


def test_user_configured_file_writer_limit_is_preserved(
    spark, tmp_path, default_writers
):
    spark.conf.set(OPEN_FILES_SETTING, 0)
    written_df = TableStore(spark, str(tmp_path)).append(
        "table", spark.range(20), expr("id % 3"), rebalance=False
    )
    assert (written_df.count(), spark.conf.get(OPEN_FILES_SETTING)) == (20, "0")


def test_duplicate_keys_are_found_across_partitions_and_batches(spark, monkeypatch):
    monkeypatch.setattr(screens, "_BATCHES_PER_SORT", 1)
    monkeypatch.setattr(screens, "_LEAST_RANGES", 777)
    df = spark.range(0, 60_000, 1, 2).selectExpr(
        "if(id % 100 = 0, id % 20000, id) AS key"
    )
    candidates_df, unique_df = screens.split(
        df, screens.build_duplicate_key_filter(df, ["key"]), ["key"]
    )
    assert unique_df.filter("key % 100 = 0").isEmpty()
    assert candidates_df.count() == 600


def test_large_ledger_is_copied_without_shuffle_and_keeps_partition_ranges(
    spark, small_dir, tmp_path, as_if_large, rebalanced_loads
):
    ledger = materialize(
        create_df(
            spark, schemas.RAW_LEDGER, [make_rent_line(n << 36) for n in range(60)]
        ).coalesce(1)
    )
    (chart,) = read_inputs(spark, small_dir, "chart_of_accounts")
    for file_id, amount in ((1, "6"), (2, "9")):
        store = TableStore(spark, str(tmp_path))
        make_correction_applier(ledger, chart, store)(
            create_ledger_file_df(spark, file_id, make_rent_line(50 << 36, amount))
        )
    assert collect_sorted_rows(
        store.read(RESTATED_PNL), "rows_before", "rows_after", "restatement"
    ) == [(60, 60, 4)]
    assert not rebalanced_loads["ledger"] and not rebalanced_loads["ledger_row_tally"]


def test_ledger_with_scattered_line_ids_is_still_shuffled(
    spark, tmp_path, as_if_large, rebalanced_loads
):
    ledger = materialize(
        create_df(
            spark, schemas.RAW_LEDGER, [make_rent_line(n << 40) for n in range(50)]
        ).coalesce(1)
    )
    merged = merge.merge_ledger(
        ledger,
        create_ledger_file_df(spark, 1, make_rent_line(7)),
        TableStore(spark, str(tmp_path)),
    )
    assert (merged.count(), rebalanced_loads["ledger"]) == (51, True)


def test_large_restatement_writes_inputs_without_shuffle(
    spark, messy_dir, monkeypatch, rebalanced_loads
):
    expected = collect_sorted_rows(PLANS["restated_close"](spark, messy_dir))
    rebalanced_loads.clear()
    monkeypatch.setattr(frames, "LARGE_BYTES", 0)
    assert collect_sorted_rows(PLANS["restated_close"](spark, messy_dir)) == expected
    assert not any(
        rebalanced_loads[table]
        for table in ("budget", "actual_drivers", "budget_drivers")
    )
    # This ledger is still rebalanced because its line IDs are scattered.
    assert rebalanced_loads["ledger"]


def test_large_increments_are_not_sorted_or_grouped_by_hash(
    spark, messy_dir, tmp_path, monkeypatch, written_plans
):
    monkeypatch.setattr(load, "LARGE_INCREMENT_ROWS", 0)
    ledger, chart = read_inputs(spark, messy_dir, "gl_raw", "chart_of_accounts")
    store = TableStore(spark, str(tmp_path))
    inserted_counts = [
        load.load_increment(ledger, chart, store).count() for _ in range(2)
    ]
    assert inserted_counts == [len(run_sql("ledger_clean", messy_dir)), 0]
    plans = written_plans()
    assert not GROUP_BY_HASH_PATTERN.search(plans)
    assert not re.search(r"entered_at#\d+ ASC", plans)


def test_duplicate_audit_does_not_group_by_hash(
    spark, messy_dir, as_if_large, written_plans
):
    run_and_verify_report(spark, "duplicate_audit", messy_dir)
    assert not GROUP_BY_HASH_PATTERN.search(written_plans())


def test_reconciliation_does_not_shuffle_fact_for_large_store_dimension(
    spark, small_warehouse, plan_of
):
    warehouse = read_warehouse(TableStore(spark, small_warehouse))
    unused_stores = spark.range(1_000_000).selectExpr("'NEW-' || id AS cost_center")
    stores = warehouse.dim_costcenter.unionByName(
        unused_stores, allowMissingColumns=True
    )
    report = reconcile_model(warehouse._replace(dim_costcenter=stores))
    assert not re.search(r"hashpartitioning\(coalesce\(cost_center", plan_of(report))
    assert collect_sorted_rows(report) == collect_sorted_rows(
        reconcile_model(warehouse)
    )


def test_dedup_audit_does_not_group_by_hash(
    spark, messy_dir, as_if_large, written_plans
):
    run_and_verify_report(spark, "dedup_audit", messy_dir)
    assert not GROUP_BY_HASH_PATTERN.search(written_plans())


def test_double_postings_sorts_bounded_partitions_without_grouping_by_hash(
    spark, messy_dir, as_if_large, written_plans, plan_of
):
    plan = plan_of(run_and_verify_report(spark, "double_postings", messy_dir))
    assert "REPARTITION_BY_NUM" in plan and "ENSURE_REQUIREMENTS" not in plan
    assert not GROUP_BY_HASH_PATTERN.search(written_plans())


def test_only_groups_with_outliers_are_joined_back_to_ledger(
    spark, messy_dir, as_if_large, plan_of
):
    assert re.search(
        r"[Cc]ondition ?: .*_bits",
        plan_of(run_and_verify_report(spark, "posting_outliers", messy_dir)),
    )


def test_median_precounts_only_potentially_large_groups(
    spark, as_if_large, written_plans
):
    df = materialize(
        spark.range(104).selectExpr(
            "id", "if(id < 101, NULL, 'few') AS kind", "id AS size"
        )
    )
    group_stats = median_and_deviation(
        df,
        ["kind"],
        "size",
        "id",
        small_group_rows=100,
        also=[F.max("id").alias("top")],
    )
    actual = collect_sorted_rows(
        group_stats, "kind", "group_rows", "median", "median_deviation", "top"
    )
    assert actual == sort_rows([(None, 101, 50, 25, 100), ("few", 3, 102, 1, 103)])
    assert re.search(
        r"[Cc]ondition ?: .*_bits(?s:.*)rangepartitioning", written_plans()
    )


def test_report_pack_avoids_map_side_aggregation_by_store(
    spark, small_warehouse, as_if_large, written_plans
):
    assert not PLANS["report_pack"](
        spark, "no inputs", warehouse_dir=small_warehouse
    ).isEmpty()
    assert not re.search(
        r"hashpartitioning\((\w+#\d+, )*cost_center#.*ENSURE_REQUIREMENTS",
        written_plans(),
    )


def test_claim_extraction_sorts_tokens_only_three_times(spark, messy_dir, plan_of):
    (docs,) = read_inputs(spark, messy_dir, "commentaries")
    assert len(re.findall(r"\(\d+\) Sort\b", plan_of(extract_claims(docs)))) == 3


def test_cleaning_does_not_group_by_hash(spark, messy_dir, as_if_large, written_plans):
    run_and_verify_report(spark, "ledger_clean", messy_dir)
    assert not GROUP_BY_HASH_PATTERN.search(written_plans())


def test_duplicate_audit_bounds_partition_size_with_many_duplicates(
    spark, tmp_path, as_if_large, as_on_a_cluster, monkeypatch, written_plans
):
    monkeypatch.setattr(joins, "_ROWS_PER_JOIN_TASK", 200, raising=False)
    duplicates_df = run_and_verify_report(
        spark,
        "duplicate_audit",
        write_ledger_inputs(tmp_path, [*range(3000)] * 2 + [7] * 900),
    )
    assert max_partition_rows(duplicates_df) < 700
    assert not DOCUMENT_SHUFFLE_PATTERN.search(written_plans())


def test_wide_rows_stay_within_shuffle_bypass_threshold_until_partition_size_limit(
    spark, plan_of
):
    def get_partition_count(size, wide):
        plan = plan_of(
            frames.repartition_by_size(spark.range(9), ["id"], size, 10, wide)
        )
        return int(re.search(r"(\d+)\), REPARTITION_BY_NUM", plan)[1])

    assert [
        get_partition_count(size, True) for size in (995, 2005, 19_995, 20_005)
    ] == [100, 200, 200, 2001]
    assert get_partition_count(2005, False) == 201


def test_dedup_audit_partition_count_scales_with_duplicates(
    spark, tmp_path, as_if_large, monkeypatch, plan_of
):
    def get_partition_count(name, document_numbers):
        plan = plan_of(
            run_and_verify_report(
                spark,
                "dedup_audit",
                write_ledger_inputs(tmp_path / name, document_numbers),
            )
        )
        assert not DOCUMENT_SHUFFLE_PATTERN.search(plan)
        return int(
            re.search(
                r"hashpartitioning\(document_no.*, (\d+)\), REPARTITION_BY_NUM", plan
            )[1]
        )

    monkeypatch.setattr(frames, "_STORED_BYTES_PER_TASK", 3000)
    assert get_partition_count("large", [*range(6000)] * 2) > 3 * get_partition_count(
        "small", [*range(1000)] * 2
    )
    assert (
        get_partition_count("few_copies", [*range(12_000), 7])
        == spark.sparkContext.defaultParallelism
    )


def test_cleaning_repartitions_duplicates_and_preaggregates_hot_keys(
    spark, tmp_path, as_if_large, as_on_a_cluster, monkeypatch
):
    monkeypatch.setattr(frames, "_STORED_BYTES_PER_TASK", 5000)
    data_dir = write_ledger_inputs(tmp_path, [*range(3000)] * 2 + [7] * 5000)
    assert (
        max_partition_rows(run_and_verify_report(spark, "ledger_clean", data_dir)) < 500
    )
    (repartitioned_df, hot_key_df), unique_df = screens.split_duplicate_candidates(
        *read_inputs(spark, data_dir, "gl_raw"), ["document_no"]
    )
    assert (repartitioned_df.count(), hot_key_df.count(), unique_df.count()) == (
        5998,
        5002,
        0,
    )
