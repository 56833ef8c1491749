"""Tests that queries on large tables minimize shuffles and keep task sizes bounded."""

import re

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from cohortcast import Inputs, ResultStore, catalog
from cohortcast.functions.arrays import let
from cohortcast.jobs.loading import merge_quarterly_loads
from cohortcast.operators import edits, skew
from cohortcast.operators.civilians import civilian_cells
from cohortcast.operators.scenarios import get_linked_runs
from cohortcast.session import get_shuffle_partitions, tune_parallelism
from tests.comparison import collect_sorted_rows
from tests.tables import DECEMBER_TIMESTAMP, add_town

# Shuffle key for base cells. A second shuffle on this key means that run cells are being reshuffled too.
BASE_GROUP_KEY = {"base_population_id", "region_id", "race_ethn", "sex"}


@pytest.fixture
def cluster(spark):
    """Return a session with automatic broadcast joins disabled."""
    session = spark.newSession()
    for name in ("autoBroadcastJoinThreshold", "adaptive.autoBroadcastJoinThreshold"):
        session.conf.set(f"spark.sql.{name}", -1)
    return session


def get_shuffle_keys(df: DataFrame) -> list[set[str]]:
    """Return the partitioning columns of each shuffle in the physical plan."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [
        set(re.findall(r"(\w+)#", keys))
        for keys in re.findall(r"Exchange \w+partitioning\((.*)\)", plan)
    ]


def allow_large_splits(session: SparkSession) -> None:
    """Configure scans so that one task can read a whole table, while small files remain splittable."""
    session.conf.set("spark.sql.files.maxPartitionBytes", "128m")
    session.conf.set("spark.sql.files.openCostInBytes", "1")
    session.conf.set("spark.sql.leafNodeDefaultParallelism", "1")


@pytest.mark.parametrize(("group_edits", "shuffles"), [(100, 1), (2, 2)])
def test_stored_cells_are_written_with_one_shuffle_unless_skewed(
    spark, tables, store, monkeypatch, group_edits, shuffles
):
    monkeypatch.setattr(edits, "GROUP_EDITS", group_edits)
    for run_id, persons, age in [
        (1, 5, 30),
        (1, None, 30),
        (1, 6, None),
        (5000, 7, 30),
    ]:
        tables.add("run_population", run_id=run_id, persons=persons, age=age)
    cells = Inputs.from_folder(spark, tables.write()).stored_cells(gathered=True)
    assert len(get_shuffle_keys(cells)) == shuffles
    store.table("population").replace(cells, ["run_id"], gathered=True)
    assert collect_sorted_rows(store.read("population", run_id=1), "persons") == [
        (None,)
    ]
    assert collect_sorted_rows(store.read("population", run_id=5000), "persons") == [
        (7,)
    ]


def test_read_after_replace_avoids_sort_merge_join(cluster, tmp_path):
    years = ResultStore(cluster, str(tmp_path)).table("finished_years")
    years.append(cluster.range(2011, 2014).selectExpr("1 AS dem_id", "id AS yr"))
    years.replace(
        cluster.range(2012, 2013).selectExpr("1 AS dem_id", "id AS yr"),
        ["dem_id", "yr"],
    )
    assert (
        "SortMergeJoin"
        not in years.read()._jdf.queryExecution().executedPlan().toString()
    )
    assert collect_sorted_rows(years.read(), "yr") == [(2011,), (2012,), (2013,)]


def test_bloom_filter_has_few_false_positives_and_no_false_negatives(spark):
    candidates_df, unmatched_df = skew.split_by_bloom_filter(
        spark.range(10_000), spark.range(100).selectExpr("int(id) AS id")
    )
    candidate_ids = {row.id for row in candidates_df.collect()}
    assert set(range(100)) <= candidate_ids and len(candidate_ids) < 110
    assert unmatched_df.count() == 10_000 - len(candidate_ids)


def test_merge_above_broadcast_threshold_is_exact_with_undersized_bloom_filter(
    spark, tables, store, monkeypatch
):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 1)
    monkeypatch.setattr(skew, "SIEVE_WORDS", 1)
    tables.rate("DEATH", 0.9, age=50, loaded_at=DECEMBER_TIMESTAMP)
    for age in range(100):
        tables.rate("DEATH", 0.1, age=age)
    for age in range(20):
        tables.rate("DEATH", 0.2, age=age, loaded_at=DECEMBER_TIMESTAMP)
    rates = merge_quarterly_loads(Inputs.from_folder(spark, tables.write()), store)
    assert collect_sorted_rows(rates, "age", "rate") == [
        (age, 0.2 if age < 20 else 0.1) for age in range(100)
    ]


@pytest.fixture
def shuffles_of(cluster, tables, monkeypatch):
    """Return a function that runs a query on sample data and lists the shuffle keys of its result and all its writes."""
    add_town(tables)
    tables.add("run_flows", yr=2017, deaths=5, mig_dout=10)
    write_shuffles = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, path):
        write_shuffles.extend(get_shuffle_keys(writer._df))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    return (
        lambda name: get_shuffle_keys(
            catalog.discover_queries()[name](cluster, tables.write())
        )
        + write_shuffles
    )


def test_export_shuffles_cells_and_flows_once(shuffles_of):
    data_shuffles = [
        keys
        for keys in shuffles_of("run_results_export")
        if not keys <= {"table_name", "run_id", "yr"}
    ]
    assert data_shuffles == [{"run_id", "region_id", "yr"}] * 4


def test_let_avoids_transform_and_handles_nulls(spark):
    doubled = let(
        F.expr("nullif(id, 0)"), lambda value: F.coalesce(value + value, F.lit(-1))
    )
    assert "transform" not in str(doubled)
    assert collect_sorted_rows(spark.range(3).select(doubled.alias("doubled"))) == [
        (-1,),
        (2,),
        (4,),
    ]


def test_scan_partitions_scale_with_table_size(cluster, tables, monkeypatch):
    monkeypatch.setattr("cohortcast.session.SCAN_TASK_BYTES", 1000)
    add_town(tables)
    cells = Inputs.from_folder(cluster, tables.write()).raw("run_population")
    assert (
        cells.rdd.getNumPartitions()
        >= (tables.folder / "run_population.parquet").stat().st_size / 1000
        > 1
    )


def test_shuffle_partitions_scale_with_largest_table_and_user_split_size_is_preserved(
    cluster,
):
    cluster.conf.set("spark.sql.files.maxPartitionBytes", "32m")
    for megabytes, partitions in [(1, 3), (100, 100), (1000, 1000), (100, 1000)]:
        tune_parallelism(cluster, megabytes * 2**20)
        assert get_shuffle_partitions(cluster) == partitions
    assert cluster.conf.get("spark.sql.files.maxPartitionBytes") == "32m"


def test_cohort_rates_are_deduplicated_repaired_and_saved_with_one_shuffle(shuffles_of):
    shuffles = shuffles_of("repaired_rates")
    assert (
        shuffles.count({"rate_version", "rate_type"}) == 1
        and shuffles.count({"block"}) == 1
    )
    assert not any("table_name" in keys for keys in shuffles)


@pytest.mark.parametrize(
    "name",
    [
        "economic_scenario_sweep",
        "stream_flow_rates",
        "out_migration_model",
        "employment_forecast",
        "compare_employment",
        "compare_demographic",
        "population_rollup",
        "sector_jobs_pay",
        "fastest_growing_regions",
    ],
)
def test_cells_stay_partitioned_by_run_and_region(shuffles_of, name):
    shuffles = shuffles_of(name)
    assert {"run_id", "region_id"} in shuffles
    assert not any("run_id" in keys and keys & {"age", "age_cat"} for keys in shuffles)


def test_rate_bands_scan_large_table_in_small_splits(cluster, tables, monkeypatch):
    monkeypatch.setattr("cohortcast.session.SCAN_TASK_BYTES", 1000)
    for version, rate in enumerate((0.1, 0.2, 0.3)):
        tables.rate("DEATH", rate, version)
    bands = catalog.discover_queries()["approx_rate_bands"](cluster, tables.write())
    assert cluster.conf.get("spark.sql.files.maxPartitionBytes") == "1000"
    assert collect_sorted_rows(bands, "rate_count", "p05", "p50", "p95") == [
        (3, 0.1, 0.2, 0.3)
    ]


def test_scenario_sweep_shuffles_personnel_instead_of_run_cells(shuffles_of):
    shuffles = shuffles_of("economic_scenario_sweep")
    assert (
        shuffles.count(BASE_GROUP_KEY) == 1
        and {"base_population_id", "region_id"} in shuffles
    )


def test_civilian_cells_match_whichever_join_side_is_shuffled(cluster, tables):
    add_town(tables)
    tables.cell(40, not_mil=10, sex="M")
    for overrides in [
        {"sex": "M"},
        {"race_ethn": "B"},
        {"age": 31},
        {"region_id": 2},
        {"run_id": 2},
    ]:
        tables.add("run_population", yr=2016, persons=70, **overrides)
    inputs = Inputs.from_folder(cluster, tables.write())
    cells = inputs.stored_cells()
    runs = get_linked_runs(inputs)
    shuffled_df, colocated_df = (
        civilian_cells(inputs, cells, runs, regions)
        for regions in (None, inputs.raw("run_population"))
    )
    assert colocated_df.count() == shuffled_df.count() == 7 and set(
        colocated_df.collect()
    ) == set(shuffled_df.collect())
    assert collect_sorted_rows(colocated_df.where("sex = 'M'"), "persons") == [(40,)]


@pytest.fixture
def many_runs(tables, monkeypatch):
    """Build two years of data for 400 runs, with a target of 20 input rows per task."""
    monkeypatch.setattr(edits, "TASK_EDITS", 20)
    for run_id in range(400):
        for yr in (2011, 2012):
            tables.add("run_population", run_id=run_id, yr=yr, persons=100)
            tables.add("run_flows", run_id=run_id, yr=yr + 1, mig_dout=10)
    return tables


@pytest.fixture
def run_counting_tasks(cluster, monkeypatch):
    """Provide a query runner that returns the result and the partition counts requested for the given shuffle key."""
    written_dfs = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, path):
        written_dfs.append(writer._df)
        original_parquet(writer, path)

    def run_query(name, tables, *columns):
        result = catalog.discover_queries()[name](cluster, tables.write())
        plans = "".join(
            df._jdf.queryExecution().executedPlan().toString()
            for df in [result, *written_dfs]
        )
        key_pattern = "".join(rf"{column}#\w+, " for column in columns)
        return result, set(
            map(
                int,
                re.findall(
                    rf"hashpartitioning\({key_pattern}(\d+)\), REPARTITION_BY_NUM",
                    plans,
                ),
            )
        )

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    monkeypatch.setattr(type(cluster.sparkContext), "defaultParallelism", 2)
    return run_query


def test_flow_and_cell_join_partitions_scale_with_row_count(
    run_counting_tasks, many_runs
):
    predictions, partition_counts = run_counting_tasks(
        "out_migration_model", many_runs, "run_id", "region_id"
    )
    assert partition_counts == {80}
    assert (
        collect_sorted_rows(predictions, "yr", "predicted")
        == [(2013, pytest.approx(10))] * 400
    )


def test_rate_deduplication_partitions_scale_with_row_count(
    run_counting_tasks, tables, monkeypatch
):
    monkeypatch.setattr(edits, "TASK_EDITS", 20)
    for version in range(100):
        for rate in (0.9, 0.1):
            tables.rate("DEATH", rate, version)
    bands, partition_counts = run_counting_tasks(
        "approx_rate_bands", tables, "rate_type", "rate_version"
    )
    assert partition_counts == {10}
    assert collect_sorted_rows(bands, "rate_count", "p95") == [(100, 0.1)]


def test_employment_forecast_does_not_reshuffle_deduplicated_cells(shuffles_of):
    assert shuffles_of("employment_forecast").count(BASE_GROUP_KEY) == 1


def test_compare_employment_does_not_reshuffle_deduplicated_cells(shuffles_of):
    assert shuffles_of("compare_employment").count(BASE_GROUP_KEY) == 1


@pytest.fixture
def two_forecasts(tables):
    """Write two independent scenarios. Only the first has a late-arriving rate that is not superseded."""
    tables.rate("DEATH", 0.9, 2, loaded_at=DECEMBER_TIMESTAMP)
    for version in (1, 2):
        tables.add(
            "dem_scenarios",
            dem_id=version,
            base_population_id=version,
            death_rate_id=version,
        )
        tables.cell(100, base_population_id=version)
        for age in (30, 31):
            tables.rate("DEATH", 0.1, version, age=age)
    tables.rate("DEATH", 0.5, 1, loaded_at=DECEMBER_TIMESTAMP)
    return tables.write()


def test_compare_demographic_partitions_scale_with_row_count(
    run_counting_tasks, many_runs
):
    many_runs.add("model_runs")
    many_runs.add(
        "outside_forecasts",
        publisher="state",
        yr=2012,
        measure_name="net_migration",
        amount=-8.0,
    )
    comparison_df, partition_counts = run_counting_tasks(
        "compare_demographic", many_runs, "run_id", "region_id"
    )
    assert partition_counts == {40}
    assert collect_sorted_rows(comparison_df, "state_amount", "run_amount") == [
        (-8.0, -10)
    ]


def test_population_rollup_partitions_scale_with_row_count(
    run_counting_tasks, many_runs
):
    subtotals, partition_counts = run_counting_tasks(
        "population_rollup", many_runs, "run_id", "region_id"
    )
    assert partition_counts == {40}
    assert collect_sorted_rows(subtotals, "persons") == [(100,)] * 800 * 8


def test_sector_jobs_pay_does_not_reshuffle_deduplicated_cells(shuffles_of):
    assert shuffles_of("sector_jobs_pay").count(BASE_GROUP_KEY) == 1


def test_region_ranking_partitions_scale_with_row_count(run_counting_tasks, many_runs):
    ranked_df, partition_counts = run_counting_tasks(
        "fastest_growing_regions", many_runs, "run_id", "region_id"
    )
    assert partition_counts == {40}
    assert collect_sorted_rows(ranked_df, "place", "growth_ratio") == [(1, 1.0)] * 400


def test_cell_and_flow_scans_use_small_splits_despite_large_max_partition_bytes(
    cluster, many_runs, monkeypatch
):
    monkeypatch.setattr("cohortcast.session.SCAN_TASK_BYTES", 1000)
    monkeypatch.setattr(edits, "TASK_EDITS", 1000)
    monkeypatch.setattr(type(cluster.sparkContext), "defaultParallelism", 1)
    allow_large_splits(cluster)
    many_runs.add("model_runs")
    many_runs.add(
        "outside_forecasts",
        publisher="state",
        yr=2012,
        measure_name="population",
        amount=90.0,
    )
    inputs = Inputs.from_folder(cluster, many_runs.write())
    comparison_df = catalog.discover_queries()["compare_demographic"](cluster, inputs)
    assert collect_sorted_rows(comparison_df, "state_amount", "run_amount") == [
        (90.0, 100)
    ]
    for table in ("run_population", "run_flows"):
        assert (
            inputs.raw(table).rdd.getNumPartitions()
            >= (many_runs.folder / f"{table}.parquet").stat().st_size / 1000
        )
    assert cluster.conf.get("spark.sql.files.maxPartitionBytes") == "128m"


def test_tune_parallelism_preserves_user_min_partition_num(cluster):
    cluster.conf.set("spark.sql.files.minPartitionNum", "2")
    tune_parallelism(cluster, 2**40)
    assert cluster.conf.get("spark.sql.files.minPartitionNum") == "2"


def test_rollup_scan_partitions_scale_with_row_count_for_highly_compressed_input(
    cluster, many_runs, monkeypatch
):
    monkeypatch.setattr(edits, "SCAN_EDITS", 100, raising=False)
    monkeypatch.setattr(edits, "TASK_EDITS", 1000)
    monkeypatch.setattr(type(cluster.sparkContext), "defaultParallelism", 1)
    allow_large_splits(cluster)
    inputs = Inputs.from_folder(cluster, many_runs.write())
    assert (
        collect_sorted_rows(
            catalog.discover_queries()["population_rollup"](cluster, inputs), "persons"
        )
        == [(100,)] * 800 * 8
    )
    assert inputs.raw("run_population").rdd.getNumPartitions() >= 8


def test_sector_jobs_pay_does_not_shuffle_income_shares(shuffles_of):
    assert not any("income_id" in keys for keys in shuffles_of("sector_jobs_pay"))


def test_region_ranking_scales_partitions_for_skewed_table_from_custom_reader(
    cluster, many_runs, monkeypatch
):
    monkeypatch.setattr(edits, "GROUP_EDITS", 10)
    for persons in range(181, 201):
        many_runs.add("run_population", run_id=0, yr=2012, persons=persons)
    folder = many_runs.write()
    inputs = Inputs(
        cluster, lambda table: cluster.read.parquet(f"{folder}/{table}.parquet")
    )
    ranked_df = catalog.discover_queries()["fastest_growing_regions"](cluster, inputs)
    assert collect_sorted_rows(ranked_df, "growth_ratio") == [(1.0,)] * 399 + [(2.0,)]
    plan = inputs.stored_cells()._jdf.queryExecution().executedPlan().toString()
    assert re.findall(r"mildep#\w+, (\d+)\), ENSURE_REQUIREMENTS", plan) == ["41"]
