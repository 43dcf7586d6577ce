"""Tests that each task reads at most a few MB of parameter rows, regardless of session split size."""

import re
from random import Random

import pyarrow.parquet as pq
import pytest

from floorwise import ParquetWarehouse, splits
from floorwise.cli import COMMANDS
from floorwise.plans.premise_extract import premise_extract_job
from floorwise.premises.parts import PremiseValues
from floorwise.session import temporary_setting
from floorwise.sinks.calc_store import CalcStore
from floorwise.sinks.folder import Folder
from floorwise.sources.file_index import FileIndex
from floorwise.sources.schemas import SCHEMAS, VALUE_TABLES
from floorwise.streaming.monitor import read_file_stream
from tests.plans import get_plan_text, find_value_scans
from tests.tables import Tables

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


@pytest.fixture(scope="module")
def source(tmp_path_factory) -> str:
    """Write each value table as a single Parquet file of about 10 MB."""
    tables = Tables(tmp_path_factory.mktemp("bulky"))
    rng = Random(0)
    tables.current("c1", "premise")
    for _ in range(1000):
        tables.part(remark=f"x{rng.randbytes(5000).hex()}")
        tables.element(mark=rng.randbytes(5000).hex())
    folder = tables.write()
    for path in (f"{folder}/{name}.parquet" for name in VALUE_TABLES.values()):
        pq.write_table(pq.read_table(path), path, row_group_size=100)
    return folder


@pytest.fixture(autouse=True)
def large_splits(spark):
    spark.conf.set("spark.sql.files.minPartitionNum", 1)
    with temporary_setting(spark, MAX_PARTITION_BYTES_KEY, "128m"):
        yield
    spark.conf.unset("spark.sql.files.minPartitionNum")


def count_value_scan_tasks(df) -> int:
    """Return the number of tasks in the DataFrame's parameter value scan."""
    leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
    scans = map(leaves.apply, range(leaves.size()))
    (scan,) = (scan for scan in scans if "param_value" in scan.schema().toDDL())
    return scan.inputRDD().getNumPartitions()


def test_parts_pivot_uses_small_splits_without_changing_session_config(spark, source):
    assert (
        count_value_scan_tasks(
            PremiseValues.of(ParquetWarehouse(spark, source)).all_parts("remark")
        )
        == 3
    )
    assert spark.conf.get(MAX_PARTITION_BYTES_KEY) == "128m"
    assert (
        count_value_scan_tasks(spark.read.parquet(f"{source}/premise_values.parquet"))
        == 1
    )


def test_file_index_reads_in_small_splits(spark, source, tmp_path):
    path = f"{source}/premise_values.parquet"
    store = CalcStore(Folder(spark, source), SCHEMAS["premise_values"])
    assert (
        count_value_scan_tasks(
            FileIndex(store, Folder(spark, str(tmp_path))).read([path])
        )
        == 3
    )


def test_streaming_micro_batch_is_read_in_small_splits(spark, source, tmp_path):
    partition_counts = []
    stream_df = read_file_stream(spark, "volume_values", f"{source}/volume_values.*")
    writer = stream_df.writeStream.foreachBatch(
        lambda batch_df, _: partition_counts.append(batch_df.rdd.getNumPartitions())
    )
    writer.trigger(availableNow=True).start(
        checkpointLocation=str(tmp_path)
    ).awaitTermination()
    assert partition_counts == [3]


def test_structural_element_pivot_uses_small_splits(spark, source):
    assert count_value_scan_tasks(COMMANDS["volume_elements"](spark, source)) == 3


def test_saved_extract_is_read_back_in_small_splits(spark, source):
    assert count_value_scan_tasks(premise_extract_job(spark, source)) > 1


def test_wide_table_uses_smaller_of_default_and_session_split_sizes(spark, source):
    assert count_value_scan_tasks(COMMANDS["premise_parts"](spark, source)) == 3
    with temporary_setting(spark, MAX_PARTITION_BYTES_KEY, "2m"):
        assert count_value_scan_tasks(COMMANDS["premise_parts"](spark, source)) == 5


@pytest.fixture
def few_partitions(spark, monkeypatch):
    """Configure fewer shuffle partitions than the `source` fixture needs."""
    monkeypatch.setattr(splits, "SPLIT_BYTES", 1 << 20)
    with temporary_setting(spark, "spark.sql.shuffle.partitions", 2):
        yield
    spark.conf.unset(INITIAL_PARTITIONS_KEY)


def count_element_partitions(df) -> int:
    """Return the number of partitions in the DataFrame's shuffle by element."""
    (count,) = re.findall(
        r"hashpartitioning\(element_id#\d+, calc_id#\d+, (\d+)", get_plan_text(df)
    )
    return int(count)


@pytest.fixture
def short_sorts(monkeypatch):
    monkeypatch.setattr(splits, "SORTED_ROWS", 100, raising=False)
    monkeypatch.setattr(splits, "SORTED_BYTES", 0, raising=False)


def count_tasks_per_split(df) -> int:
    """Return the number of tasks that read each split of the DataFrame's parameter values."""
    return len(find_value_scans([get_plan_text(df, "formatted")]))


@pytest.mark.usefixtures("few_partitions")
def test_structural_element_shuffle_partitions_scale_with_input_size(spark, source):
    assert count_element_partitions(COMMANDS["volume_elements"](spark, source)) == 3


@pytest.mark.usefixtures("few_partitions")
def test_wide_table_shuffle_partitions_scale_with_input_size(spark, source):
    assert count_element_partitions(COMMANDS["premise_parts"](spark, source)) == 3


@pytest.mark.usefixtures("short_sorts")
def test_selective_pivot_scans_large_row_group_once(spark, tables):
    for area in range(80):
        tables.part(name="Кухня", part_area=area, floor=1)
    assert (
        count_tasks_per_split(
            PremiseValues.of(ParquetWarehouse(spark, tables.write())).parts("floor")
        )
        == 1
    )
