"""Test that monitors match the batch result for any micro-batch split and after mid-batch failures."""

import inspect
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from floorwise import ParquetWarehouse
from floorwise.session import temporary_setting
from floorwise.streaming import element_totals
from floorwise.streaming.calcs import CalcActivity, CalcDelays, LatestCalcs
from floorwise.streaming.crm_check import CrmCheck
from floorwise.streaming.element_totals import MAX_FRAGMENTS, ElementTotals
from floorwise.streaming.monitor import Monitor, read_file_stream
from floorwise.streaming.validation import ValueValidation, with_verdict
from tests.interruptions import stopped_before_finishing
from tests.plans import get_plan_text
from tests.tables import collect_sorted_rows, write_rows
from tests.work import measured_work

MONITOR_STATEMENTS = {
    LatestCalcs: "latest_calcs",
    CalcActivity: "calc_activity",
    CalcDelays: "calc_delays",
    ElementTotals: "element_totals",
    ValueValidation: "value_validation",
    CrmCheck: "crm_check",
}


class StreamFeeder:
    """Feeds source tables to a monitor as file streams, half of each table at a time."""

    def __init__(self, spark, kind: type[Monitor], source: str, folder: Path):
        self.monitor = kind(spark, str(folder / "monitor"), partitions=2)
        self._inputs = list(inspect.signature(self.monitor.start).parameters)
        self._spark = spark
        self._source = source
        self._folder = folder

    def deliver(self, half: int) -> None:
        for name in set(self._inputs) - {"source"}:
            rows = pq.read_table(f"{self._source}/{name}.parquet")
            midpoint = len(rows) // 2
            (self._folder / name).mkdir(exist_ok=True)
            batch = rows[midpoint:] if half else rows[:midpoint]
            pq.write_table(batch, self._folder / name / f"{half}.parquet")

    def run(self) -> None:
        inputs = (
            (
                ParquetWarehouse(self._spark, self._source)
                if name == "source"
                else read_file_stream(
                    self._spark, name, str(self._folder / name), files_per_batch=1
                )
            )
            for name in self._inputs
        )
        self.monitor.start(*inputs).awaitTermination()

    def forget_first_commit(self) -> None:
        """Simulate a crash after the first batch is written but before its checkpoint commit."""
        for name in ("0", ".0.crc"):
            (self._folder / "monitor/progress/commits" / name).unlink()


def test_late_arriving_name_moves_element_out_of_unnamed_group(spark, tables, tmp_path):
    tables.element("v1", "wall", sk_name="Стена", volume=2)
    tables.element("v1", "wall", volume=5)
    tables.element("untouched", sk_name="Свая")
    feeder = StreamFeeder(spark, ElementTotals, tables.write(), tmp_path)
    feeder.deliver(1)
    feeder.run()
    feeder.deliver(0)
    with stopped_before_finishing("/table/"):
        feeder.run()
    unchanged_row = ("untouched", "Свая", 1, 0, 0)
    assert collect_sorted_rows(feeder.monitor.result()) == [
        unchanged_row,
        ("v1", "Не заполнено", 1, 5, 0),
    ]
    feeder.run()
    assert collect_sorted_rows(feeder.monitor.result()) == [
        unchanged_row,
        ("v1", "Стена", 1, 2, 0),
    ]


@pytest.mark.parametrize("displaced", ["1e18", "-1.7e308", "5e-324"])
def test_replaced_value_does_not_affect_totals(spark, tables, tmp_path, displaced):
    tables.element("v1", "first", sk_name="Стена", area=0.1, volume=2.5)
    tables.element("v1", "second", sk_name="Стена", volume=3.25)
    tables.element("v1", "first", volume=displaced)
    feeder = StreamFeeder(spark, ElementTotals, tables.write(), tmp_path)
    for half in (1, 0):
        feeder.deliver(half)
        feeder.run()
    assert collect_sorted_rows(feeder.monitor.result()) == [
        ("v1", "Стена", 2, 5.75, 0.1)
    ]


def test_long_running_stream_reads_bounded_number_of_fragments(spark, tables, tmp_path):
    for i in range(30):
        tables.element("v1", f"wall {i % 10}", volume=i)
    for i, row in enumerate(reversed(tables.rows["volume_values"])):
        write_rows("volume_values", [row], tmp_path / "landing" / f"{i:02d}.parquet")
    monitor = ElementTotals(spark, str(tmp_path / "monitor"), partitions=1)
    stream = read_file_stream(
        spark, "volume_values", str(tmp_path / "landing"), files_per_batch=1
    )
    with patch.object(monitor, "_read", wraps=monitor._read) as read_spy:
        monitor.start(
            stream, ParquetWarehouse(spark, tables.write())
        ).awaitTermination()
    assert (
        max(len(call.args[0]) for call in read_spy.call_args_list) == MAX_FRAGMENTS + 1
    )
    assert collect_sorted_rows(monitor.result()) == [("v1", "Не заполнено", 10, 45, 0)]


def run_micro_batch(monitor: ElementTotals, tables, broadcast_up_to: str = "-1"):
    """Process the values added since the last call as one micro-batch and return its metrics."""
    source = ParquetWarehouse(monitor.spark, tables.write())
    batch_df = element_totals.PIVOT.slotted(
        source, source.table("volume_values"), every_element=True
    )
    with (
        measured_work(monitor.spark) as metrics,
        temporary_setting(
            monitor.spark, "spark.sql.autoBroadcastJoinThreshold", broadcast_up_to
        ),
    ):
        monitor._absorb(batch_df)
    tables.rows["volume_values"].clear()
    return metrics


def test_rows_read_and_shuffled_are_bounded_by_batch_size(spark, tables, tmp_path):
    monitor = ElementTotals(spark, str(tmp_path / "monitor"))
    batch_size = 1000

    def measure_batch(wall_count: int, **values):
        for i in range(wall_count):
            tables.element("v1", f"wall {i}", **values)
        return run_micro_batch(monitor, tables)

    first_batch = measure_batch(batch_size, volume=2)
    with patch.object(element_totals, "BROADCAST_BYTES", 0, create=True):
        large_batch = measure_batch(batch_size, sk_name="Стена")
    tables.element("v1", "wall 0", area=3)
    small_batch = run_micro_batch(monitor, tables, broadcast_up_to="10m")
    assert collect_sorted_rows(monitor.result()) == [
        ("v1", "Стена", batch_size, 2 * batch_size, 3)
    ]
    assert (
        first_batch.read_rows < 2.5 * batch_size
        and first_batch.shuffled_rows < 1.5 * batch_size
    )
    assert (
        large_batch.read_rows < 4.5 * batch_size
        and large_batch.shuffled_rows < 3.5 * batch_size
    )
    assert small_batch.shuffled_rows < batch_size / 10


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_totals_handle_null_keys_duplicate_ids_and_empty_batch(
    spark, tables, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(
        element_totals, "BROADCAST_BYTES", broadcast_bytes, raising=False
    )
    monitor = ElementTotals(spark, str(tmp_path / "monitor"))
    # The null and duplicate keys are synthetic test data.
    for batch in (
        [
            (1, "same id", "a", "5"),
            (2, "no id", "a", "1"),
            (3, "no element", None, "2"),
        ],
        [
            (1, "same id", "a", "4"),
            (None, "no id", "a", "8"),
            (4, "no element", None, "3"),
        ],
        [(5, "no text", "a", None)],
    ):
        for value_id, calc_id, element_id, param_value in batch * 2:
            tables.add(
                "volume_values",
                value_id,
                calc_id,
                element_id,
                "calculation",
                "volume",
                param_value,
            )
        run_micro_batch(monitor, tables)
    assert collect_sorted_rows(monitor.result(), "calc_id", "elements", "volume") == [
        ("no element", 2, 5),
        ("no id", 1, 8),
        ("same id", 1, 4),
    ]


def test_rows_are_routed_to_accepted_or_quarantine_unchanged(spark, tables, tmp_path):
    tables.calc("c1", None, "premise")
    tables.part("c1", floor="2.5", part_area=" 2.5 ", name="", unknown_parameter=None)
    tables.part("stranger", floor="x")
    feeder = StreamFeeder(spark, ValueValidation, tables.write(), tmp_path)
    feeder.deliver(0)
    feeder.deliver(1)
    feeder.run()
    assert collect_sorted_rows(
        feeder.monitor.accepted(), "param_id", "param_value"
    ) == [("part_area", " 2.5 ")]
    assert collect_sorted_rows(
        feeder.monitor.quarantine(), "verdict", "param_value"
    ) == [
        ("no_value", ""),
        ("not_a_number", "2.5"),
        ("unknown_calc", "x"),
        ("unknown_parameter", None),
    ]


def test_oversized_catalogue_is_not_auto_broadcast(spark, messy):
    source = ParquetWarehouse(spark, messy, broadcast=False)
    with temporary_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "10m"):
        assert "Broadcast" not in get_plan_text(
            with_verdict(source.table("premise_values"), source)
        )
