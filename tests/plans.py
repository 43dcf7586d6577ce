"""Helpers for inspecting physical plans, including those a job executes before it returns."""

import io
import re
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager, redirect_stdout
from threading import Lock
from unittest.mock import patch

from pyspark.sql import DataFrameWriter, SparkSession
from pyspark.sql.classic.dataframe import DataFrame

ACTIONS = {
    DataFrame: ("collect", "count", "isEmpty", "checkpoint", "toArrow"),
    DataFrameWriter: ("parquet", "csv", "text"),
}

_stdout_lock = Lock()


def get_plan_text(df: DataFrame, mode: str = "simple") -> str:
    with _stdout_lock, redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


@contextmanager
def recorded_plans() -> Iterator[list[str]]:
    """Yield a list that collects the formatted plan of every action run within the block."""
    plans = []

    def wrap_action(action):
        def wrapper(self, *args, **kwargs):
            plans.append(
                get_plan_text(
                    self if isinstance(self, DataFrame) else self._df, "formatted"
                )
            )
            return action(self, *args, **kwargs)

        return wrapper

    with ExitStack() as patches:
        for cls, method_names in ACTIONS.items():
            for name in method_names:
                patches.enter_context(
                    patch.object(cls, name, wrap_action(getattr(cls, name)))
                )
        yield plans


def find_value_scans(plans: list[str]) -> list[str]:
    """Return the descriptions of the scan nodes that read parameter values."""
    nodes = (node for plan in plans for node in plan.split("\n\n"))
    return [node for node in nodes if re.search("ReadSchema: .*param_value", node)]


def get_value_scan_metrics(df: DataFrame) -> tuple[int, int]:
    """Return the number of parameter value files and rows read by the DataFrame's last action."""
    file_count = row_count = 0
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            stack.append(node.executedPlan())
        elif node_type.endswith("QueryStageExec"):
            stack.append(node.plan())
        elif (
            node_type == "FileSourceScanExec"
            and "param_value" in node.requiredSchema().toDDL()
        ):
            file_count += node.metrics().apply("numFiles").value()
            row_count += node.metrics().apply("numOutputRows").value()
        stack += (node.children().apply(i) for i in range(node.children().size()))
    return file_count, row_count


@contextmanager
def counted_jobs(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is filled on exit with the ids of the Spark jobs started in the block."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids += sc.statusTracker().getJobIdsForGroup(group_id)
