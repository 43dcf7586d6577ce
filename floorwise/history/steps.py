"""Helpers for comparing consecutive snapshots. A step is the transition from one to the next."""

from pyspark.sql import DataFrame

from floorwise.operators.lookup import Lookup

# A step is keyed by the newer of its two snapshots.
STEP_KEY = ("model_id", "seq", "version_index")

# Excludes models with a single snapshot, which have nothing to compare.
IS_IN_A_STEP = "seq > 1 OR next_version_index IS NOT NULL"


def expand_to_step_sides(
    snapshots: Lookup, facts_df: DataFrame, spread_by: str | None = None
) -> DataFrame:
    """Emit each fact row as the new side (`is_new`) of its own step and the old side of the next.

    Grouping by step then compares consecutive snapshots in one pass, whereas a full outer self-join
    would compute the facts twice. Step 1 has no old side.
    """
    sides_expr = (
        "stack(2, seq, version_index, true, seq + 1, next_version_index, false)"
        " AS (step_seq, step_version, is_new)"
    )
    return (
        snapshots.attach(facts_df, spread_by=spread_by)
        .selectExpr("model_id", sides_expr, *facts_df.columns)
        .where("step_version IS NOT NULL")
        .withColumnsRenamed({"step_seq": "seq", "step_version": "version_index"})
    )
