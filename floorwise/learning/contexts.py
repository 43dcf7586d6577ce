"""Hierarchical group statistics, so that sparse groups can back off to coarser ones."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from floorwise.operators.lookup import Lookup


@dataclass(frozen=True)
class ContextHierarchy:
    """Feature column sets (`levels`), coarsest first. A context is a row's values at one level.

    Fitting is an aggregation by context and prediction is a join, so the model is itself a table
    and has no limit on label or category cardinality. Null is treated as a regular value.
    """

    levels: Sequence[tuple[str, ...]]

    def spread(self, df: DataFrame, *columns: str) -> DataFrame:
        """Explode each row into one row per level, with its `context` and the given `columns`."""
        context_exprs = ", ".join(
            self._context(level) for level in range(len(self.levels))
        )
        return df.selectExpr(f"explode(array({context_exprs})) AS context", *columns)

    def look_up(self, df: DataFrame, model_df: DataFrame) -> DataFrame:
        """Add a `learned` array with the statistics for each level's context, or null if unseen.

        `model_df` must have one row per `context`, with a `learned` struct.
        """
        model_lookup = Lookup.measured(
            model_df.select("context", "learned"), ("context",)
        )
        input_cols, learned_cols = df.columns, []
        for level in range(len(self.levels)):
            keyed_df = df.selectExpr("*", f"{self._context(level)} AS context")
            joined_df = model_lookup.attach(keyed_df, how="left")
            df = joined_df.selectExpr(
                *input_cols, *learned_cols, f"learned AS learned_{level}"
            )
            learned_cols.append(f"learned_{level}")
        return df.selectExpr(
            *input_cols, f"array({', '.join(learned_cols)}) AS learned"
        )

    def _context(self, level: int) -> str:
        key_parts = [
            f"'{level}'",
            *(f"string({feature})" for feature in self.levels[level]),
        ]
        return f"array({', '.join(key_parts)})"
