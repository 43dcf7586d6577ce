"""Running totals per calculation and structure type over a stream of parameter rows."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from floorwise.functions import aliased_columns
from floorwise.functions.numbers import DENOISE_SCALE, as_double, total
from floorwise.functions.text import fill_missing_text
from floorwise.operators.lookup import BROADCAST_BYTES, Lookup
from floorwise.operators.pivot import ELEMENT_KEY, get_element_key
from floorwise.sinks.editions import Editions
from floorwise.sinks.keyed_table import KeyedTable
from floorwise.sources.warehouse import Warehouse
from floorwise.splits import COMPACT_WRITE_OPTIONS, read_with_small_splits
from floorwise.streaming.monitor import Monitor
from floorwise.volumes.elements import ElementPivot

SUM_COLUMNS = ("volume", "area")
PIVOT = ElementPivot(("sk_name", *SUM_COLUMNS))

# Compact the newest fragments once the fragment count exceeds this limit.
MAX_FRAGMENTS = 8

# Each metric (`figure`) of a group is the sum of `units * 2 ** scale` over its rows.
PARTIAL_SUM_KEY = ("calc_id", "sk_name", "figure", "scale")
SCHEMA = (
    "calc_id string, sk_name string, figure string, scale int, units decimal(38, 0)"
)


class ElementTotals(Monitor):
    """Track element count, volume and area per calculation and structure type.

    A late row can change an element's type or override its volume, so rows cannot simply be
    summed. Each micro-batch is stored as a *fragment*, with one row per element holding its
    highest-precedence values. The previous contributions of the batch's elements are then
    retracted from the totals and their new contributions added. Sums are exact, so retracting even
    a very large value leaves no rounding error. The totals record which fragments they include,
    so replaying a batch is idempotent.
    """

    def start(self, volume_values: DataFrame, source: Warehouse) -> StreamingQuery:
        """Start the query, using the parameter dictionary from `source`."""
        values_df = PIVOT.slotted(source, volume_values, every_element=True)
        return self._start(
            values_df.writeStream.foreachBatch(
                lambda batch_df, _: self._absorb(batch_df)
            )
        )

    def result(self) -> DataFrame:
        def build_sum_expr(metric: str) -> str:
            sum_expr = total("double(units) * pow(2, scale)", f"figure = '{metric}'")
            return f"round({sum_expr}, {DENOISE_SCALE})"

        aggregates = {"elements": f"bigint({build_sum_expr('elements')})"}
        aggregates |= {name: build_sum_expr(name) for name in SUM_COLUMNS}
        return (
            self._table.read()
            .groupBy("calc_id", "sk_name")
            .agg(*aliased_columns(**aggregates))
        )

    def _absorb(self, batch_df: DataFrame) -> None:
        pivoted_df = PIVOT.cells(batch_df)
        fragment_ids = self._table.notes().get("fragments", [])
        new_fragment_id = self._store(pivoted_df)
        incoming_df = self._read([new_fragment_id], pivoted_df.schema)
        previous_df = incoming_df.limit(0)
        totals_df = self._table.read()
        if fragment_ids:
            affected_calcs = Lookup.pushed_down(
                incoming_df.select("calc_id").distinct(), "calc_id"
            )
            previous_df = affected_calcs.restrict(
                self._read(fragment_ids, pivoted_df.schema), "element_id"
            )
            totals_df = affected_calcs.restrict(totals_df)
            # Rereading the batch's keys for a semi join only saves a shuffle if they are broadcast.
            if self._fragments.folder_of(new_fragment_id).size() <= BROADCAST_BYTES:
                previous_df = previous_df.join(
                    incoming_df, get_element_key(incoming_df), "left_semi"
                )
        totals_df = _apply_deltas(totals_df, _compute_deltas(incoming_df, previous_df))
        self._table.upsert(
            totals_df,
            fragments=self._compacted(
                [*fragment_ids, new_fragment_id], pivoted_df.schema
            ),
        )

    def _compacted(self, fragment_ids: list[int], schema: StructType) -> list[int]:
        """Merge the newest fragments of comparable size and return the resulting fragment IDs.

        A large fragment is rewritten only once newer fragments add up to half its size, so both
        the fragment count and the write amplification grow at most logarithmically with the data.
        """
        if len(fragment_ids) <= MAX_FRAGMENTS:
            return fragment_ids
        sizes = [
            self._fragments.folder_of(fragment_id).size()
            for fragment_id in fragment_ids
        ]
        for merge_start, size in enumerate(sizes):
            if size <= 2 * sum(sizes[merge_start + 1 :]):
                aggregates = aliased_columns(
                    **{code: f"min({code})" for code in PIVOT.codes}
                )
                merged_df = (
                    self._read(fragment_ids[merge_start:], schema)
                    .groupBy(*reversed(ELEMENT_KEY))
                    .agg(*aggregates)
                )
                return [*fragment_ids[:merge_start], self._store(merged_df)]
        return fragment_ids

    def _store(self, pivoted_df: DataFrame) -> int:
        """Write a fragment, sorted by `calc_id` for data skipping, and return its ID."""
        with self._fragments.publish() as fragment:
            writer = pivoted_df.sortWithinPartitions("calc_id").write.options(
                **COMPACT_WRITE_OPTIONS
            )
            writer.parquet(fragment.folder.path, mode="append")
        return fragment.number

    def _read(self, fragment_ids: list[int], schema: StructType) -> DataFrame:
        paths = (
            self._fragments.folder_of(fragment_id).path for fragment_id in fragment_ids
        )
        return read_with_small_splits(
            self.spark, lambda session: session.read.schema(schema).parquet(*paths)
        )

    @cached_property
    def _fragments(self) -> Editions:
        return Editions(self.folder / "fragments")

    @cached_property
    def _table(self) -> KeyedTable:
        return KeyedTable(self.folder / "table", ("calc_id",), SCHEMA)


def _compute_deltas(incoming_df: DataFrame, earlier: DataFrame) -> DataFrame:
    """Return each incoming element's new values, plus a retraction of its values in `earlier`."""
    join_keys = get_element_key(incoming_df)
    previous_fields = ", ".join(f"min({code}) {code}" for code in PIVOT.codes)
    current_fields = ", ".join(
        f"least({code}, before.{code}) {code}" for code in PIVOT.codes
    )
    previous_df = earlier.groupBy(*join_keys).agg(
        *aliased_columns(before=f"struct({previous_fields})")
    )
    signed_metrics = {
        name: f"sign * {as_double(f'cells.{name}.param_value')}" for name in SUM_COLUMNS
    }
    return (
        incoming_df.join(previous_df, join_keys, "left")
        .selectExpr(
            "calc_id",
            f"stack(2, 1, struct({current_fields}), -1, before) AS (sign, cells)",
        )
        .where("cells IS NOT NULL")
        .select(
            "calc_id",
            *aliased_columns(
                sk_name=fill_missing_text("cells.sk_name.param_value"),
                elements="sign",
                **signed_metrics,
            ),
        )
    )


def _apply_deltas(totals: DataFrame, deltas_df: DataFrame) -> DataFrame:
    """Add the deltas to `totals` without rounding error.

    A double is a 53-bit integer times a power of two. Values of similar magnitude share an
    exponent (`scale`), and their integer significands, at most 62 bits, are summed as decimals.
    """
    metric_entries = ", ".join(
        f"'{name}', double({name})" for name in ("elements", *SUM_COLUMNS)
    )
    scale_expr = "int(greatest(8 * floor(log2(abs(amount)) / 8) - 53, -1074))"
    terms_df = (
        deltas_df.selectExpr(
            "calc_id", "sk_name", f"explode(map({metric_entries})) AS (figure, amount)"
        )
        .where("amount != 0")
        .withColumn("scale", F.expr(scale_expr))
        .selectExpr(
            *PARTIAL_SUM_KEY,
            "cast(bigint(amount / pow(2, scale)) AS decimal(38, 0)) AS units",
        )
    )
    updated_df = (
        totals.unionByName(terms_df)
        .groupBy(*PARTIAL_SUM_KEY)
        .agg(*aliased_columns(units="sum(units)"))
    )
    return updated_df.where("units != 0")
