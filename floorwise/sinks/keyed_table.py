"""A merge-on-read Parquet table whose upserts write only the changed rows."""

from functools import reduce
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorwise.operators.lookup import BROADCAST_BYTES, Lookup
from floorwise.sinks.editions import Editions
from floorwise.sinks.folder import Folder

MAX_LAYERS = 16


class KeyedTable:
    """A table with a non-null key; an upsert replaces all existing rows for each incoming key.

    Each upsert is published as one edition, a delta layer on top of the earlier ones, and is
    atomic and idempotent. Layers are compacted when there are more than `max_layers`. For skewed
    keys, `spread_by` names a column that distinguishes a key's rows and is used to salt the join.
    """

    def __init__(
        self,
        folder: Folder,
        key: tuple[str, ...],
        schema: str,
        *,
        spread_by: str | None = None,
        max_layers: int = MAX_LAYERS,
    ):
        self._spark = folder.spark
        self._editions = Editions(folder)
        self._key = key
        self._spread_by = spread_by
        self._schema = schema
        self._max_layers = max_layers

    def read(self) -> DataFrame:
        """Read the table as of the last committed upsert; empty if there is none."""
        return self._overlay(self._layers())

    def notes(self) -> dict[str, Any]:
        """Return the metadata of the last committed upsert; empty if there is none."""
        latest = self._editions.current()
        return latest.notes if latest else {}

    def upsert(self, rows: DataFrame, **notes: Any) -> None:
        """Upsert `rows` and store `notes` as metadata in the same atomic commit."""
        existing_layers = self._layers()
        base, *deltas = layers = [
            *existing_layers,
            self._publish(rows, existing_layers, notes),
        ]
        if len(layers) > self._max_layers:
            # Rewrite the base layer only once the deltas have grown at least as large as it is.
            num_retained = 1 if sum(map(self._size, deltas)) < self._size(base) else 0
            self._publish(
                self._overlay(layers[num_retained:]), layers[:num_retained], notes
            )

    def _layers(self) -> list[int]:
        latest = self._editions.current()
        return [*latest.notes["below"], latest.number] if latest else []

    def _size(self, layer: int) -> int:
        return self._editions.folder_of(layer).size()

    def _publish(
        self, rows: DataFrame, lower_layers: list[int], notes: dict[str, Any]
    ) -> int:
        with self._editions.publish(below=lower_layers, **notes) as edition:
            rows.write.parquet(edition.folder.path, mode="append")
        return edition.number

    def _overlay(self, layers: list[int]) -> DataFrame:
        if not layers:
            return self._spark.createDataFrame([], self._schema).limit(0)
        reader = self._spark.read.schema(self._schema)
        layer_dfs = [
            reader.parquet(self._editions.folder_of(layer).path) for layer in layers
        ]
        if len(layer_dfs) == 1:
            return layer_dfs[0]
        indexed_dfs = [
            df.withColumn("_layer", F.lit(index)) for index, df in enumerate(layer_dfs)
        ]
        # Only delta layers can supersede rows. They are small relative to the base layer, so their
        # keys can often be broadcast, which avoids shuffling the base.
        deltas = reduce(DataFrame.union, indexed_dfs[1:])
        latest_by_key = deltas.groupBy(*self._key).agg(F.max("_layer").alias("_newest"))
        rows = indexed_dfs[0].union(deltas)
        if self._spread_by is None:
            rows = rows.join(latest_by_key, list(self._key), "left")
        else:
            lookup = Lookup(
                latest_by_key,
                self._key,
                sum(map(self._size, layers[1:])) <= BROADCAST_BYTES,
            )
            rows = lookup.attach(rows, how="left", spread_by=self._spread_by)
        return rows.where("_layer = coalesce(_newest, 0)").select(*layer_dfs[0].columns)
