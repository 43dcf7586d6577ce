"""Access to the source tables that all reports read from."""

import copy
import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructType

from floorwise.errors import NoPublishedOutputError, SourceError, reading
from floorwise.operators.lookup import (
    BROADCAST_BYTES,
    SIZE_AGGREGATES,
    Lookup,
    fits_broadcast,
    collect_keys,
)
from floorwise.session import materialize_as_parquet, observe_metrics, get_shared_folder
from floorwise.sinks.calc_store import CalcStore
from floorwise.sinks.editions import Editions
from floorwise.sinks.folder import Folder
from floorwise.sinks.memo import json_digest, get_or_compute
from floorwise.sources.file_index import FileIndex
from floorwise.sources.schemas import (
    PIVOTED_TABLES,
    SCHEMAS,
    VALUE_TABLES,
    enforce_schema,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StoredCalcSelection(Lookup):
    """A selection of calculations, materialized as immutable files at `path`."""

    path: str = ""


class Warehouse:
    """Named source tables supplied as DataFrames; subclasses read them from storage.

    With `broadcast=False`, no table is broadcast and every lookup uses a salted shuffle join.
    """

    def __init__(
        self,
        spark: SparkSession,
        tables: Mapping[str, DataFrame] | None = None,
        *,
        broadcast: bool = True,
    ):
        self.spark = spark
        self._broadcast = broadcast
        self._given = {
            name: enforce_schema(df, name) for name, df in (tables or {}).items()
        }
        self._value_stores: dict[str, CalcStore] = {}
        self._forget()

    def table(self, name: str) -> DataFrame:
        """Return the named table with its declared schema."""
        if name in self._given:
            return self._given[name]
        cache = self._opened
        if name not in cache:
            store = self._store(name)
            cache[name] = store.read() if store else self._read(name)
        return cache[name]

    def has_delivery(self, name: str) -> bool:
        """Return whether the source has the named optional table from `DELIVERY_SCHEMAS`."""
        return name in self._given

    def verified_table(self, name: str) -> DataFrame:
        """Return the table after validating its stored columns and types against the schema."""
        return self.table(name)

    def narrowed(
        self, name: str, calcs: Lookup | None, structure_types: DataFrame | None = None
    ) -> DataFrame:
        """Read a value table, pruned to `calcs` where the storage supports it.

        With `structure_types`, only elements recognised as one of those `sk_name` values are
        needed. Pruning is best-effort, so the caller must still filter the result.
        """
        if calcs is None or name in self._given:
            return self.table(name)
        if (store := self._store(name)) is None:
            return self._read_chosen(name, calcs, structure_types)
        if store.has_index():
            return self._pruned(store, calcs)
        if calcs.key_filter is not None:
            return self.table(name)
        return self._pruned_by_file(store, calcs)

    def pivoted(self, name: str, calcs: Lookup | None = None) -> DataFrame | None:
        """Return a value table's stored, typed pivot, pruned as in `narrowed`, or None."""
        return None

    def dictionary(self) -> list[Row]:
        """Collect and cache `kind`, `code` and `title` from the fixed-size dictionary table."""
        if (entries := self._dictionary) is None:
            entries_df = self.table("dict_entries").select("kind", "code", "title")
            entries = self._dictionary = entries_df.collect()
        return entries

    def expect_codes(self, codes: Iterable[str]) -> None:
        """Warn if any parameter codes that a report reads are missing from the dictionary."""
        missing_codes = sorted(set(codes) - {entry.code for entry in self.dictionary()})
        if missing_codes:
            log.warning(
                "the dictionary has no parameter coded %s, so it is null everywhere; if the "
                "database titles it differently, name that title in the connection's `titles`",
                ", ".join(missing_codes),
            )

    def is_small(self, name: str) -> bool:
        """Return whether a lookup with at most one row per row of this table can be broadcast."""
        cache = self._small
        if name not in cache:
            cache[name] = self._broadcast and self._fits_broadcast(name)
        return cache[name]

    def refresh(self, tables: Sequence[str]) -> None:
        """Invalidate all cached tables if the storage detects a change in any of `tables`."""

    def edition(self, tables: Sequence[str]) -> str | None:
        """Return a fingerprint of the current contents of `tables`, or None if unsupported."""
        return None

    def remembered(
        self, cache_key: Any, tables: Sequence[str], compute: Callable[[Folder], Any]
    ) -> Any:
        """Compute a JSON value, cached by `cache_key` and the `edition` of `tables`."""
        cache_folder = self._memo()
        edition = self.edition(tables)
        return get_or_compute(
            cache_folder if edition else cache_folder.unused(),
            [cache_key, edition],
            compute,
        )

    def choice(self, calcs_df: DataFrame) -> Lookup:
        """Materialize and size the selected calculations as a lookup for pruning value reads."""
        selection = Lookup.pushed_down(calcs_df, "calc_id")
        return selection if self._broadcast else replace(selection, is_small=False)

    def stored_choice(
        self,
        cache_key: Any,
        tables: Sequence[str],
        select_calcs: Callable[[], DataFrame],
    ) -> Lookup:
        """Like `choice`, but cached via `remembered` so later reports need no Spark job for it."""

        def write_selection(folder: Folder) -> dict[str, Any]:
            df, observation = observe_metrics(select_calcs(), **SIZE_AGGREGATES)
            path = (folder / "calcs").path
            keys = collect_keys(materialize_as_parquet(df, path), "calc_id")
            return {
                "path": path,
                "schema": df.schema.jsonValue(),
                "keys": keys,
                "size": observation.get,
            }

        metadata = self.remembered(cache_key, tables, write_selection)
        df = self.spark.read.schema(StructType.fromJson(metadata["schema"])).parquet(
            metadata["path"]
        )
        selection = StoredCalcSelection.of_known_size(
            df, "calc_id", metadata["keys"], **metadata["size"]
        )
        return replace(
            selection,
            is_small=selection.is_small and self._broadcast,
            path=metadata["path"],
        )

    def replacing(self, **tables: DataFrame) -> "Warehouse":
        """Return a copy of this source with the given tables, such as sheets, overridden."""
        clone = copy.copy(self)
        clone._given = self._given | {
            name: enforce_schema(df, name) for name, df in tables.items()
        }
        clone._small = {
            name: is_small
            for name, is_small in self._small.items()
            if name not in tables
        }
        clone._dictionary = None if "dict_entries" in tables else self._dictionary
        return clone

    def with_values(self, folder: str) -> "Warehouse":
        """Return a copy that reads the values written to `folder` by the archive or repair job."""
        published = Editions(Folder(self.spark, folder)).current()
        if published is None:
            raise NoPublishedOutputError(f"there are no finished values in {folder}")
        if published.notes.get("calcs") != self.edition(["calcs"]):
            log.warning(
                "the catalogue has changed since %s was written; values may lack",
                folder,
            )
        clone = copy.copy(self)
        clone._forget()
        table_names = VALUE_TABLES.values()
        stores = (
            CalcStore(published.folder / name, SCHEMAS[name]) for name in table_names
        )
        clone._value_stores = dict(zip(table_names, stores))
        clone._given = {
            name: df for name, df in self._given.items() if name not in table_names
        }
        return clone

    def _forget(self) -> None:
        """Clear the cached tables, broadcast decisions and dictionary entries."""
        self._opened: dict[str, DataFrame] = {}
        self._small: dict[str, bool] = {}
        self._dictionary: list[Row] | None = None

    def _memo(self) -> Folder:
        return Folder(self.spark, get_shared_folder(self.spark)) / "choices"

    def _store(self, name: str) -> CalcStore | None:
        return self._value_stores.get(name)

    def _pruned(self, store: CalcStore, calcs: Lookup) -> DataFrame:
        if not isinstance(calcs, StoredCalcSelection):
            return store.read(store.buckets_of(calcs.rows))
        cache_key = [calcs.path, sorted(store.index().inputFiles())]
        return store.read(
            get_or_compute(
                self._memo(), cache_key, lambda _: store.buckets_of(calcs.rows)
            )
        )

    def _pruned_by_file(self, store: CalcStore, calcs: Lookup) -> DataFrame:
        index = FileIndex(
            store, self._memo() / f"files-{json_digest(store.folder.path)}"
        )
        if len(index.stamps) < 2:
            return store.read()
        if not isinstance(calcs, StoredCalcSelection):
            return index.read(index.files_of(calcs.rows))
        cache_key = [calcs.path, index.stamps]
        return index.read(
            get_or_compute(
                self._memo(), cache_key, lambda _: index.files_of(calcs.rows)
            )
        )

    def _read(self, name: str) -> DataFrame:
        raise SourceError(f"the source has no table {name}")

    def _read_chosen(
        self, name: str, calcs: Lookup, structure_types: DataFrame | None
    ) -> DataFrame:
        return self.table(name)

    def _fits_broadcast(self, name: str) -> bool:
        return fits_broadcast(self.table(name))


class ParquetWarehouse(Warehouse):
    """Tables in one folder, stored as `<table>.parquet` or as the snapshot job's `<table>/`.

    Calculation selections are cached across the application's reports until a catalogue file
    changes. If a `choices` folder is given, the cache persists there across applications.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        *,
        broadcast: bool = True,
        choices: str | None = None,
    ):
        super().__init__(spark, broadcast=broadcast)
        self._folder = Folder(spark, folder)
        self._choices = choices
        self._stamps: dict[str, str] = {}

    def has_delivery(self, name: str) -> bool:
        return super().has_delivery(name) or (self._folder / f"{name}.parquet").exists()

    def verified_table(self, name: str) -> DataFrame:
        if name not in self._given and not (store := self._store(name)).has_index():
            with reading(name, store.folder.path):
                enforce_schema(self.spark.read.parquet(store.folder.path), name)
        return self.table(name)

    def pivoted(self, name: str, calcs: Lookup | None = None) -> DataFrame | None:
        published = Editions(self._folder / PIVOTED_TABLES[name]).current()
        if published is None or published.notes["basis"] != self.pivot_basis(name):
            return None
        store = CalcStore(
            published.folder, StructType.fromJson(published.notes["schema"])
        )
        return store.read() if calcs is None else self._pruned(store, calcs)

    def in_shards(self, name: str) -> "ParquetWarehouse":
        """Return a copy that reads the value table `name` through `CalcStore.in_shards`."""
        clone = copy.copy(self)
        clone._given = self._given | {name: self._store(name).in_shards()}
        return clone

    def pivot_basis(self, name: str) -> list[str]:
        """Return the relative paths of the stored tables used to pivot the value table `name`."""
        stored_tables = (
            table for table in (name, "dict_entries") if table not in self._given
        )
        root = (self._folder / "").path
        return [
            self._store(table).folder.path.removeprefix(root) for table in stored_tables
        ]

    def refresh(self, tables: Sequence[str]) -> None:
        table_folders = {
            name: self._store(name).folder for name in tables if name not in self._given
        }
        fingerprints = self._stamps | {
            name: json_digest(folder.listing())
            for name, folder in table_folders.items()
        }
        if fingerprints != self._stamps:
            self._forget()
            self._stamps = fingerprints

    def edition(self, tables: Sequence[str]) -> str:
        self.refresh(tables)
        override_hashes = {
            name: _compute_content_hash(self._given[name])
            for name in tables
            if name in self._given
        }
        return json_digest(
            [override_hashes.get(name) or self._stamps[name] for name in tables]
        )

    def _memo(self) -> Folder:
        return Folder(self.spark, self._choices) if self._choices else super()._memo()

    def _store(self, name: str) -> CalcStore:
        return super()._store(name) or CalcStore(self._location(name), SCHEMAS[name])

    def _location(self, name: str) -> Folder:
        parquet_location = self._folder / f"{name}.parquet"
        if parquet_location.exists():
            return parquet_location
        snapshot = Editions(self._folder / name).current()
        if snapshot is None:
            raise SourceError(f"there is no table {name} in {self._folder.path}")
        return snapshot.folder

    def _fits_broadcast(self, name: str) -> bool:
        if name in self._given:
            return super()._fits_broadcast(name)
        return self._store(name).folder.size() <= BROADCAST_BYTES


Source = Warehouse | str


def open_source(spark: SparkSession, source: Source) -> Warehouse:
    """Return `source` if it is a warehouse; otherwise open it as a Parquet folder."""
    return (
        source
        if isinstance(source, Warehouse)
        else ParquetWarehouse(spark, str(source))
    )


def _compute_content_hash(df: DataFrame) -> str:
    """Compute an order-independent hash of the rows in a single Spark job."""
    observed_df, observation = observe_metrics(
        df, total="sum(cast(xxhash64(to_json(struct(*))) AS decimal(20, 0)))"
    )
    observed_df.write.save(format="noop", mode="append")
    return str(observation.get["total"])
