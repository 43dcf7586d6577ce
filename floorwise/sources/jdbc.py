"""JDBC source that reads tables directly from the building information (BIM) database."""

import logging
import math
import re
from collections.abc import Iterable, Mapping, Sequence
from functools import partial
from itertools import batched, pairwise
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorwise.errors import reading
from floorwise.operators.lookup import Lookup, collect_keys
from floorwise.session import run_concurrently, new_scratch_folder
from floorwise.sources.normalized import (
    ELEMENT_ID,
    RECOGNITION_TABLE,
    SECTION_ID,
    build_source_table,
)
from floorwise.sources.schemas import SCHEMAS, enforce_schema
from floorwise.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Reads are range-partitioned on the first of these columns that the table has.
PARTITION_COLUMNS = (
    "value_id",
    ELEMENT_ID,
    "calc_id",
    "model_version_id",
    "model_id",
    "floor_id",
    "section_id",
    SECTION_ID,
)

# Ids sampled per range partition; enough to size it to within a few percent.
ID_SAMPLE_SIZE = 1_000

# Maximum calculation ids per SQL statement, and per batch of statements planned together.
IDS_PER_STATEMENT = 1_000
IDS_PER_WAVE = 200_000

# Databases escape these characters differently, so strings containing them are never put in SQL.
UNQUOTABLE_PATTERN = r"['\\\x00]"

MATCH_ALL_PREDICATE = "1 = 1"


class JdbcWarehouse(Warehouse):
    """A warehouse backed by a JDBC database.

    `options` are passed to Spark's JDBC reader and include the credentials. A `normalized` database
    has the layout of `sources.normalized` instead of the source tables themselves. `relations` maps
    an expected table name to the database's own table, view or parenthesised query, and `titles`
    maps its parameter titles to codes where they differ from those in `sources.titles`.

    Filters on the selected calculations, however many, and on the requested structure types are
    pushed down to the database. Matching rows are split at quantiles into about `connections`
    equally sized range partitions. Spark adds its own predicate pushdown and column pruning.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        options: Mapping[str, str] | None = None,
        *,
        normalized: bool = False,
        relations: Mapping[str, str] | None = None,
        titles: Mapping[str, str] | None = None,
        connections: int = 32,
    ):
        super().__init__(spark)
        self._url = url
        self._options = {"fetchsize": "10000", **(options or {})}
        self._normalized = normalized
        self._relations = dict(relations or {})
        self._titles = dict(titles or {})
        self._connections = connections

    def _read(
        self, name: str, conditions: Sequence[str] = (MATCH_ALL_PREDICATE,)
    ) -> DataFrame:
        read = partial(self._rows, conditions=conditions)
        return (
            build_source_table(name, read, self._titles)
            if self._normalized
            else enforce_schema(read(name), name)
        )

    def _read_chosen(
        self, name: str, calcs: Lookup, types: DataFrame | None
    ) -> DataFrame:
        ids = calcs.rows.select("calc_id").distinct()
        num_ids, num_unquotable = ids.agg(
            F.count("*"), F.count_if(ids.calc_id.rlike(UNQUOTABLE_PATTERN))
        ).first()
        if num_unquotable:
            log.warning(
                "%d calculation ids cannot be sent, so %s is read whole",
                num_unquotable,
                name,
            )
            return self.table(name)
        type_names = None if types is None else collect_keys(types, "sk_name")
        types_sql = (
            _to_sql_list(type_names)
            if type_names and all(map(_is_quotable, type_names))
            else None
        )

        def read_batch(batch: Iterable[str]) -> DataFrame:
            id_lists = map(_to_sql_list, batched(batch, IDS_PER_STATEMENT))
            return self._read(
                name,
                [self._wanted(id_list, types_sql) for id_list in id_lists] or ["1 = 0"],
            )

        calc_ids = (row.calc_id for row in ids.toLocalIterator())
        if num_ids <= IDS_PER_WAVE:
            return read_batch(calc_ids)
        # Planning this many statements would strain the driver, so stage each batch to Parquet.
        staging_path = new_scratch_folder(self.spark, name)
        for batch in batched(calc_ids, IDS_PER_WAVE):
            read_batch(batch).write.parquet(staging_path, mode="append")
        return self.spark.read.schema(SCHEMAS[name]).parquet(staging_path)

    def _wanted(self, calcs: str, types: str | None) -> str:
        """Build the value-row predicate from SQL lists of calculation ids and structure types."""
        calc_filter = f"calc_id IN {calcs}"
        if types is None:
            return calc_filter
        if self._normalized:
            element_col = ELEMENT_ID
            table = RECOGNITION_TABLE
            type_filter = f"value IN {types}"
        else:
            element_col, table = "element_id", "volume_values"
            type_filter = f"param_family = 'recognition' AND param_value IN {types}"
        subquery = f"SELECT {element_col} FROM {self._relation(table)} WHERE {calc_filter} AND {type_filter}"
        return f"{calc_filter} AND {element_col} IN ({subquery})"

    def _relation(self, name: str) -> str:
        relation = self._relations.get(name, name)
        return f"{relation} relation" if relation.startswith("(") else relation

    def _rows(self, name: str, conditions: Sequence[str]) -> DataFrame:
        """Read the rows of a database table that match any of the disjoint `conditions`."""
        relation = self._relation(name)
        with reading(name, "the database"):
            columns = self._load(relation).columns
            partition_col = next(
                (column for column in PARTITION_COLUMNS if column in columns), None
            )
            if partition_col is not None and self._connections > 1:
                conditions = self._balanced(relation, partition_col, conditions)
            # Randomize the order so a large calculation's statements don't share one connection.
            predicates = Random(0).sample(conditions, len(conditions))
            return self._load(relation, predicates).coalesce(2 * self._connections)

    def _balanced(
        self, relation: str, column: str, conditions: Sequence[str]
    ) -> list[str]:
        """Split conditions that exceed one connection's share of rows into ranges of `column`."""

        def count_rows(condition: str) -> int:
            count_query = (
                f"(SELECT count(*) AS found FROM {relation} WHERE {condition}) counted"
            )
            return self._load(count_query).first()[0]

        def split_condition(condition: str) -> list[str]:
            parts = math.ceil(
                row_counts[condition]
                * self._connections
                / max(sum(row_counts.values()), 1)
            )
            if parts < 2:
                return [condition]
            source_sql = f"{relation} WHERE {condition} AND {column} IS NOT NULL"
            bounds = self._quantiles(
                source_sql,
                column,
                parts,
                parts * ID_SAMPLE_SIZE / row_counts[condition],
            )
            return [
                f"{condition} AND ({predicate})"
                for predicate in _build_range_predicates(column, bounds)
            ]

        row_counts = dict(
            zip(conditions, run_concurrently(self.spark, count_rows, conditions))
        )
        return [
            predicate
            for group in run_concurrently(self.spark, split_condition, conditions)
            for predicate in group
        ]

    def _quantiles(
        self, rows: str, column: str, parts: int, fraction: float
    ) -> list[str]:
        """Return SQL literals that split a sample into equal `parts`, in database sort order."""
        row_number = f"row_number() OVER (ORDER BY {column}) AS place"
        sample_query = f"(SELECT {row_number}, {column} FROM {rows} AND random() < {fraction:.20f}) sampled"
        ids = [
            value
            for _, value in sorted(self._load(sample_query).collect())
            if _is_quotable(value)
        ]
        bounds = (ids[len(ids) * part // parts] for part in range(1, parts) if ids)
        return [_to_sql_literal(bound) for bound in dict.fromkeys(bounds)]

    def _load(self, relation: str, predicates: list[str] | None = None) -> DataFrame:
        reader = self.spark.read
        return reader.jdbc(
            self._url, relation, predicates=predicates, properties=self._options
        )


def _is_quotable(value: int | str) -> bool:
    return not re.search(UNQUOTABLE_PATTERN, str(value))


def _to_sql_literal(value: int | str) -> str:
    return f"'{value}'" if isinstance(value, str) else str(value)


def _to_sql_list(values: Iterable[str]) -> str:
    return f"({', '.join(map(_to_sql_literal, values))})"


def _build_range_predicates(column: str, bounds: list[str]) -> list[str]:
    """Build range predicates that together match every row exactly once."""
    if not bounds:
        return [MATCH_ALL_PREDICATE]
    inner_ranges = [
        f"{column} >= {low} AND {column} < {high}" for low, high in pairwise(bounds)
    ]
    return [
        f"{column} < {bounds[0]} OR {column} IS NULL",
        *inner_ranges,
        f"{column} >= {bounds[-1]}",
    ]
