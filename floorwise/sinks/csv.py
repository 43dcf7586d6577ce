"""Writers for semicolon-delimited CSV."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floorwise.functions import quoted
from floorwise.functions.numbers import DENOISE_SCALE
from floorwise.functions.text import folder_name
from floorwise.operators.lookup import Lookup
from floorwise.session import run_concurrently
from floorwise.sinks.editions import Editions
from floorwise.sinks.folder import Folder
from floorwise.sources.csv import CSV_OPTIONS

# Cells may contain line breaks, so files are not splittable; this limits the rows per read task.
ROWS_PER_FILE = 1_000_000

GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "THREE"}


def write_csv(
    frame: DataFrame, path: str, split_by: Sequence[str] = (), *, gzipped: bool = False
) -> None:
    """Write `frame` as CSV to a new folder, partitioned by the `split_by` columns.

    Nulls are written as empty cells and empty strings as `""`. The `split_by` columns stay in the
    files because partition folder names are sanitized when a value isn't valid in a path.
    """
    partition_cols = {
        f"by_{column}": F.expr(folder_name(column)) for column in split_by
    }
    if partition_cols:
        frame = frame.withColumns(partition_cols).hint("rebalance", *partition_cols)
    writer = frame.write.options(**CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE)
    writer.options(**GZIP_OPTIONS if gzipped else {}).partitionBy(*partition_cols).csv(
        path, lineSep="\n"
    )


def write_csv_tables(headings: Lookup, rows: DataFrame, path: str) -> None:
    """Write any number of tables with different schemas to `path`/table=NAME in one pass.

    `headings` (keyed by `table`) and `rows` both have a `table` name and a string array, `cells`.
    Spark's CSV writer requires a single schema, so lines are formatted here in the same dialect
    and written as text. A large table is distributed across several tasks, each writing one file
    that starts with the header; an empty table gets a header-only file. `rows` is read twice.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_files = F.expr(
        f"least(greatest(ceil(count / {ROWS_PER_FILE}), 1), {num_partitions})"
    )
    headers_with_counts = headings.rows.join(
        rows.groupBy("table").count(), "table", "left"
    )
    table_lookup = headings.with_rows(
        headers_with_counts.withColumn("files", num_files)
    )
    header_rows = table_lookup.rows.selectExpr(
        "table", "false AS is_row", "cells", "explode(sequence(1L, files)) AS file"
    )
    data_rows = table_lookup.attach(rows, "files").selectExpr(
        "table", "true", "cells", "1 + pmod(xxhash64(cells), files)"
    )
    lines = (
        header_rows.union(data_rows)
        .repartitionById(
            num_partitions, F.expr(f"int(pmod(hash(table) + file, {num_partitions}))")
        )
        .sortWithinPartitions("table", "is_row", "cells")
        .select(
            "table",
            F.array_join(F.transform("cells", _quote_csv_cell), CSV_OPTIONS["sep"], ""),
        )
    )
    lines.write.option("maxRecordsPerFile", 0).partitionBy("table").text(path)


def _quote_csv_cell(text: Column) -> Column:
    quoted_text = F.concat(
        F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"')
    )
    return F.when(text.rlike(r'\A\z|[;"\r\n]'), quoted_text).otherwise(text)


def publish_csv(
    editions: Editions,
    tables: Mapping[str, DataFrame],
    split_by: Mapping[str, Sequence[str]] | None = None,
) -> Folder:
    """Publish `tables` as human-readable CSV in one new edition and return its folder."""
    with editions.publish() as edition:

        def write_table(name: str) -> None:
            path = (edition.folder / name).path
            write_csv(_round_floats(tables[name]), path, (split_by or {}).get(name, ()))

        run_concurrently(edition.folder.spark, write_table, tables)
    return edition.folder


def _round_floats(table: DataFrame) -> DataFrame:
    """Round double columns to remove floating-point noise, e.g. 5.859999999999999 to 5.86."""
    double_cols = [name for name, dtype in table.dtypes if dtype == "double"]
    return table.withColumns(
        {name: F.round(quoted(name), DENOISE_SCALE) for name in double_cols}
    )
