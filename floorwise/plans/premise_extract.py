"""The premise extract: selected calculations saved as CSV for use without the database."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from floorwise.catalog.current import (
    LATEST_VERSION,
    premise_calc_lookup,
    join_object_stage,
)
from floorwise.catalog.dictionary import dictionary_lookup
from floorwise.errors import UsageError
from floorwise.operators.lookup import BROADCAST_BYTES, Lookup
from floorwise.premises.cells import checked_parts
from floorwise.premises.flats import (
    SPECIAL_FEATURES,
    SPECIAL_FLAT_PARAMETERS,
    special_flats,
)
from floorwise.premises.parameters import FLAG_PARAMETERS
from floorwise.premises.parts import PremiseValues
from floorwise.sinks.csv import write_csv
from floorwise.sinks.editions import open_output_editions
from floorwise.sinks.folder import Folder
from floorwise.sources.csv import read_internal_csv
from floorwise.sources.warehouse import Source, Warehouse, open_source
from floorwise.splits import read_with_small_splits

CALC_COLUMNS = {
    "construction_object_id": "string",
    "stage": "string",
    "version_index": "bigint",
    "calc_id": "string",
}
VALUE_COLUMNS = {
    "value_id": "bigint",
    **CALC_COLUMNS,
    "element_id": "string",
    "param_id": "string",
    "title": "string",
    "param_value": "string",
}


@dataclass(frozen=True)
class PremiseExtract:
    """A saved extract: selected calculations in `calcs`, their values and parameter titles in `values`.

    The `values` files are gzipped, since about 90% of each line is ids repeated in nearby lines.
    """

    folder: Folder

    def calcs(self) -> Lookup:
        is_small = (self.folder / "calcs").size() <= BROADCAST_BYTES
        return Lookup(self._read("calcs", CALC_COLUMNS), ("calc_id",), is_small)

    def values(self) -> DataFrame:
        return self._read("values", VALUE_COLUMNS)

    def write(self, source: Warehouse, calcs: Lookup) -> None:
        write_csv(calcs.rows.select(*CALC_COLUMNS), (self.folder / "calcs").path)
        selected_values = calcs.attach(
            source.narrowed("premise_values", calcs), spread_by="element_id"
        )
        titles = dictionary_lookup(source, "param_id", "title")
        with_titles = titles.attach(selected_values, how="left", spread_by="element_id")
        write_csv(
            with_titles.select(*VALUE_COLUMNS),
            (self.folder / "values").path,
            gzipped=True,
        )

    def _read(self, name: str, columns: dict[str, str]) -> DataFrame:
        schema = ", ".join(
            f"{column} {data_type}" for column, data_type in columns.items()
        )
        path = (self.folder / name).path
        return read_with_small_splits(
            self.folder.spark, lambda session: read_internal_csv(session, path, schema)
        )


def get_or_create_extract(
    spark: SparkSession,
    source: Source,
    folder: str | None,
    objects: Sequence[str] | None,
    stage: str | None,
    version: int,
) -> PremiseExtract:
    """Return the published extract in `folder` if it matches the request, otherwise create one."""
    editions = open_output_editions(spark, folder, "premise-extract")
    object_ids = None if objects is None else sorted(set(objects))
    request = {"objects": object_ids, "stage": stage, "version": version}
    edition = editions.current()
    if edition is None or edition.notes != request:
        source = open_source(spark, source)
        with editions.publish(**request) as edition:
            PremiseExtract(edition.folder).write(
                source, premise_calc_lookup(source, **request)
            )
    return PremiseExtract(edition.folder)


def premise_extract_job(
    spark: SparkSession,
    source: Source,
    *,
    objects: Sequence[str] | None = None,
    stage: str | None = None,
    version: int = LATEST_VERSION,
    folder: str | None = None,
) -> DataFrame:
    """Save the values of the selected premise calculations as CSV and read them back.

    A published extract of the same objects, stage and version is reused without reading the source.
    """
    return get_or_create_extract(
        spark, source, folder, objects, stage, version
    ).values()


def special_flats_job(
    spark: SparkSession,
    source: Source,
    *,
    objects: Sequence[str] | None = None,
    stage: str | None = None,
    version: int = LATEST_VERSION,
    folder: str | None = None,
    sale_rooms: int = 1,
    features: Sequence[str] = SPECIAL_FEATURES,
    strict: bool = False,
) -> DataFrame:
    """Find the flats with any of the flags in `features`, such as a terrace or a second level.

    Reads the premise extract in `folder`, creating it first if needed. Duplicate cells are logged,
    or raise an error if `strict` is set.
    """
    if not features or not set(features) <= set(FLAG_PARAMETERS):
        raise UsageError(
            f"choose one or more features from {', '.join(FLAG_PARAMETERS)}"
        )
    source = open_source(spark, source)
    extract = get_or_create_extract(spark, source, folder, objects, stage, version)
    values = PremiseValues(source, extract.values())
    parts = checked_parts(values, *SPECIAL_FLAT_PARAMETERS, *features, strict=strict)
    return join_object_stage(
        extract.calcs(), special_flats(parts, sale_rooms, features)
    ).drop("calc_id")
