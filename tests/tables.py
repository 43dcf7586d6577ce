"""Helpers for building small synthetic source tables."""

import csv
import shutil
from datetime import UTC, datetime
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from floorwise.plans.source_snapshot import source_snapshot_job
from floorwise.premises.parameters import PARAMETER_TYPES
from floorwise.sources.schemas import SCHEMAS, SHEET_SCHEMAS

# Structural parameters: code -> (family, title).
STRUCTURAL_PARAMS = {
    "sk_name": ("recognition", "Имя СК"),
    "sk_candidate": ("recognition", "Вариант СК"),
    "material": ("standard", "Материал"),
    "mark": ("standard", "Марка"),
    "thickness": ("standard", "Толщина"),
    "note": ("standard", "Примечание СВОБОДНОЕ"),
    "volume": ("calculation", "Объем"),
    "area": ("calculation", "Площадь"),
    "length": ("calculation", "Длина"),
    "mass": ("calculation", "Масса"),
    "section": ("location", "Секция"),
    "floor_label": ("location", "Этаж"),
}

# Each entry's id equals its code, except measured_thickness, which duplicates the code and title
# of thickness.
DICTIONARY_ROWS = [
    *((code, "premise", code, f"Title of {code}", None) for code in PARAMETER_TYPES),
    *(
        (code, family, code, title, None)
        for code, (family, title) in STRUCTURAL_PARAMS.items()
    ),
    ("measured_thickness", "calculation", "thickness", "Толщина", None),
    ("design", "stage", "design", "Стадия П", None),
    ("working", "stage", "working", "Стадия РД", None),
    ("tower", "section_type", "tower", "Башня >13", False),
    ("car_park", "section_type", "car_park", "Паркинг", True),
    ("typical", "floor_type", "typical", "Типовой", False),
    ("ground", "floor_type", "ground", "Первый", None),
    ("release_1", "release", "release_1", "Выпуск 1", None),
    ("release_2", "release", "release_2", "Выпуск 2", None),
]


def at(timestamp: str) -> datetime:
    """Parse an ISO timestamp as UTC."""
    return datetime.fromisoformat(timestamp).replace(tzinfo=UTC)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    rows = [tuple(row) for row in df.select(*columns or df.columns).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def read_csv_rows(path: Path) -> list[dict]:
    """Read the rows of all semicolon-delimited CSV part files that Spark wrote under `path`."""
    texts = (file.read_text(encoding="utf-8") for file in sorted(path.rglob("part-*")))
    return [
        row
        for text in texts
        for row in csv.DictReader(text.splitlines(), delimiter=";")
    ]


def write_rows(table: str, rows: list[dict], path: Path) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table])), path)


def snapshot_with_sheets(spark, source: str, folder, **options) -> str:
    source_snapshot_job(spark, source, folder=str(folder), **options)
    for sheet in SHEET_SCHEMAS:
        shutil.copy(f"{source}/{sheet}.parquet", folder)
    return str(folder)


class Tables:
    """Builder holding each source table as a list of rows; unset columns are null or defaulted."""

    def __init__(self, folder: Path):
        self.rows: dict[str, list[dict]] = {name: [] for name in SCHEMAS}
        self._folder = folder
        self._numbers = count(1)
        for entry in DICTIONARY_ROWS:
            self.add("dict_entries", *entry)

    def write(self) -> str:
        """Write the current state of the tables to a new folder and return its path."""
        folder = self._folder / f"source-{next(self._numbers)}"
        for name, rows in self.rows.items():
            write_rows(name, rows, folder / f"{name}.parquet")
        return str(folder)

    def add(self, table: str, *values, **overrides) -> None:
        self.rows[table].append(dict(zip(SCHEMAS[table].names, values)) | overrides)

    def model(
        self, model: str, kind: str, owner="o1", stage="design", **overrides
    ) -> None:
        self.add(
            "bim_models",
            model,
            owner,
            stage,
            model,
            kind,
            None,
            at("2024-01-01"),
            **overrides,
        )

    def version(
        self,
        version: str,
        model: str,
        index: int,
        upload_time="2024-01-01",
        **overrides,
    ) -> None:
        self.add(
            "model_versions",
            version,
            model,
            index,
            0,
            0,
            None,
            at(upload_time),
            **overrides,
        )

    def calc(
        self,
        calc: str,
        version: str | None,
        kind: str,
        run_time="2024-01-01",
        **overrides,
    ) -> None:
        self.add(
            "calcs", calc, version, kind, True, run_time and at(run_time), **overrides
        )

    def upload(
        self, calc: str, model: str, index: int = 1, upload_time="2024-01-01"
    ) -> None:
        """Add a version with one calculation to an existing model."""
        (kind,) = (
            row["model_type"]
            for row in self.rows["bim_models"]
            if row["model_id"] == model
        )
        self.version(f"version-{calc}", model, index, upload_time)
        self.calc(calc, f"version-{calc}", kind, upload_time)

    def current(self, calc: str, kind: str, owner="o1", stage="design") -> None:
        """Add a new model with `calc` as its current calculation, plus an object sheet row."""
        self.model(f"model-{calc}", kind, owner, stage)
        self.upload(calc, f"model-{calc}")
        stage_title = next(entry[3] for entry in DICTIONARY_ROWS if entry[0] == stage)
        self.add("object_sheet", owner, f"Object {owner}", stage_title)

    def part(self, calc="c1", element: str | None = None, **parameters) -> None:
        element = element or f"element-{next(self._numbers):05d}"
        for code, value in parameters.items():
            self.add(
                "premise_values",
                next(self._numbers),
                calc,
                element,
                code,
                _to_optional_str(value),
            )

    def flat(self, premise_no: str | None, calc="c1", **parameters) -> None:
        """Add one room of a flat."""
        defaults = {"premise_no": premise_no, "room_no": premise_no}
        self.part(calc, destination="Жилье", **defaults | parameters)

    def element(self, calc="v1", element: str | None = None, **parameters) -> None:
        element = element or f"element-{next(self._numbers):05d}"
        for code, value in parameters.items():
            family = STRUCTURAL_PARAMS.get(code, ("calculation",))[0]
            value_id = next(self._numbers)
            self.add(
                "volume_values",
                value_id,
                calc,
                element,
                family,
                code,
                _to_optional_str(value),
            )

    def building(self, owner="o1", floors: int = 3) -> None:
        """Add a tower section 'Секция 1' with typical floors numbered from 'Этаж 1'."""
        section_id = f"section-{owner}"
        self.add("object_sections", section_id, owner, "Секция 1", "tower")
        for floor in range(1, floors + 1):
            self.add(
                "section_floors",
                f"{owner}-{floor}",
                section_id,
                f"Этаж {floor}",
                "typical",
            )

    def sale(self, code: str | None, owner="o1", **overrides) -> None:
        str_values = {
            name: _to_optional_str(value)
            for name, value in ({"room_kind": "Квартира"} | overrides).items()
        }
        self.add("crm_export", owner, next(self._numbers), code, **str_values)


def _to_optional_str(value) -> str | None:
    return None if value is None else str(value)
