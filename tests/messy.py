"""Random source tables drawn from small value ranges to produce many ties, duplicates and gaps.

All data is synthetic, and much of it is deliberately malformed.
"""

from pathlib import Path
from random import Random

from floorwise.premises.parameters import AREA_PARAMETERS, FLAG_PARAMETERS
from tests.tables import Tables, at

OBJECTS = ("o1", "o2", "o3", "o4")

# Timestamps on and near day and month boundaries.
TIMESTAMPS = (
    "2024-06-30 23:59:59.999999",
    "2024-07-01",
    "2024-07-02",
    "2024-07-02 00:00:00.000001",
    "2024-08-31 20:00",
    "2024-09-01",
    "2024-12-15",
)

INVALID_NUMBERS = (
    "",
    "NaN",
    "1,5",
    "3 м",
    "5d",
    "0x10",
    "Infinity",
    "2\n",
    "\t2",
    "1e999",
    ".",
    "٣",
)
EDGE_CASE_NUMBERS = (
    " 3 ",
    "03",
    "3.0",
    "+1",
    "1e0",
    ".5",
    "2.",
    "-0",
    "-2",
    "4294967296",
)
SECTIONS = (
    "Секция 1",
    "Секция 1",
    "Секция 2",
    "Паркинг",
    "подземный ПАРКИНГ",
    "Не заполнено",
)
LOT_NUMBERS = (
    "Ж3.3.2",
    "Ж3.3.21",
    "Ж1.1.1",
    "Ж1.2.1",
    "Ж1.03.1",
    "Р1.-1.1",
    "-1",
    "Ж1.x",
    "",
)
STRUCTURES = (
    "Стена",
    "Стена",
    "Стяжка/пол",
    "Колонна",
    "Балка",
    "стена",
    "Не заполнено",
)

PART_TEXTS = {
    "destination": ("Жилье",) * 6
    + (
        "Ритейл",
        "Кладовки",
        "Паркинг",
        "МОП",
        "Техническое",
        "ГНС",
        "Окно",
        "Окно",
        "Витраж",
    ),
    "room_kind": ("Квартира",) * 3
    + ("МОП", "Машино-место", "Технические помещения", "Управляющая компания"),
    "name": (
        *(
            "Балкон",
            "Балкон 2",
            "Лоджия",
            "Лоджия (холодная)",
            "Терраса",
            "Терраса на земле",
        ),
        *(
            "ЛЕСТНИЧНАЯ клетка",
            "Велосипедная",
            "Автостоянка",
            "Автостоянка, Автостоянка",
            "Рампа",
        ),
        *("Венткамера ИТП", "Насосная", "Электрощитовая", "Вертикальный транспорт"),
    ),
    "category": ("Паркинг", "Жилая"),
    "sale_type": ("1К", "2К", "2К", "МОП", None),
    "flat_type": ("С", "C", "1К", "1Д", "2С", "3К", "4Д", "СП", "СП", "СД", "СД"),
    "section_no": SECTIONS,
    "premise_no": LOT_NUMBERS,
    "room_no": LOT_NUMBERS,
    "room_no_from": LOT_NUMBERS[:3],
    "room_no_to": LOT_NUMBERS,
    "part_no": ("Ж1.1.1.1", "Ж1.1.1.11", "Ж1.1.1.2"),
    "part_no_from": ("Ж1.1", "ж1.1", "Р1Ж"),
    "part_no_to": ("Ж1.1", "М1.1"),
    "orientation": ("С", "Ю", "З,В", "С, Ю", "С,", "с"),
    "remark": (
        'a;"b"',
        "back\\slash\\",
        "two\nlines",
        "dos\r\nbreak",
        " padded ",
        "#",
        '"',
    ),
}
PART_NUMBERS = {
    "section_int": (1, 1, 4),
    "floor": (-2, -1, 1, 2, 3, 3, 14, 15),
    "flat_index": (1, 2),
    "position": (1, 7),
    "rooms": (0, 1, 1, 2, 3, 4),
    "sale_rooms": (1, 2),
    **dict.fromkeys(AREA_PARAMETERS, (0, 2.675, 10.125, 10.135, 12.8, 20.25)),
    **dict.fromkeys(FLAG_PARAMETERS, (0, 1, 1, 2, None)),
}
ELEMENT_TEXTS = {
    "sk_name": STRUCTURES,
    "sk_candidate": STRUCTURES,
    "material": ("Бетон B25", "Бетон В25", "Сталь"),
    "mark": ("М-1", "М-1", "М-2", "Не заполнено"),
    "note": ("текст",),
    "section": SECTIONS,
    "floor_label": (
        "Этаж 1",
        "Этаж 1 (+0.0)",
        "Ур. Этаж -1",
        "Этаж\u00a02",
        "Этаж 3",
        "этаж 1",
    ),
}
ELEMENT_NUMBERS = {
    **dict.fromkeys(("thickness", "measured_thickness"), (200, "200.0", 250)),
    **dict.fromkeys(
        ("volume", "area", "length", "mass"), (0, 0.25, 1.5, 2, "4e1", 512)
    ),
}


class RandomValueGenerator(Random):
    def text(self, choices):
        value = self.choice(choices)
        return (
            value
            if self.random() < 0.88
            else self.choice((None, None, "", f"{value} "))
        )

    def number(self, choices):
        value = self.choice(choices)
        return (
            value
            if self.random() < 0.85
            else self.choice((None, *INVALID_NUMBERS, *EDGE_CASE_NUMBERS))
        )

    def cells(self, texts: dict, numbers: dict, fill_rate: float) -> dict:
        values = {code: self.text(choices) for code, choices in texts.items()}
        values |= {code: self.number(choices) for code, choices in numbers.items()}
        values["unknown_parameter"] = "1"
        return {
            code: value for code, value in values.items() if self.random() < fill_rate
        }


def generate_messy_tables(folder: Path, seed: int) -> Tables:
    tables = Tables(folder)
    rng = RandomValueGenerator(seed)
    _add_sheets(tables, rng)
    _add_directories(tables, rng)
    _add_catalogue(tables, rng)
    _add_values(tables, rng)
    _add_sales(tables, rng)
    _add_regular_tower(tables)
    for name in ("volume_values", "crm_export", "object_sheet", "object_meta"):
        tables.rows[name] += rng.sample(tables.rows[name], len(tables.rows[name]) // 4)
    for rows in tables.rows.values():
        rng.shuffle(rows)
    _add_retail_delivery(tables, rng)
    return tables


def _add_sheets(tables: Tables, rng: RandomValueGenerator) -> None:
    for object_id in (*OBJECTS, *OBJECTS, "unknown", None):
        for stage in ("Стадия П", "Стадия РД"):
            name = rng.text(("Дом А", "Дом Б", "дом"))
            tables.add("object_sheet", object_id, name, rng.text([stage]))
    rules = (
        ("Стена", None, "Марка"),
        ("Стена", " Объем ;Площадь; Объем", "Материал,Толщина , Этаж"),
        ("Стяжка/пол", "Количество; Толщина", "Морфотип секции, Тип этажа, Толщина"),
        ("Стена", "Масса; Этаж", "Секция, Количество, Имя СК, Секция"),
        ("Колонна", "Уклон; Длина;", "Марка, Цвет"),
        ("Свая", "Длина", "Марка"),
        (None, None, None),
    )
    for row_no, rule in enumerate(rules, 1):
        tables.add("structure_sheet", row_no, *rule)


def _add_directories(tables: Tables, rng: RandomValueGenerator) -> None:
    for _ in range(6):
        release = rng.text(("release_1", "release_2", "gone"))
        tables.add("object_meta", rng.choice(OBJECTS), release)
    for number in range(24):
        section_type = rng.text(("tower", "car_park"))
        tables.add(
            "object_sections",
            f"s{number}",
            rng.choice(OBJECTS),
            rng.text(SECTIONS),
            section_type,
        )
    for number in range(120):
        title = rng.text(("Этаж 1", "Этаж -1", "Этаж 2", "Этаж 3", "NaN"))
        floor_type = rng.text(("typical", "ground"))
        tables.add(
            "section_floors",
            f"f{number}",
            f"s{rng.randrange(2, 26)}",
            title,
            floor_type,
        )


def _add_catalogue(tables: Tables, rng: RandomValueGenerator) -> None:
    for number in range(36):
        model_id = f"m{number}"
        model_type = rng.choice(("premise", "volumes") * 4 + ("coordination",))
        tables.model(
            model_id,
            model_type,
            rng.choice(OBJECTS),
            rng.choice(("design", "working") * 4 + ("design", "gone")),
            model_name=f"Model {rng.randrange(24)}",
            is_archived=rng.choice((None,) * 6 + (True, False)),
            archived_at=rng.choice((None, None, at(rng.choice(TIMESTAMPS)))),
        )
        for upload in range(rng.choice((0, 2, 3, 4, 4))):
            version_id = f"{model_id}-v{upload}"
            index = rng.randint(1, 3)
            declared_count = rng.choice((29, 30, 31))
            tables.version(
                version_id,
                model_id,
                index,
                rng.choice(TIMESTAMPS),
                elements_count=declared_count,
            )
            for run in range(rng.choice((0, 1, 1, 2, 3))):
                tables.calc(
                    f"{version_id}-c{run}",
                    rng.choice((version_id,) * 12 + (None, "gone")),
                    rng.choice((model_type,) * 8 + ("premise", "volumes")),
                    rng.choice((*TIMESTAMPS, None)),
                    recognized=rng.choice((True, False, None)),
                )
    tables.version("orphan", "gone", 1, "2025-02-01")
    for stage in ("design", "working"):
        tables.current(f"sound-{stage}", "volumes", OBJECTS[0], stage)


def _add_values(tables: Tables, rng: RandomValueGenerator) -> None:
    calcs = [(row["calc_id"], row["calc_type"]) for row in tables.rows["calcs"]]
    for calc_id, calc_type in [
        *calcs,
        ("unlisted", "premise"),
        ("unlisted", "volumes"),
    ]:
        add_element, texts, numbers = (
            (tables.part, PART_TEXTS, PART_NUMBERS)
            if calc_type == "premise"
            else (tables.element, ELEMENT_TEXTS, ELEMENT_NUMBERS)
        )
        element_count = rng.choice((0, 1, 30, 30, 30, 30, 30, 30))
        for number in range(1, element_count):
            add_element(calc_id, f"e{number}", **rng.cells(texts, numbers, 0.9))
            add_element(
                calc_id,
                f"e{number}",
                **rng.cells(texts, numbers, rng.choice((0, 0, 0.3))),
            )
        if element_count:
            add_element(
                calc_id,
                "blank",
                unknown_parameter="1",
                **dict.fromkeys(list(texts)[:1]),
            )


def _add_retail_delivery(tables: Tables, rng: RandomValueGenerator) -> None:
    """Add retail rooms whose value ids, element ids and lot numbers overlap with premise_values."""
    texts = {
        "destination": ("Ритейл",),
        "sale_type": ("Р", "Р", "МОП"),
        "premise_no": LOT_NUMBERS,
    }
    numbers = {name: PART_NUMBERS[name] for name in ("floor", "part_area")}
    calc_ids = sorted({row["calc_id"] for row in tables.rows["premise_values"]})[:4]
    for _ in range(160):
        room_key = rng.choice(calc_ids), f"e{rng.randrange(30)}"
        for code, value in rng.cells(texts, numbers, 0.9).items():
            text = None if value is None else str(value)
            tables.add(
                "retail_values",
                len(tables.rows["retail_values"]),
                *room_key,
                code,
                text,
            )


def _add_regular_tower(tables: Tables) -> None:
    """Add a tower with enough similar floors to make the one without a wall an outlier."""
    tables.current("tower", "volumes", "regular")
    tables.building("regular", floors=40)
    for floor in range(1, 41):
        name = "Стена" if floor > 1 else "Стяжка/пол"
        location = {"section": "Секция 1", "floor_label": f"Этаж {floor}"}
        tables.element("tower", sk_name=name, volume=20 + floor % 3, **location)


def _add_sales(tables: Tables, rng: RandomValueGenerator) -> None:
    texts = {
        "lot_name": (
            *(f"ЖК-{number}" for number in LOT_NUMBERS),
            "ЖК",
            "А-Б-Ж1.1.1",
            "-a\nb",
        ),
        "room_kind": (
            "Квартира",
            "Квартира",
            "Квартира",
            "Офис",
            "Кладовая",
            "Паркинг",
        ),
    }
    area_columns = (
        "total_area",
        "area_no_balcony",
        "balcony_area",
        "loggia_area",
        "terrace_area",
    )
    numbers = {
        name: PART_NUMBERS[name] for name in ("section_int", "flat_index", "rooms")
    }
    numbers |= dict.fromkeys(area_columns, PART_NUMBERS["full_area"])
    numbers["floor_no"] = (-1, 1, 2, 3, 3, None)
    for object_id in (*OBJECTS, "unknown"):
        tables.add("crm_export", object_id, 0, "title", "Заголовок")
        for _ in range(30):
            code = rng.text([f"{number:03d}" for number in range(25)])
            tables.sale(code, object_id, **rng.cells(texts, numbers, 0.95))
