"""Domain constants used in the models, and SQL predicates on parts shared by several reports.

String comparisons are exact and case-sensitive unless a predicate specifies otherwise.
"""

from floorwise.functions.numbers import as_int
from floorwise.functions.text import contains_ignore_case


def is_in_sql(column: str, *values: str) -> str:
    """Build a SQL `IN` predicate that matches `column` against the constant `values`."""
    literals = ", ".join(f"'{value}'" for value in values)
    return f"({column} IN ({literals}))"


# Sale groups (lot types), named after the `destination` value of their parts.
FLATS, RETAIL, STORAGE, PARKING = SALE_GROUPS = (
    "Жилье",
    "Ритейл",
    "Кладовки",
    "Паркинг",
)

# Names of summer rooms.
BALCONY = "Балкон"
LOGGIA = "Лоджия"
COLD_LOGGIA = "Лоджия (холодная)"
ROOF_TERRACE = "Терраса"
GROUND_TERRACE = "Терраса на земле"

# Parameters that determine whether a part is saleable.
SALE_PARAMETERS = ("destination", "sale_type", "room_kind")

# 'МОП' marks common property; a part with a null sale type is treated as private.
IS_PRIVATE = "(sale_type IS DISTINCT FROM 'МОП')"
IS_FLAT = f"(destination = '{FLATS}' AND {IS_PRIVATE})"
IS_RETAIL = f"(destination = '{RETAIL}' AND {IS_PRIVATE})"
IS_STORAGE = f"(destination = '{STORAGE}' AND {IS_PRIVATE})"
IS_PARKING_SPACE = "(room_kind = 'Машино-место')"

# Parking spaces are identified by `room_kind`, not `destination`, so a part can match two groups.
SALE_GROUP_CONDITIONS = dict(
    zip(SALE_GROUPS, (IS_FLAT, IS_RETAIL, IS_STORAGE, IS_PARKING_SPACE))
)
IS_SALEABLE = f"({' OR '.join(SALE_GROUP_CONDITIONS.values())})"

# A saleable part without a premise number counts towards area totals but belongs to no lot.
HAS_PREMISE_NO = "(premise_no IS NOT NULL)"

# The second dot-separated segment of a premise number such as 'Ж3.5.2' is the lot's floor.
FLOOR_FROM_PREMISE_NO = as_int("split_part(premise_no, '.', 2)")

IS_COMMON_ROOM = "(room_kind = 'МОП')"
IS_TECHNICAL_KIND = "(room_kind = 'Технические помещения')"
IS_TECHNICAL_ROOM = "(destination = 'Техническое')"
IS_FLOOR_OUTLINE = "(destination = 'ГНС')"
IS_BALCONY_OR_LOGGIA = is_in_sql("name", BALCONY, LOGGIA, COLD_LOGGIA)
IS_TERRACE = is_in_sql("name", ROOF_TERRACE, GROUND_TERRACE)

# Null when `section_no` is null, so such parts match neither this predicate nor its negation.
IN_CAR_PARK = contains_ignore_case("section_no", "паркинг")
