"""The parameters of a part, by dictionary code, and the type that each is read as."""

TEXT_PARAMETERS = (
    "name",
    "destination",
    "room_kind",
    "category",
    "premise_no",
    "part_no",
    "room_no",
    "section_no",
    "flat_type",
    "sale_type",
    "room_no_from",
    "room_no_to",
    "part_no_from",
    "part_no_to",
    "orientation",
    "remark",
)

INTEGER_PARAMETERS = (
    "section_int",
    "floor",
    "flat_index",
    "position",
    "rooms",
    "sale_rooms",
)

# `part_area` is the part's own; the others are stated for the whole lot on each of its parts.
AREA_PARAMETERS = (
    "part_area",
    "full_area",
    "non_summer_area",
    "summer_area",
    "living_area",
    "common_area",
    "balcony_area",
    "warm_loggia_area",
    "cold_loggia_area",
    "terrace_area",
)

SUMMER_ROOM_FLAGS = (
    "has_roof_terrace",
    "has_ground_terrace",
    "has_balcony",
    "has_cold_loggia",
    "has_warm_loggia",
)

LAYOUT_FLAGS = (
    "has_duplex",
    "has_mezzanine",
    "has_basement",
    "has_second_light",
    "has_own_entrance",
    "has_penthouse",
    "has_free_plan",
    "has_summer_kitchen",
)

FLAG_PARAMETERS = (*SUMMER_ROOM_FLAGS, *LAYOUT_FLAGS, "has_three_sides")

NUMERIC_PARAMETERS = (*INTEGER_PARAMETERS, *AREA_PARAMETERS, *FLAG_PARAMETERS)

PARAMETER_TYPES = {
    **dict.fromkeys(TEXT_PARAMETERS, "string"),
    **dict.fromkeys(INTEGER_PARAMETERS, "int"),
    **dict.fromkeys(AREA_PARAMETERS, "double"),
    **dict.fromkeys(FLAG_PARAMETERS, "int"),
}
