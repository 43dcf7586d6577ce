"""Reports on the windows of flats and their compass orientation."""

from pyspark.sql import DataFrame

from floorwise.functions import aliased_columns
from floorwise.functions.text import concat_with_repeats
from floorwise.operators.pivot import ELEMENT_KEY
from floorwise.premises.parts import Premises

WINDOW_PARAMETERS = (
    "room_no_to",
    "part_no_to",
    "room_no_from",
    "part_no_from",
    "orientation",
)

# Part numbers of flats contain the letter 'Ж'. Curtain walls have a different `destination`.
IS_FLAT_WINDOW = "destination = 'Окно' AND (contains(part_no_to, 'Ж') OR contains(part_no_from, 'Ж'))"


def flat_windows(premises: Premises) -> DataFrame:
    """Return windows with a flat on either side, including both adjoining rooms and orientation."""
    windows_df = premises.parts("destination", *WINDOW_PARAMETERS).where(IS_FLAT_WINDOW)
    return windows_df.select(*ELEMENT_KEY, *WINDOW_PARAMETERS)


def window_orientation(premises: Premises) -> DataFrame:
    """Return each flat's window directions: the full list, the distinct list and the distinct count.

    A window is assigned to the flat in `room_no_from`. A corner window lists two directions.
    """
    return (
        flat_windows(premises)
        .where("room_no_from IS NOT NULL")
        .selectExpr(
            "calc_id", "room_no_from room_no", "explode(split(orientation, ',')) side"
        )
        .groupBy("calc_id", "room_no", "side")
        .count()
        .groupBy("calc_id", "room_no")
        .agg(
            *aliased_columns(
                sides=concat_with_repeats("side", "count"),
                unique_sides=concat_with_repeats("side", "1"),
                side_count="int(count(*))",
            )
        )
    )
