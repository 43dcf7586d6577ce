"""Premise report queries. Each reads all calculations in a source and returns a DataFrame."""

from pyspark.sql import DataFrame, SparkSession

from floorwise.premises import areas, flats, registers, retail, saleable, tep, windows
from floorwise.premises.parameters import NUMERIC_PARAMETERS
from floorwise.premises.parts import PremiseValues
from floorwise.sources.warehouse import Source, open_source


def _load_premise_values(spark: SparkSession, source: Source) -> PremiseValues:
    return PremiseValues.of(open_source(spark, source))


def premise_parts(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per room, window or outline, with one typed column per parameter."""
    return _load_premise_values(spark, source).all_parts()


def saleable_parts(spark: SparkSession, source: Source) -> DataFrame:
    """Return the parts of flats, retail units, storage rooms and parking spaces."""
    output_columns = (
        "premise_no",
        "name",
        "section_int",
        "floor",
        "flat_index",
        "part_area",
    )
    return saleable.saleable_parts(_load_premise_values(spark, source), *output_columns)


def saleable_lots(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per lot with all its numeric attributes."""
    return saleable.saleable_lots(
        _load_premise_values(spark, source), *NUMERIC_PARAMETERS
    )


def saleable_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Return the lot count and saleable area per sale group."""
    return saleable.saleable_totals(_load_premise_values(spark, source))


def area_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return the totals of six area measures per sale group."""
    return saleable.area_summary(_load_premise_values(spark, source))


def area_mismatch(spark: SparkSession, source: Source) -> DataFrame:
    """Return lots whose stated area is missing or differs from the sum of their part areas."""
    return saleable.area_mismatch(_load_premise_values(spark, source))


def section_storage_rooms(
    spark: SparkSession, source: Source, *, section: int = 4
) -> DataFrame:
    """Return the saleable storage rooms for the given section number."""
    return saleable.section_storage_rooms(_load_premise_values(spark, source), section)


def flat_type_matrix(spark: SparkSession, source: Source) -> DataFrame:
    """Count flats by permit type and by sales type."""
    return flats.flat_type_matrix(_load_premise_values(spark, source))


def duplex_flats(spark: SparkSession, source: Source) -> DataFrame:
    """Return flats with rooms on more than one floor."""
    return flats.duplex_flats(_load_premise_values(spark, source))


def flats_with_summer_rooms(spark: SparkSession, source: Source) -> DataFrame:
    """Return the parts of flats that have a balcony, loggia or terrace."""
    return flats.flats_with_summer_rooms(_load_premise_values(spark, source))


def summer_areas(spark: SparkSession, source: Source) -> DataFrame:
    """Return the area of each summer room type."""
    return flats.summer_areas(_load_premise_values(spark, source))


def flat_flag_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Return sales flags that are inconsistent with a flat's rooms and windows."""
    return flats.flat_flag_audit(_load_premise_values(spark, source))


def typical_floor_runs(spark: SparkSession, source: Source) -> DataFrame:
    """Return ranges of consecutive floors with the same mix of flats."""
    return flats.typical_floor_runs(_load_premise_values(spark, source))


def flat_windows(spark: SparkSession, source: Source) -> DataFrame:
    """Return the windows of flats with their adjoining rooms and orientation."""
    return windows.flat_windows(_load_premise_values(spark, source))


def window_orientation(spark: SparkSession, source: Source) -> DataFrame:
    """Return the compass directions that each flat's windows face."""
    return windows.window_orientation(_load_premise_values(spark, source))


def common_room_register(spark: SparkSession, source: Source) -> DataFrame:
    """Build the register of common rooms for the project declaration."""
    return registers.common_room_register(_load_premise_values(spark, source))


def technical_equipment(spark: SparkSession, source: Source) -> DataFrame:
    """Return the equipment of each technical room, inferred from the room name."""
    return registers.technical_equipment(_load_premise_values(spark, source))


def technical_room_register(spark: SparkSession, source: Source) -> DataFrame:
    """Build the register of technical rooms and lifts for the project declaration."""
    return registers.technical_room_register(_load_premise_values(spark, source))


def object_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return a six-line summary of saleable area and lots per calculation."""
    return areas.object_summary(_load_premise_values(spark, source))


def cost_calculator(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the sixteen inputs to the construction budget."""
    return areas.cost_calculator(_load_premise_values(spark, source))


def sfa_gfa(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the saleable and gross floor area of the house and of the car park."""
    return areas.sfa_gfa(_load_premise_values(spark, source))


def gross_floor_area(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the area within the outer walls, by section and floor."""
    return areas.gross_floor_area(_load_premise_values(spark, source))


def floor_efficiency(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the ratio of saleable to gross area for each floor."""
    return areas.floor_efficiency(_load_premise_values(spark, source))


def tep_floors_and_areas(spark: SparkSession, source: Source) -> DataFrame:
    """Compute TEP measures by section: footprint, storeys, floors and the areas of flats."""
    return tep.compute_section_measures(
        _load_premise_values(spark, source), tep.FLOORS_AND_AREAS
    ).drop("label")


def tep_flat_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Compute TEP measures by section: flat counts by number of rooms and type."""
    return tep.compute_section_measures(
        _load_premise_values(spark, source), tep.FLAT_COUNTS
    ).drop("label")


def tep_built_in_rooms(spark: SparkSession, source: Source) -> DataFrame:
    """Compute TEP measures by section: retail units, storage and bicycle rooms, parking spaces."""
    return tep.compute_section_measures(
        _load_premise_values(spark, source), tep.BUILT_IN_ROOMS
    ).drop("label")


def tep_common_rooms(spark: SparkSession, source: Source) -> DataFrame:
    """Compute TEP measures by section: common, car-park and technical rooms."""
    return tep.compute_section_measures(
        _load_premise_values(spark, source), tep.COMMON_ROOMS
    ).drop("label")


def tep_by_section(spark: SparkSession, source: Source) -> DataFrame:
    """Return all 48 TEP measures as columns, one row per section, for comparing buildings."""
    return tep.pivot_section_measures(_load_premise_values(spark, source))


def retail_levels(spark: SparkSession, source: Source) -> DataFrame:
    """Classify retail units by their share of area below or above the ground floor."""
    return retail.retail_levels(*retail.load_all_rooms(open_source(spark, source)))
