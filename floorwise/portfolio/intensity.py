"""Material intensity: structural volume per square metre of floor area."""

from pyspark.sql import DataFrame

from floorwise.catalog.current import premise_calc_lookup
from floorwise.catalog.models import OBJECT_STAGE_KEY
from floorwise.functions import aliased_columns
from floorwise.functions.numbers import total
from floorwise.functions.text import fill_missing_text
from floorwise.operators.lookup import Lookup
from floorwise.premises.areas import building_areas
from floorwise.premises.parts import PremiseValues
from floorwise.sources.warehouse import Warehouse
from floorwise.volumes.extract import StructuralExtract


def compute_material_intensity(source: Warehouse) -> DataFrame:
    """Compute each material's volume per unit of saleable and gross area, by object and stage.

    The areas come from the premise model of the same stage and are null if there is no such model.
    """
    extract = StructuralExtract.of(source)
    volumes_df = (
        extract.elements("material", "volume")
        .groupBy(
            *OBJECT_STAGE_KEY, *aliased_columns(material=fill_missing_text("material"))
        )
        .agg(*aliased_columns(volume=total("volume")))
    )
    calc_lookup = premise_calc_lookup(source)
    areas_df = calc_lookup.attach(building_areas(PremiseValues.of(source, calc_lookup)))
    ratio_columns = aliased_columns(
        volume_per_saleable="try_divide(volume, saleable_area)",
        volume_per_gross="try_divide(volume, gross_area)",
    )
    return (
        Lookup(areas_df, OBJECT_STAGE_KEY, calc_lookup.is_small)
        .attach(volumes_df, "saleable_area", "gross_area", how="left")
        .select("*", *ratio_columns)
    )
