"""Track structural elements across snapshots, even though element ids change in every version."""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame

from floorwise.functions import aliased_columns
from floorwise.functions.text import floor_title
from floorwise.history.steps import STEP_KEY, expand_to_step_sides
from floorwise.operators.lookup import Lookup
from floorwise.operators.pairing import match_one_to_one
from floorwise.splits import write_compact_table
from floorwise.volumes.elements import QUANTITIES

PRODUCT_COLUMNS = ("sk_name", "material", "mark")
SIZE_COLUMNS = ("thickness", *QUANTITIES)
LOCATION_COLUMNS = ("section", "floor_title")
ATTRIBUTE_COLUMNS = (*PRODUCT_COLUMNS, *SIZE_COLUMNS, *LOCATION_COLUMNS)

# A redesigned element is assumed to grow or shrink by at most this factor.
MAX_SIZE_RATIO = 1.5

# Up to this many elements per snapshot, any group sharing a match key fits in a single task.
LARGE_SNAPSHOT_THRESHOLD = 1_000_000


def _size(struct_col: str) -> str:
    return f"abs(coalesce({', '.join(f'{struct_col}.{name}' for name in QUANTITIES)}))"


# Log-scale buckets about 2% wide, so resized elements with the same match key pair in size order.
SIZE_BUCKET = f"floor(50 * log1p({_size('item')}))"

BOTH_EXIST = "old IS NOT NULL AND new IS NOT NULL"
IS_SIMILAR_SIZE = f"{_size('new')} BETWEEN {_size('old')} / {MAX_SIZE_RATIO} AND {_size('old')} * {MAX_SIZE_RATIO}"
IS_SIMILAR_OR_UNKNOWN_SIZE = f"{BOTH_EXIST} AND ({IS_SIMILAR_SIZE}) IS NOT FALSE"


def _size_band(ratio: float, offset: float) -> str:
    """Return SQL for an item's size band; each band's upper bound is `ratio` times its lower."""
    return f"floor(log({ratio}, {_size('item')}) + {offset})"


# Bands widen from pass to pass, so the closest sizes match first and one removed element cannot
# misalign the pairs of all larger ones. Band boundaries are staggered; any two sizes within
# `MAX_SIZE_RATIO` share a band in one of the last two passes.
SIZE_BANDS = (
    _size_band(1.04, 0),
    _size_band(1.12, 0.5),
    _size_band(1.4, 0.25),
    _size_band(MAX_SIZE_RATIO**2, 0),
    _size_band(MAX_SIZE_RATIO**2, 0.5),
)


class MatchRule(NamedTuple):
    """Columns and size band to match old and new elements on, and a condition to accept a pair."""

    traits: tuple[str, ...]
    condition: str
    band: str = "0"


# Rules run in descending order of confidence, each on the elements still unmatched: unchanged,
# resized, size set or cleared, product changed, moved, and resized with a new mark.
MATCH_RULES = (
    MatchRule(ATTRIBUTE_COLUMNS, BOTH_EXIST),
    *(
        MatchRule((*PRODUCT_COLUMNS, *LOCATION_COLUMNS), IS_SIMILAR_SIZE, band)
        for band in SIZE_BANDS
    ),
    MatchRule((*PRODUCT_COLUMNS, *LOCATION_COLUMNS), IS_SIMILAR_OR_UNKNOWN_SIZE),
    MatchRule((*SIZE_COLUMNS, *LOCATION_COLUMNS), IS_SIMILAR_SIZE),
    MatchRule((*PRODUCT_COLUMNS, *SIZE_COLUMNS), IS_SIMILAR_SIZE),
    *(
        MatchRule(("sk_name", "material", *LOCATION_COLUMNS), IS_SIMILAR_SIZE, band)
        for band in SIZE_BANDS[2:]
    ),
)


def element_lineage(
    snapshots: Lookup,
    elements_df: DataFrame,
    large_snapshot_threshold: int = LARGE_SNAPSHOT_THRESHOLD,
) -> DataFrame:
    """Return one row per step and element, marked 'unchanged', 'modified', 'added' or 'removed'.

    Each element in a step's two snapshots appears exactly once, as `old_element_id` or
    `new_element_id`. For modified elements, `changed_traits` lists the attributes that differ.
    """
    enriched_df = elements_df.select(
        "*", *aliased_columns(floor_title=floor_title("floor_label"))
    )
    item_expr = f"struct(element_id, {', '.join(ATTRIBUTE_COLUMNS)}) AS item"
    items_df = write_compact_table(enriched_df.selectExpr("calc_id", item_expr))
    is_large = (
        not items_df.groupBy("calc_id")
        .count()
        .where(f"count > {large_snapshot_threshold:d}")
        .isEmpty()
    )

    unmatched_df = expand_to_step_sides(snapshots, items_df, "item.element_id").where(
        "seq > 1"
    )
    matched_dfs = []
    for match_cols, condition, band in MATCH_RULES:
        pairs_df = write_compact_table(
            _match_elements(unmatched_df, match_cols, band, is_large)
        )
        matched_dfs.append(pairs_df.where(condition))
        unmatched_df = (
            pairs_df.where(f"({condition}) IS NOT TRUE")
            .selectExpr(*STEP_KEY, "stack(2, false, old, true, new) AS (is_new, item)")
            .where("item IS NOT NULL")
        )
    side_cols = aliased_columns(
        old="if(is_new, NULL, item)", new="if(is_new, item, NULL)"
    )
    return _classify_changes(
        reduce(DataFrame.union, matched_dfs, unmatched_df.select(*STEP_KEY, *side_cols))
    )


def _match_elements(
    unmatched_df: DataFrame, match_cols: tuple[str, ...], band: str, is_large: bool
) -> DataFrame:
    match_key = (
        f"struct({', '.join(f'item.{name}' for name in match_cols)}, {band} AS band)"
    )
    return match_one_to_one(
        unmatched_df, STEP_KEY, SIZE_BUCKET, large_groups=is_large, likeness=match_key
    )


def _classify_changes(pairs_df: DataFrame) -> DataFrame:
    diff_exprs = ", ".join(
        f"if(old.{name} <=> new.{name}, NULL, '{name}')" for name in ATTRIBUTE_COLUMNS
    )
    changed_attrs = f"if(old IS NULL OR new IS NULL, NULL, nullif(concat_ws(',', {diff_exprs}), ''))"
    change_type = f"""CASE WHEN old IS NULL THEN 'added'
                      WHEN new IS NULL THEN 'removed'
                      WHEN {changed_attrs} IS NULL THEN 'unchanged'
                      ELSE 'modified' END"""
    latest_attrs = {
        name: f"coalesce(new, old).{name}" for name in ("sk_name", *LOCATION_COLUMNS)
    }
    return pairs_df.select(
        *STEP_KEY,
        *aliased_columns(
            old_element_id="old.element_id",
            new_element_id="new.element_id",
            change=change_type,
            changed_traits=changed_attrs,
            **latest_attrs,
            old_volume="old.volume",
            new_volume="new.volume",
        ),
    )
