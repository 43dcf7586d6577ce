"""SQL string expressions for level names, delimited lists and folder names."""

# Report placeholders for missing text and for a level name with no floor title.
MISSING_LABEL = "Не заполнено"
NO_FLOOR = "NaN"

# Matches the floor title in a level name such as 'Этаж -02 (отм. -7.200)'.
FLOOR_TITLE_PATTERN = r"Этаж\p{IsWhite_Space}-?[0-9]+"

FOLDER_NAME_LENGTH = 50


def floor_title(label: str) -> str:
    """Extract the floor title from a free-text level name, or `NO_FLOOR` if there is no match."""
    return f"coalesce(regexp_substr({label}, r'{FLOOR_TITLE_PATTERN}'), '{NO_FLOOR}')"


def fill_missing_text(text: str) -> str:
    """Replace null text with `MISSING_LABEL`."""
    return f"coalesce({text}, '{MISSING_LABEL}')"


def contains_ignore_case(text: str, word: str) -> str:
    """Check whether the text contains `word`, ignoring case. `word` must contain only letters."""
    return f"({text} RLIKE '(?iu){word}')"


def split_and_trim(text: str, separator: str) -> str:
    """Split a delimited string and trim each element, keeping empty elements."""
    return f"transform(split({text}, '{separator}'), piece -> trim(piece))"


def concat_with_repeats(item: str, repeat_count: str) -> str:
    """Aggregate items into a sorted, comma-separated string, repeating each `repeat_count` times.

    Using pre-counted items bounds the collected list by the number of distinct items.
    """
    item_counts = (
        f"sort_array(collect_list(struct({item} AS item, {repeat_count} AS copies)))"
    )
    repeated_items = f"transform({item_counts}, one -> repeat(concat(',', string(one.item)), int(one.copies)))"
    return f"substring(array_join({repeated_items}, ''), 2)"


def folder_name(name: str) -> str:
    """Sanitize a name so that it is a valid folder name on any file system.

    Modified names get a hash suffix, so that 'a/b' and 'a<b' do not collide.
    """
    sanitized = f"regexp_replace({name}, r'[^\\p{{L}}\\p{{N}} _()-]', '_')"
    truncated = f"trim(left({sanitized}, {FOLDER_NAME_LENGTH}))"
    with_hash_suffix = f"concat('(', {truncated}, ')-', left(md5({name}), 8))"
    return f"if({truncated} = {name} AND {name} RLIKE r'^[^_]', {name}, {with_hash_suffix})"
