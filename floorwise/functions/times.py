"""UTC date expressions that are independent of the session time zone."""

SECONDS_PER_DAY = 86_400


def utc_day(moment: str) -> str:
    """Return the UTC date of a timestamp."""
    return (
        f"date_from_unix_date(int(floor(unix_seconds({moment}) / {SECONDS_PER_DAY})))"
    )


def utc_month(moment: str) -> str:
    """Truncate a timestamp to the first day of its UTC month."""
    return f"trunc({utc_day(moment)}, 'month')"
