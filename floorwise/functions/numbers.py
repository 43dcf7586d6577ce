"""SQL expressions for parsing manually entered numbers and for aggregating and rounding them."""

# Sign, digits with optional decimal point, exponent. Spark's cast alone also accepts 'NaN' or '5d'.
NUMBER_PATTERN = r"\A *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"

DECIMAL_TYPE = "decimal(38, 15)"

# Decimal places used to report differences and percentages and to compare areas.
ROUNDING_SCALE = 6

# Finer than any measurement, but coarse enough to remove floating-point summation error.
DENOISE_SCALE = 9


def as_double(text: str) -> str:
    """Parse text as a finite double; null for decimal commas, units, 'NaN' and empty strings."""
    parsed = f"try_cast({text} AS double)"
    is_finite = f"abs({parsed}) < double('Infinity')"
    return f"if({text} RLIKE r'{NUMBER_PATTERN}' AND {is_finite}, {parsed}, NULL)"


def as_int(text: str) -> str:
    """Parse text as a 32-bit integer ('3.0' and '03' both give 3); null if it is not one."""
    parsed = f"try_cast({text} AS double)"
    is_integer = f"{text} RLIKE r'{NUMBER_PATTERN}' AND {parsed} % 1 = 0"
    return f"if({is_integer}, try_cast({parsed} AS int), NULL)"


def cast_text(text: str, data_type: str) -> str:
    """Cast text to `data_type`, which must be 'string', 'int' or 'double'."""
    return {"string": text, "int": as_int(text), "double": as_double(text)}[data_type]


def total(expr: str, where: str | None = None) -> str:
    """Sum `expr` over the rows matching `where`, returning 0 if there are no non-null values."""
    filtered = f"if({where}, {expr}, NULL)" if where else expr
    return f"coalesce(sum({filtered}), 0)"


def decimal_sum(expr: str, where: str | None = None) -> str:
    """Sum like `total`, but in decimal arithmetic so row order cannot affect later rounding.

    The result is null if a value or the sum overflows the decimal type.
    """
    filtered = f"if({where}, {expr}, NULL)" if where else expr
    exact_sum = f"coalesce(try_sum(try_cast({filtered} AS {DECIMAL_TYPE})), 0)"
    return f"if({total(f'abs({filtered})')} < 1e22, {exact_sum}, NULL)"


def round_to_hundredths(decimal_expr: str, fallback: str) -> str:
    """Round `decimal_expr` half-to-even to two places, using `fallback` if it is null."""
    return f"coalesce(double(bround({decimal_expr}, 2)), {fallback})"


def round_number(expr: str) -> str:
    """Round `expr` to `ROUNDING_SCALE` decimal places."""
    return f"round({expr}, {ROUNDING_SCALE})"


def difference(left: str, right: str) -> str:
    """Return `left` minus `right`, rounded, treating nulls as 0."""
    return round_number(f"coalesce({left}, 0) - coalesce({right}, 0)")


def percent_change(value: str, baseline: str) -> str:
    """Return the rounded percent change from `baseline` to `value`; null if `baseline` is 0."""
    return round_number(f"try_divide({value} - {baseline}, {baseline}) * 100")
