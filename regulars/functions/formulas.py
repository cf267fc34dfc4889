"""Numeric SQL expression builders for `selectExpr`, `where` and `F.expr`.

Feature tables are wide and repeat the same formula over many columns. A SQL string is easy to
read and is sent to Spark in a single call, rather than one call per operator.
"""

from collections.abc import Iterable


def double(value: float) -> str:
    """Format a finite number as a SQL double literal that round-trips exactly."""
    return f"({float(value)!r}D)"


def is_finite(value: str) -> str:
    """Build a predicate that is false for NaN and infinities; Spark sorts NaN above infinity."""
    return f"(abs({value}) < double('inf'))"


def finite_or_null(value: str) -> str:
    """Build SQL that replaces NaN and infinities with null."""
    return f"if({is_finite(value)}, {value}, NULL)"


def round_to_hundredths(value: str) -> str:
    """Build SQL equivalent to `bround(value, 2)`.

    Falls back to the slow decimal arithmetic of `bround` only near ties and for very large values.
    """
    scaled = f"(({value}) * 100D)"
    use_fast_path = f"abs({scaled}) < 1e11D AND abs({scaled} - rint({scaled})) < 0.499D"
    # Adding 0 normalises -0.0 to 0.0.
    return f"if({use_fast_path}, rint({scaled}) / 100D + 0D, bround({value}, 2))"


def ratio_or_zero(numerator: str, denominator: str) -> str:
    """Build SQL for a division that returns 0 for a zero denominator or a null operand."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def squared_distance(left: Iterable[str], right: Iterable[str]) -> str:
    """Build SQL for the squared Euclidean distance between two points, given their coordinates."""
    terms = (f"({a} - {b}) * ({a} - {b})" for a, b in zip(left, right, strict=True))
    return f"({' + '.join(terms)})"


def uniform_draw(seed: int, *keys: str) -> str:
    """Build SQL for a uniform sample in the open interval (0, 1), determined by seed and keys.

    Unlike `rand`, the result is stable across input partitioning and task retries.
    """
    hash_bits = f"shiftrightunsigned(xxhash64({', '.join(keys)}, {seed}), 12)"
    return f"(({hash_bits} + 0.5D) / {double(2**52)})"


def normal_draw(seed: int, *keys: str) -> str:
    """Build SQL for a standard normal sample determined by seed and keys (Box-Muller transform)."""
    radius = uniform_draw(seed, *keys, "'radius'")
    angle = uniform_draw(seed, *keys, "'angle'")
    return f"(sqrt(-2 * ln({radius})) * cos(2 * pi() * {angle}))"
