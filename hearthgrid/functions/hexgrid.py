"""Column expressions for H3 cell ids, cell boundaries and well-known text (WKT)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The second hex digit of a cell id is its resolution. The low-order bits store three bits per
# resolution, set to all ones for resolutions finer than the cell's own.
ID_DIGITS = 15
FINEST_RESOLUTION = 15
BITS_PER_RESOLUTION = 3
HEX_DIGITS = "0123456789abcdef"

WEATHER_RESOLUTION = 5

# Vertex coordinates have at most six decimal places, so integer microdegrees are exact.
MICRODEGREES_PER_DEGREE = 1_000_000


def cell_id_to_long(cell: Column | str) -> Column:
    """Convert a hex cell id to a long, which is cheaper to shuffle and preserves sort order."""
    return F.conv(cell, 16, 10).cast("bigint")


def long_to_cell_id(value: Column | str) -> Column:
    """Convert a long to a lowercase hex cell id."""
    return F.translate(F.lpad(F.hex(value), ID_DIGITS, "0"), "ABCDEF", "abcdef")


def parent_cell(cell: Column | str, resolution: int) -> Column:
    """Return the parent cell id at `resolution`, using string operations to avoid parsing it."""
    padding_digits, remainder_bits = divmod(
        BITS_PER_RESOLUTION * (FINEST_RESOLUTION - resolution), 4
    )
    partial_digit_pos = ID_DIGITS - padding_digits
    masked_digits = "".join(
        HEX_DIGITS[digit | (1 << remainder_bits) - 1] for digit in range(16)
    )
    return F.concat(
        F.substring(cell, 1, 1),
        F.lit(HEX_DIGITS[resolution]),
        F.substring(cell, 3, partial_digit_pos - 3),
        F.translate(F.substring(cell, partial_digit_pos, 1), HEX_DIGITS, masked_digits),
        F.lit("f" * padding_digits),
    )


def weather_cell(cell: Column | str = "h3_7") -> Column:
    """Return the id of the weather cell that contains this grid cell."""
    return parent_cell(cell, WEATHER_RESOLUTION)


def to_microdegrees(degrees: Column | str) -> Column:
    """Convert a coordinate from degrees to integer microdegrees."""
    return F.rint(F.try_multiply(degrees, F.lit(MICRODEGREES_PER_DEGREE))).cast("int")


def crosses_antimeridian(boundary: Column) -> Column:
    """Return whether the boundary spans more than 180 degrees of longitude."""
    return F.array_max(boundary["lng"]) - F.array_min(boundary["lng"]) > 180


def polygon_wkt(boundary: Column) -> Column:
    """Format a boundary as a closed WKT polygon with six decimal places."""
    vertices = F.transform(
        boundary,
        lambda vertex: F.concat_ws(
            " ",
            *(
                vertex[axis].cast("decimal(12,6)").cast("string")
                for axis in ("lng", "lat")
            ),
        ),
    )
    return F.regexp_replace(
        F.array_join(vertices, ", "), "^([^,]+).*", "POLYGON (($0, $1))"
    )
