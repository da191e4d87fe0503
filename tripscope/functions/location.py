"""Pickup-location expressions.

A location cell is the text ``(lat,lon)`` -- latitude first -- with each
32-bit coordinate written to a fixed number of decimals.  Spark's
``format_string`` widens the float to a double and rounds half up from the
shortest decimal form of that double, with a '.' whatever the locale, so
``40.78125`` gives ``40.7813`` and the 32-bit ``40.75015`` (really
40.7501487...) gives ``40.7501``.  A negative value that rounds to zero keeps
its sign (``-0.0000``).  Cells are grouped as text, so ``-0.0000`` and
``0.0000`` stay different cells.

``format_string`` reads its pattern anew for every row.  For common points the
same text is put together from whole numbers: a 32-bit value times a power of
ten is exact in a double, so both ways round alike.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _is_common(c: Column) -> Column:
    """A 32-bit value other than zero whose digits fit a double after scaling."""
    return (F.abs(c) < 1000) & (c != 0) & (c.cast("float").cast("double") == c.cast("double"))


def _fixed(c: Column, digits: int) -> Column:
    """Text of a common value with ``digits`` decimals."""
    scale = 10**digits
    scaled = F.floor(F.abs(c.cast("double")) * float(scale) + 0.5)
    decimals = F.substring((scaled % scale + scale).cast("string"), 2, digits)
    return F.concat(F.when(c < 0, "-").otherwise(""), F.floor(scaled / float(scale)).cast("string"), F.lit("."), decimals)


def location_cell(lat: Column | str = "pickup_lat", lon: Column | str = "pickup_lon", digits: int = 4) -> Column:
    """``(lat,lon)`` text with ``digits`` decimals; null if either side is null."""
    if digits < 0:
        raise ValueError("digits must be >= 0")
    lat, lon = _col(lat), _col(lon)
    text = F.format_string(f"(%.{digits}f,%.{digits}f)", lat, lon)
    if 1 <= digits <= 8:
        common = F.concat(F.lit("("), _fixed(lat, digits), F.lit(","), _fixed(lon, digits), F.lit(")"))
        text = F.when(_is_common(lat) & _is_common(lon), common).otherwise(text)
    return F.when(lat.isNotNull() & lon.isNotNull(), text)


def both_zero(lat: Column | str = "pickup_lat", lon: Column | str = "pickup_lon") -> Column:
    """Both coordinates equal zero (``-0.0`` equals zero)."""
    lat, lon = _col(lat), _col(lon)
    return F.coalesce((lat == 0) & (lon == 0), F.lit(False))


def one_zero(lat: Column | str = "pickup_lat", lon: Column | str = "pickup_lon") -> Column:
    """Both present and exactly one of them equals zero."""
    lat, lon = _col(lat), _col(lon)
    return F.coalesce((lat == 0) != (lon == 0), F.lit(False))


def has_location(lat: Column | str = "pickup_lat", lon: Column | str = "pickup_lon") -> Column:
    """Usable pickup point: both coordinates present and not both zero.

    There is no bounding box: swapped or impossible points are kept.
    """
    lat, lon = _col(lat), _col(lon)
    return lat.isNotNull() & lon.isNotNull() & ~((lat == 0) & (lon == 0))


def in_coordinate_range(lat: Column | str = "pickup_lat", lon: Column | str = "pickup_lon") -> Column:
    """Latitude within [-90, 90] and longitude within [-180, 180]."""
    lat, lon = _col(lat), _col(lon)
    return lat.between(-90, 90) & lon.between(-180, 180)
