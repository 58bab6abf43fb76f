"""Fixed code lists of the electricity market data.

These are small, closed vocabularies, so they are used as literal map
expressions (no join) or as tiny broadcast tables.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Production (PSR) type codes and their short names, in code order.
PSR_TYPES = [
    ("A03", "Mixed"), ("A04", "Gen"), ("A05", "Load"), ("B01", "Bio"), ("B02", "CoalBrown"),
    ("B03", "CoalGas"), ("B04", "Gas"), ("B05", "CoalHard"), ("B06", "Oil"), ("B07", "OilShale"),
    ("B08", "Peat"), ("B09", "Geo"), ("B10", "HydroPS"), ("B11", "HydroRoR"), ("B12", "HydroRes"),
    ("B13", "Marine"), ("B14", "Nuclear"), ("B15", "OtherRenew"), ("B16", "Solar"), ("B17", "Waste"),
    ("B18", "WindOff"), ("B19", "WindOn"), ("B20", "Other"), ("B21", "LinkAC"), ("B22", "LinkDC"),
    ("B23", "Substation"), ("B24", "Transformer"),
]

# Area roles that may appear as tags in an area description.
AREA_TAGS = ["BZN", "BZA", "CTA", "MBA", "IBA", "IPA", "LFA", "LFB", "REG", "SCA", "SNA"]

# Document and process types the jobs request: (document type, process type).
REQUEST_PAIRS = [("A75", "A16"), ("A68", "A33"), ("A71", "A33"), ("A65", "A01"), ("A65", "A16")]


def literal_map(pairs) -> Column:
    return F.create_map(*[F.lit(x) for kv in pairs for x in kv])


def psr_short_name(code: Column) -> Column:
    """Short name of a production type code; unknown or NULL gives NULL."""
    return F.try_element_at(literal_map(PSR_TYPES), F.trim(code))
