"""Code lists and labels: the values the source systems use, stated as data."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "Unknown"

# Trip vendors as labelled in the trip fact.
VENDOR_NAMES = {1: "Creative Mobile Technologies, LLC", 2: "VeriFone Inc.", 6: "Other"}

# Payment types as labelled in the trip fact (0 and 3 both mean no charge).
PAYMENT_TYPES = {
    0: "No charge", 1: "Credit card", 2: "Cash", 3: "No charge", 4: "Dispute",
    5: "Unknown", 6: "Voided trip",
}

# Rate codes as labelled in the trip fact.
RATE_CODES = {
    1: "Standard rate", 2: "JFK", 3: "Newark", 4: "Nassau or Westchester",
    5: "Negotiated fare", 6: "Group ride", 99: "Unknown",
}

# Trip types as labelled in the trip fact.
TRIP_TYPES = {1: "Street-hail", 2: "Dispatch"}

# WMO weather interpretation codes and their descriptions.
WMO_CODES = {
    0: "Clear sky", 1: "Mainly clear", 2: "Partly cloudy", 3: "Overcast", 45: "Fog",
    48: "Depositing rime fog", 51: "Light drizzle", 53: "Moderate drizzle", 55: "Dense drizzle",
    56: "Light freezing drizzle", 57: "Dense freezing drizzle", 61: "Slight rain",
    63: "Moderate rain", 65: "Heavy rain", 66: "Light freezing rain", 67: "Heavy freezing rain",
    71: "Slight snowfall", 73: "Moderate snowfall", 75: "Heavy snowfall", 77: "Snow grains",
    80: "Slight rain showers", 81: "Moderate rain showers", 82: "Violent rain showers",
    85: "Slight snow showers", 86: "Heavy snow showers", 95: "Thunderstorm",
    96: "Thunderstorm with slight hail", 99: "Thunderstorm with heavy hail",
}

# Domains the checks and row rules accept.
VENDOR_DOMAIN = [1, 2, 6]
RATECODE_DOMAIN = [1, 2, 3, 4, 5, 6, 99]
PAYMENT_DOMAIN = [0, 1, 2, 3, 4, 5, 6]
TRIP_TYPE_DOMAIN = [1, 2]
FLAG_DOMAIN = ["Y", "N"]
BOROUGHS = ["Manhattan", "Queens", "Brooklyn", "Bronx", "Staten Island", "EWR", "Unknown", "N/A"]
SERVICE_ZONES = ["Boro Zone", "Yellow Zone", "Airports", "EWR", "N/A"]
AIRPORT_ZONES = [1, 132, 138]
UNKNOWN_ZONES = [264, 265]
ZONE_ID_RANGE = (1, 265)

# Trip fields a dispatch vendor leaves empty as a set.
DISPATCH_FIELDS = [
    "passenger_count", "ratecode_id", "payment_type", "trip_type", "store_and_fwd_flag",
    "congestion_surcharge",
]
DISPATCH_VENDOR = 6


def decode(col: Column, labels: dict, default: str = UNKNOWN) -> Column:
    """Label a code through a literal map; NULL and unlisted codes get ``default``."""
    mapping = F.create_map(*[F.lit(x) for x in chain.from_iterable(labels.items())])
    return F.coalesce(F.try_element_at(mapping, col), F.lit(default))
