"""Business constants: tote profiles, report rules and catalog defaults."""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

# Default run date of the reports and of resolve_run_date.
DEFAULT_AS_OF = _dt.date(2025, 10, 6)

# Default last known day of the tote forecast.
DEFAULT_FORECAST_DAY = _dt.date(2025, 10, 1)

# Tote weight cap in grams; both tote sizes carry the same weight.
WEIGHT_CAP_G = 22_000

# Volume caps of the two tote sizes, in units of 1e-7 (0.035 and 0.062).
SMALL_VOLUME_CAP_E7 = 350_000
LARGE_VOLUME_CAP_E7 = 620_000

# Tare added to the net weight of a tote that is not shipped outside totes.
TARE_KG = "3.1"

# Manifest: a tote whose volume is at most this is a small tote.
SMALL_TOTE_VOLUME = "0.035"

# Delivery modes whose totes are always large.
LARGE_TOTE_MODES = ("CDC KK", "CDC NR")

# Route number prefixes whose totes are always large.
LARGE_TOTE_ROUTE_PREFIXES = ("7", "9", "17")

# Store type whose stores do not receive products coded 18.
ON_SHELF_TYPE = "ON SHELF"

# Catalog images used when a submission has none, and when a listing lacks one.
DEFAULT_CATALOG_IMAGE = (
    "https://images.unsplash.com/photo-1511920183353-3c9c13aaa489?auto=format&fit=crop&q=80&w=250"
)
PLACEHOLDER_CATALOG_IMAGE = "https://via.placeholder.com/300x180.png?text=Coffee"

# Catalog column limits (characters).
CATALOG_NAME_MAX = 100
CATALOG_ORIGIN_MAX = 100
CATALOG_IMAGE_MAX = 255

# Printed tote code field widths; larger values fail the job instead of being cut.
STORE_DIGITS = 5
TOTE_DIGITS = 2


@dataclass(frozen=True)
class ToteProfile:
    """Caps of one tote size. Volumes are integers in units of 1e-7."""

    code: str
    weight_cap_g: int
    volume_cap_e7: int
    units_column: str

    @property
    def volume_cap(self) -> float:
        return self.volume_cap_e7 / 10_000_000.0

    @property
    def weight_cap_kg(self) -> float:
        return self.weight_cap_g / 1000.0


SMALL = ToteProfile("1", WEIGHT_CAP_G, SMALL_VOLUME_CAP_E7, "qty_small")
LARGE = ToteProfile("2", WEIGHT_CAP_G, LARGE_VOLUME_CAP_E7, "qty_large")


def tote_profile(profile: str | ToteProfile = "1") -> ToteProfile:
    """Size '1' (the default) is the small tote; any other value the large one."""
    if isinstance(profile, ToteProfile):
        return profile
    return SMALL if str(profile) == "1" else LARGE
