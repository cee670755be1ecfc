"""Names of the feeds, their measures, and the listed cities.

Raw energy measures are named ``<Stem>_MWh_Originalaufloesungen``; the staged
name of a measure is its stem in lower case (prices rename one zone).
"""

from __future__ import annotations

from dataclasses import dataclass

RAW_SUFFIX = "_MWh_Originalaufloesungen"


@dataclass(frozen=True)
class EnergyFeed:
    table: str            # raw table and landing folder name
    stems: tuple          # raw measure stems in column order
    step_seconds: int     # spacing of interval starts
    wide_prefix: str      # prefix of the feed's columns in the wide table
    renames: tuple = ()   # (stem, staged name) pairs that differ from stem.lower()

    @property
    def raw_columns(self) -> list[str]:
        return [f"{s}{RAW_SUFFIX}" for s in self.stems]

    @property
    def staged_names(self) -> list[str]:
        renamed = dict(self.renames)
        return [renamed.get(s, s.lower()) for s in self.stems]


CONSUMPTION = EnergyFeed(
    "actual_consumption",
    ("Netzlast", "Netzlast_inkl_Pumpspeicher", "Residuallast"),
    900, "energy__actual_consumption_")

GENERATION = EnergyFeed(
    "actual_energy_generation",
    ("Biomasse", "Wasserkraft", "Wind_Offshore", "Wind_Onshore", "Photovoltaik",
     "Sonstige_Erneuerbare", "Kernenergie", "Braunkohle", "Steinkohle", "Erdgas",
     "Pumpspeicher", "Sonstige_Konventionelle"),
    900, "energy__actual_generation_")

GENERATION_FORECAST = EnergyFeed(
    "forecasted_energy_generation_day_ahead",
    ("Gesamt", "Photovoltaik_und_Wind", "Wind_Offshore", "Wind_Onshore", "Photovoltaik",
     "Sonstige"),
    900, "energy__forecast_generation_day_ahead_")

PRICES = EnergyFeed(
    "market_prices_whole_sale",
    ("Deutschland_Luxemburg", "Anrainer_DE_LU", "Belgien", "Daenemark_1", "Daenemark_2",
     "Frankreich", "Niederlande", "Norwegen_2", "Oesterreich", "Polen", "Schweden_4",
     "Schweiz", "Tschechien", "DE_AT_LU", "Italien_Nord", "Slowenien", "Ungarn"),
    3600, "market__wholesale_prices_",
    renames=(("Deutschland_Luxemburg", "de_lu"),))

ENERGY_FEEDS = (CONSUMPTION, GENERATION, GENERATION_FORECAST, PRICES)
FEEDS_BY_TABLE = {f.table: f for f in ENERGY_FEEDS}

# Generation totals, each a left-to-right sum of staged names (NULL counted as 0).
GENERATION_TOTALS = (
    ("total_wind_energy", ("wind_offshore", "wind_onshore")),
    ("total_fossil_energy", ("braunkohle", "steinkohle", "erdgas", "pumpspeicher",
                             "sonstige_konventionelle")),
    ("total_renewable_energy", ("biomasse", "wasserkraft", "wind_offshore", "wind_onshore",
                                "photovoltaik", "sonstige_erneuerbare")),
    ("total_generation", tuple(GENERATION.staged_names)),
)

MAIN_AREA = "DE-LU"

# Staged weather measures, in column order.
WEATHER_MEASURES = ("temperature_2m", "wind_speed_100m", "wind_direction_100m", "snowfall",
                    "precipitation", "solar_radiation", "direct_radiation", "diffuse_radiation")

# Listed cities in pivot column order, with their column slugs.
PIVOT_CITIES = (
    ("Rostock", "rostock"),
    ("München", "muenchen"),
    ("Freiburg im Breisgau", "freiburg_im_breisgau"),
    ("Hamburg", "hamburg"),
    ("Kiel", "kiel"),
    ("Berlin", "berlin"),
)

WEATHER_ACTUAL_PREFIX = "weather__actual_"
WEATHER_FORECAST_PREFIX = "weather__forecast_"
