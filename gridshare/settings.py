"""Study constants and assumptions: column codes, measures, rates, scenarios and counties."""

from dataclasses import dataclass

# Length of the block geoid prefix that identifies each parent geography.
STATE = 2
COUNTY = 5
TRACT = 11
BLOCK_GROUP = 12

SURVEY_KEY = ("state", "county", "tract", "block_group")
CENSUS_KEY = ("state", "county", "tract", "block")

# Maps each measure to the column codes in the published tables that are summed to compute it.
SURVEY_MEASURES = {
    "pop_total": ("b01003_001e",),
    "households_total": ("b25044_001e",),
    "median_income": ("b19013_001e",),
    "income_total": ("b19313_001e",),
    "hh_no_car_total": ("b25044_003e", "b25044_010e"),
    "pop_25_plus_total": ("b15003_001e",),
    "bachelors_plus_total": (
        "b15003_022e",
        "b15003_023e",
        "b15003_024e",
        "b15003_025e",
    ),
    "workers_16_plus_total": ("b08301_001e",),
    "drove_alone_total": ("b08301_003e",),
    "carpooled_total": ("b08301_004e",),
    "took_transit_total": ("b08301_010e",),
    "worked_from_home_total": ("b08301_021e",),
}
CENSUS_MEASURES = {
    "pop_total": ("p2_001n",),
    "pop_white_alone_total": ("p2_005n",),
}
INCOME_MEASURES = ("median_income", "income_total")

# Block-group measures that are allocated to blocks. Population comes from the census, and medians are not additive.
APPORTIONED_MEASURES = tuple(
    name for name in SURVEY_MEASURES if name not in ("pop_total", "median_income")
)

# Block measures allocated by place of residence, and those allocated by place of work.
RESIDENT_MEASURES = (
    "pop_total",
    "pop_white_alone_total",
    "households_total",
    "hh_no_car_total",
    "income_total",
    "pop_25_plus_total",
    "bachelors_plus_total",
    "workers_16_plus_total",
    "drove_alone_total",
    "carpooled_total",
    "took_transit_total",
    "worked_from_home_total",
)
JOB_MEASURES = ("jobs_total", "jobs_over_40k_total", "jobs_under_40k_total")
MEASURES = RESIDENT_MEASURES + JOB_MEASURES
HEADLINE_MEASURES = ("pop_total", "households_total", "jobs_total")


@dataclass(frozen=True)
class Rate:
    """The ratio ``part / whole``, or ``1 - part / whole`` if ``complement`` is set."""

    part: str
    whole: str
    complement: bool = False


# Rates computed per hex. Those with a _pct suffix are fractions from 0 to 1.
RATES = {
    "non_white_pct": Rate("pop_white_alone_total", "pop_total", complement=True),
    "hh_no_car_pct": Rate("hh_no_car_total", "households_total"),
    "per_capita_income": Rate("income_total", "pop_total"),
    "bachelors_plus_pct": Rate("bachelors_plus_total", "pop_25_plus_total"),
    "drove_alone_pct": Rate("drove_alone_total", "workers_16_plus_total"),
    "carpooled_pct": Rate("carpooled_total", "workers_16_plus_total"),
    "took_transit_pct": Rate("took_transit_total", "workers_16_plus_total"),
    "worked_from_home_pct": Rate("worked_from_home_total", "workers_16_plus_total"),
    "jobs_over_40k_pct": Rate("jobs_over_40k_total", "jobs_total"),
    "jobs_under_40k_pct": Rate("jobs_under_40k_total", "jobs_total"),
    "jobs_per_household": Rate("jobs_total", "households_total"),
}

# Travel scenarios, their output column prefixes, and the differences reported between them.
SCENARIO_PREFIXES = {"car": "car_", "transit": "transit_", "upgrade": "g_"}
SCENARIOS = tuple(SCENARIO_PREFIXES)
ACCESS_MEASURES = {
    "jobs_access_total": "jobs_total",
    "jobs_over_40k_access_total": "jobs_over_40k_total",
}
ACCESS_GAPS = {
    "modal_gap": ("car_jobs_access_total", "transit_jobs_access_total"),
    "modal_gap_g": ("car_jobs_access_total", "g_jobs_access_total"),
    "access_improvement": ("g_jobs_access_total", "transit_jobs_access_total"),
}

CATEGORIES = ("Residential", "Job Site", "Both", "None")
FALLBACK_LABEL = "Block Geometry Fallback"

# Regional land-use labels by category, used when the input data has no land-use dictionary.
DEFAULT_LAND_USES = {
    "Residential": (
        "Single Family Detached",
        "Single Family Attached",
        "Multifamily",
        "Manufactured Housing Park",
        "Farmstead",
        "Seasonal/Vacation",
    ),
    "Job Site": (
        "Retail and Other Commercial",
        "Office",
        "Industrial or Utility",
        "Institutional",
        "Airport or Airstrip",
        "Extractive",
    ),
    "Both": (
        "Mixed Use Residential",
        "Mixed Use Industrial",
        "Mixed Use Commercial",
    ),
    "None": (
        "Agricultural",
        "Park, Recreational, or Preserve",
        "Golf Course",
        "Major Highway",
        "Major Railway",
        "Undeveloped",
        "Open Water",
    ),
}

# State and county FIPS codes of the study area.
STUDY_COUNTIES = ("27003", "27019", "27037", "27053", "27123", "27139", "27163")

# Percent of a mixed-use building's area that is allocated to residents; the rest is allocated to jobs.
MIXED_USE_RES_PERCENT = 80

# Maximum travel time; the router drops longer trips.
MATRIX_CUTOFF_MINUTES = 30

# Minimum job count for a job-rich hex. Summed shares may fall short of a whole number by up to the tolerance.
JOB_RICH_THRESHOLD = 100.0
ROUNDING_TOLERANCE = 1e-6

# Overlaps of up to this many square metres are treated as digitizing slivers.
SLIVER_SQM = 0.01

# EPSG code of the layers' coordinate system: NAD83, UTM zone 15 north.
SRID = 26915

# Side length in metres of the square cells used as spatial join keys. Affects performance only, never results.
CELL_SIZE = 256.0


@dataclass(frozen=True)
class StudySettings:
    """Settings that vary by region or run."""

    counties: tuple[str, ...] = STUDY_COUNTIES
    mixed_use_res_percent: float = MIXED_USE_RES_PERCENT
    cell_size: float = CELL_SIZE

    def __post_init__(self) -> None:
        object.__setattr__(self, "counties", tuple(self.counties))
        if not 0 <= self.mixed_use_res_percent <= 100:
            raise ValueError(
                f"mixed_use_res_percent must be from 0 to 100, not {self.mixed_use_res_percent}"
            )
        if self.cell_size <= 0:
            raise ValueError(f"cell_size must be positive, not {self.cell_size}")


DEFAULT_SETTINGS = StudySettings()
