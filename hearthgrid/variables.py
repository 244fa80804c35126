"""Keys and variable groups shared by the survey, location and weather tables."""

# Household, person and location ids are unique only within a survey, so every key includes it.
SURVEY_KEY = ["code", "year"]
HOUSEHOLD_KEY = [*SURVEY_KEY, "hhid"]
LOCATION_KEY = [*SURVEY_KEY, "loc_id"]
# Household key within a module file. The id is first: Spark sorts high-cardinality prefixes faster.
FILE_HOUSEHOLD_KEY = ["hhid", "filename"]
CELL_DAY_KEY = ["h3_5", "obs_date"]
CELL_MONTH_KEY = ["h3_5", "timestamp"]

# Maps standard variable names to the aliases used in some files.
ALIASES = {
    "code": "countrycode",
    "hhsize": "hsize",
    "weight": "weight_p",
    "subnatid1": "subnatid",
}

# A person row missing any of these cannot be price-adjusted or weighted.
REQUIRED = ["welfare", "weight", "urban"]

# Educational attainment on seven-, five- and four-level scales.
EDUCATION_SCALES = ["educat7", "educat5", "educat4"]

# Employment has two recall periods: the last week (no suffix) and the last twelve months.
RECALL_SUFFIXES = ["", "_year"]
WORK_CODES = [
    code + suffix
    for suffix in RECALL_SUFFIXES
    for code in (
        "lstatus",
        "empstat",
        "ocusec",
        "industrycat10",
        "industrycat4",
        "occup",
    )
]

BUILDING_PARTS = ["roof", "wall", "floor"]
DWELLING_CODES = ["cooksource", "internet", "ownhouse", *BUILDING_PARTS]

# Binary (0/1) indicators for utilities and durable goods.
ASSETS = [
    "electricity",
    "imp_wat_rec",
    "imp_san_rec",
    "radio",
    "tv",
    "fridge",
    "computer",
    "bcycle",
    "mcycle",
    "car",
]

# Variables that should have the same value for all members of a household.
HOUSEHOLD_LEVEL = [
    *SURVEY_KEY,
    "survname",
    "subnatid1",
    "subnatid2",
    "strata",
    "psu",
    "hhsize",
    "urban",
    *DWELLING_CODES,
    "rooms",
    *ASSETS,
    "agriland",
    "area_agriland",
]

# The monthly weather indices, in the column order of the archive.
WEATHER_INDICES = [
    "haz_t",
    "haz_tn",
    "haz_tx",
    "haz_dtr",
    "haz_tnn",
    "haz_txx",
    "haz_tx35",
    "haz_tx40",
    "haz_tr",
    "haz_r",
    "haz_r01",
    "haz_sdii",
    "haz_rx1day",
    "haz_rx5day",
    "haz_r10",
    "haz_r20",
    "haz_mrsos",
]

# Daily mean, min and max temperature, rainfall, topsoil moisture and potential evapotranspiration.
DAILY_MEASURES = ["t", "tn", "tx", "r", "mrsos", "pet"]

# In tables built from Stata files: the number of values in the row's file that failed to cast.
CAST_FAILURES = "n_cast_failures"
