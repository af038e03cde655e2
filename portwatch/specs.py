"""Declarative description of the inputs and of the warehouse tables.

One place holds, for every table, its column mapping, declared key, links
to other tables and partition column.  Builders, writers and checks all
read these specs.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Names of the seven input tables.
INPUT_TABLES = (
    "arrivals",
    "temperatures",
    "demographics",
    "port_codes",
    "country_codes",
    "state_codes",
    "visa_codes",
)

# The country whose cities are the destinations of arrivals, as spelt in the
# temperature readings, and the year whose mean temperature the warehouse keeps.
HOME_COUNTRY = "United States"
TEMPERATURE_YEAR = 2013

# Fact columns and the arrival columns they come from, in output order.
# arr_date and dep_date decode the day counts arrdate and depdate.
FACT_COLUMNS = (
    ("cic_id", "cicid"),
    ("i94_year", "i94yr"),
    ("i94_month", "i94mon"),
    ("i94_cit", "i94cit"),
    ("i94_res", "i94res"),
    ("i94_city_cd", "i94port"),
    ("arr_date", "arrdate"),
    ("dep_date", "depdate"),
    ("i94_state_cd", "i94addr"),
    ("i94_resp_age", "i94bir"),
    ("i94_visa_cd", "i94visa"),
    ("visa_post", "visapost"),
    ("us_adm_date", "dtaddto"),
    ("adm_num", "admnum"),
    ("gender", "gender"),
    ("ins_num", "insnum"),
    ("airline", "airline"),
    ("fl_num", "fltno"),
)
FACT_DATE_COLUMNS = ("arr_date", "dep_date")
FACT_NAMES = tuple(out for out, _ in FACT_COLUMNS)

# Demographic dimension columns and the demographics columns they come from.
DEMOGRAPHIC_COLUMNS = (
    ("city", "City"),
    ("state_cd", "StateCode"),
    ("median_age", "MedianAge"),
    ("male_pop", "MalePopulation"),
    ("female_pop", "FemalePopulation"),
    ("total_pop", "TotalPopulation"),
    ("foreign_born_pop", "ForeignBorn"),
    ("avg_hh_size", "AverageHouseholdSize"),
)

# Header names of the semicolon-separated demographics CSV export and the
# column names this library uses for them.
DEMOGRAPHICS_CSV_HEADERS = {
    "City": "City",
    "State": "State",
    "Median Age": "MedianAge",
    "Male Population": "MalePopulation",
    "Female Population": "FemalePopulation",
    "Total Population": "TotalPopulation",
    "Number of Veterans": "NumberOfVeterans",
    "Foreign-born": "ForeignBorn",
    "Average Household Size": "AverageHouseholdSize",
    "State Code": "StateCode",
    "Race": "Race",
    "Count": "RaceCount",
}

# Temperature columns the warehouse reads.
TEMPERATURE_COLUMNS = ("dt", "AverageTemperature", "City", "Country")

# Label prefixes that mark placeholder entries of the code lists.
PLACEHOLDER_PREFIXES = ("INVALID:", "Collapsed", "No Country Code", "No PORT Code")


@dataclass(frozen=True)
class TableSpec:
    """A warehouse table: its source, columns, declared key and layout."""

    name: str
    source: str
    columns: tuple[tuple[str, str], ...]
    key: tuple[str, ...]
    partition_by: str | None = None
    links: tuple[tuple[str, str, str, str], ...] = field(default_factory=tuple)

    @property
    def column_names(self) -> tuple[str, ...]:
        return tuple(out for out, _ in self.columns)


DIM_COUNTRY = TableSpec(
    "dim_country", "country_codes",
    (("country_cd", "country_cd"), ("country_name", "country_name")),
    key=("country_cd",),
)
DIM_CITY = TableSpec(
    "dim_city", "port_codes",
    (("city_cd", "city_cd"), ("city_name", "city_name")),
    key=("city_cd", "city_name"),
)
DIM_STATE = TableSpec(
    "dim_state", "state_codes",
    (("state_cd", "state_cd"), ("state_name", "state_name")),
    key=("state_cd",),
)
DIM_VISA = TableSpec(
    "dim_visa", "visa_codes",
    (("visa_cd", "visa_cd"), ("visa_desc", "visa_desc")),
    key=("visa_cd",),
)
DIM_CITY_DEMOGRAPHICS = TableSpec(
    "dim_city_demographics", "demographics",
    DEMOGRAPHIC_COLUMNS + (("avg_temperature", "avg_temperature"),),
    key=("city", "state_cd"),
    partition_by="state_cd",
    # (child column, parent table, parent column, compare as "text" or "number")
    links=(("state_cd", "dim_state", "state_cd", "text"),),
)
FACT_IMMIGRATION = TableSpec(
    "fact_immigration_i94", "arrivals",
    FACT_COLUMNS,
    key=("cic_id",),
    partition_by="i94_state_cd",
    links=(
        ("i94_cit", "dim_country", "country_cd", "number"),
        ("i94_res", "dim_country", "country_cd", "number"),
        ("i94_city_cd", "dim_city", "city_cd", "text"),
        ("i94_state_cd", "dim_state", "state_cd", "text"),
        ("i94_visa_cd", "dim_visa", "visa_cd", "number"),
    ),
)

# The four code-list dimensions, in build order.
CODE_LIST_DIMENSIONS = (DIM_COUNTRY, DIM_CITY, DIM_STATE, DIM_VISA)
# All six warehouse tables, in build (and check) order.
WAREHOUSE_TABLES = CODE_LIST_DIMENSIONS + (DIM_CITY_DEMOGRAPHICS, FACT_IMMIGRATION)
WAREHOUSE = {spec.name: spec for spec in WAREHOUSE_TABLES}

# Columns each input must carry for the warehouse build, by table.
REQUIRED_INPUT_COLUMNS = {
    "country_codes": ("country_cd", "country_name"),
    "port_codes": ("city_cd", "city_name"),
    "state_codes": ("state_cd", "state_name"),
    "visa_codes": ("visa_cd", "visa_desc"),
    "temperatures": TEMPERATURE_COLUMNS,
    "demographics": tuple(src for _, src in DEMOGRAPHIC_COLUMNS),
    "arrivals": tuple(src for _, src in FACT_COLUMNS),
}
