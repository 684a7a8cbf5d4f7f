"""The feature job on three made-up projects, two countries and one year."""

import pytest

from tessera.plans.features import features
from tessera.sources.tables import Sources

KEYS = "country_name string, country_code string, indicator_name string, indicator_code string"


@pytest.fixture
def folder(spark, scratch):
    def put(name, rows, ddl):
        spark.createDataFrame(rows, ddl).write.parquet(f"{scratch}/{name}.parquet")

    projects_ddl = (
        "id string, countryname string, boardapprovaldate string, closingdate string, sector1 string, totalamt string, loaded_at timestamp_ntz"
    )
    import datetime as dt

    t = dt.datetime(2019, 1, 1)
    put(
        "projects",
        [
            ("1", "CountryA", "2000-01-01T00:00:00Z", "2001-01-01T00:00:00Z", "SectorA", "100", t),
            ("2", "CountryB", "2000-01-01T00:00:00Z", None, "SectorB", "200", t),
            ("3", "NonCountry", "2000-01-01T00:00:00Z", "2001-01-01T00:00:00Z", "SectorC", "300", t),
        ],
        projects_ddl,
    )
    put("gdp_wide", [("CountryA", "CAA", "GDP", "GDP", 1.0), ("CountryB", "CBB", "GDP", "GDP", 2.0)], KEYS + ", y2000 double")
    put("population_1960_1980", [("CountryA", "CAA", "Population", "POP"), ("CountryB", "CBB", "Population", "POP")], KEYS)
    put("population_1981_2000", [("CountryA", "CAA", "Population", "POP", 10.0), ("CountryB", "CBB", "Population", "POP", 20.0)], KEYS + ", y2000 double")
    put("population_2001_2017", [("CountryA", "CAA", "Population", "POP")], KEYS)
    put("country_registry", [("ZZZ", "Elsewhere", None, None)], "alpha_3 string, name string, official_name string, common_name string")
    put("country_overrides", [("CountryA", "CAA"), ("CountryB", "CBB"), ("NonCountry", "NON")], "name string, code string")
    put("non_countries", [("NonCountry",)], "name string")
    return scratch


def test_reference_case(spark, folder):
    rows = sorted(tuple(r) for r in features(Sources(spark, folder)).collect())
    assert rows == [
        ("1", "CountryA", "SectorA", "CAA", "100", "2000", "2001", 1, "CountryA", 1.0, 10.0),
        ("2", "CountryB", "SectorB", "CBB", "200", "2000", "", 0, "CountryB", 2.0, 20.0),
    ]
