"""Band and country dimension lookups shared by many jobs."""

from pyspark.sql import DataFrame

from linernotes.operators.joins import balanced_join
from linernotes.schemas import BAND_KEY


def join_bands(albums: DataFrame, bands: DataFrame, *columns: str) -> DataFrame:
    """Inner join albums to bands on source id and exact name, adding the band's ``columns``."""
    return balanced_join(albums, bands.select(*BAND_KEY, *columns), BAND_KEY)


def with_country_name(bands: DataFrame, countries: DataFrame) -> DataFrame:
    """Replace ``country_id`` with ``country_name``, which is null for unknown countries."""
    country_lookup = countries.select("country_id", "country_name")
    columns = [
        "country_name" if name == "country_id" else name for name in bands.columns
    ]
    return balanced_join(bands, country_lookup, ["country_id"], "left").select(*columns)
