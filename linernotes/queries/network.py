"""Graph queries over the network of bands connected by shared releases."""

from pyspark.sql import DataFrame, SparkSession

from linernotes.analytics import network
from linernotes.sources.tables import read_table


def shared_release_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of bands that share a release, with their discography overlap."""
    return network.partners(read_table(spark, data_dir, "album_rows"))


def band_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the shared-release graph."""
    return network.components(read_table(spark, data_dir, "album_rows"))


def band_network_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each band's centrality in the shared-release graph."""
    return network.rank(read_table(spark, data_dir, "album_rows"))


def band_network_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each band's shortest-path distance in hops from the most connected band."""
    return network.hops(read_table(spark, data_dir, "album_rows"))


def band_network_cores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each band's k-core number in the shared-release graph."""
    return network.compute_core_numbers(read_table(spark, data_dir, "album_rows"))
