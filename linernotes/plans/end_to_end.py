"""End-to-end pipeline from raw crawl responses to the standard reports."""

from pyspark.sql import DataFrame

from linernotes import site
from linernotes.functions.genres import DEFAULT_RULES, GenreRules
from linernotes.plans import extract, reports, staging, warehouse
from linernotes.sources.csv import extract_store


def build_catalog(
    responses: DataFrame,
    root: str,
    base_url: str = site.DEFAULT_SITE,
    incremental: bool = False,
    rules: GenreRules = DEFAULT_RULES,
    settings: reports.ReportSettings = reports.STANDARD_SETTINGS,
) -> dict[str, DataFrame]:
    """Run extraction, staging, loading and reporting, each in its own directory under ``root``.

    Every stage publishes atomically and is idempotent, so an interrupted run can simply be
    restarted. Returns the views and stored reports, keyed by name.
    """
    spark = responses.sparkSession
    extracts = extract.extract_catalog(
        responses, extract_store(spark, f"{root}/extracts"), base_url
    )
    staged = staging.stage_catalog(
        extracts.paths("bands"),
        extracts.paths("albums"),
        extracts.paths("tracks"),
        staging.staging_store(spark, f"{root}/staging"),
        rules,
    )
    load = warehouse.load_incremental if incremental else warehouse.load_full
    warehouse_snapshot = load(
        warehouse.Staged.from_snapshot(staged),
        warehouse.warehouse_store(spark, f"{root}/warehouse"),
    )
    return reports.publish_reports(
        reports.Warehouse.from_snapshot(warehouse_snapshot), f"{root}/reports", settings
    )
