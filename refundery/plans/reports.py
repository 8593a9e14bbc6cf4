"""Crawl outcome report: which tax ids returned data and which did not."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refundery.functions.dates import floor_div
from refundery.functions.outcomes import has_data


def report_columns() -> list[Column | str]:
    """Return the columns a report needs in addition to `response_id`.

    `has_data` is evaluated at scan time so the body can be pruned.
    """
    return ["run_id", "tax_id", "fetched_at", has_data().alias("has_data")]


def build_outcome_report(calls: DataFrame, page_size: int | None = None) -> DataFrame:
    """List the tax ids with and without data for each run, in call order.

    `calls` has one row per `response_id` with the `report_columns`. By default, each run's report is
    a single row. With `page_size`, it is paginated by response id into rows of at most that many
    calls, keyed by `page`, so runs of any size can be reported.
    """
    page_columns = (
        []
        if page_size is None
        else [floor_div(F.col("response_id"), page_size).alias("page")]
    )

    def collect_tax_ids(condition: Column) -> Column:
        call = F.when(condition, F.struct("fetched_at", "response_id", "tax_id"))
        return F.sort_array(F.collect_list(call))["tax_id"]

    return calls.groupBy("run_id", *page_columns).agg(
        collect_tax_ids(F.col("has_data")).alias("cnpjs_com_dados"),
        collect_tax_ids(~F.col("has_data")).alias("cnpjs_sem_dados"),
    )
