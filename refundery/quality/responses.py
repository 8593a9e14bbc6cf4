"""Data quality checks on raw service responses."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from refundery.functions.arrays import collect_findings
from refundery.functions.dates import year_first_date
from refundery.functions.ids import digits_or_null, tax_id_or_null
from refundery.functions.payload import parse_records
from refundery.operators.flatten import prune_schema
from refundery.plans.bronze import parse_bronze_records, may_contain_records
from refundery.plans.calls import with_run_columns
from refundery.plans.inferred import get_field_history
from refundery.schemas import SERVICE_RECORD


def reconcile_row_counts(responses: DataFrame) -> DataFrame:
    """Count each run's rows at every stage, from landed responses to distinct claims."""
    records = parse_records(
        F.col("body"), prune_schema(SERVICE_RECORD, ["numero_perdcomp"])
    )
    claim_numbers = F.transform(records["record"]["numeroPerdcomp"], digits_or_null)
    calls = responses.groupBy(
        "response_id",
        "run_id",
        F.when(may_contain_records(), claim_numbers).alias("numbers"),
    ).count()
    exploded = calls.select(
        "run_id", "count", F.posexplode_outer("numbers").alias("index", "number")
    )
    is_first_in_call = F.coalesce("index", F.lit(0)) == 0
    return exploded.groupBy("run_id").agg(
        F.sum(F.when(is_first_in_call, F.col("count"))).alias("landed_rows"),
        F.count_if(is_first_in_call).alias("calls"),
        F.count("index").alias("bronze_rows"),
        (F.count("index") - F.count("number")).alias("dropped_rows"),
        F.count("number").alias("gold_rows"),
        F.count_distinct("number").alias("claims"),
    )


def detect_schema_drift(responses: DataFrame) -> DataFrame:
    """Flag additions (`appeared`), removals (`vanished`) and type conflicts (`mixed`) per field and JSON type."""
    fields = get_field_history(responses)
    return fields.dropna(subset="source_path").withColumns(
        {
            "appeared": F.col("first_day") > fields.select(F.min("first_day")).scalar(),
            "vanished": F.col("last_day") < fields.select(F.max("last_day")).scalar(),
            "mixed": F.count("*").over(Window.partitionBy("source_path")) > 1,
        }
    )


def find_out_of_scope_records(responses: DataFrame, runs: DataFrame) -> DataFrame:
    """Return records that do not match the requested taxpayer or were filed outside the requested date range."""
    records = parse_bronze_records(
        responses,
        ["contribuinte_ni", "data_transmissao"],
        keep=["run_id", "tax_id"],
        once=False,
    )
    parsed = records.withColumns(
        {
            "contribuinte_ni": tax_id_or_null("contribuinte_ni"),
            "data_transmissao": year_first_date("data_transmissao"),
        }
    )
    taxpayer_id = F.col("contribuinte_ni")
    filing_date = F.col("data_transmissao")
    findings = collect_findings(
        "problem",
        "found_value",
        other_taxpayer=(taxpayer_id != F.col("tax_id"), taxpayer_id),
        outside_window=(
            ~filing_date.between(F.col("data_inicial"), F.col("data_final")),
            filing_date.cast("string"),
        ),
    )
    violations = with_run_columns(
        parsed, runs, "data_inicial", "data_final", how="left"
    ).select("*", F.inline(findings))
    # Deduplicate redeliveries last, so only the few offending records are shuffled.
    return violations.select(
        "response_id", "record_no", "problem", "tax_id", "found_value"
    ).distinct()
