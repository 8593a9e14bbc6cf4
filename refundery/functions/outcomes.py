"""Classify call outcomes from the `status` and `body` columns of the response."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from refundery.functions.payload import is_empty_json, is_json

MIN_ERROR_STATUS = 400
VERSION_REJECTED_STATUS = 412
MIN_SERVER_ERROR_STATUS = 500


def is_error(min_status: int = MIN_ERROR_STATUS) -> Column:
    """Check whether the call got no response or a status of at least `min_status`. Does not read the body."""
    return F.col("status").isNull() | (F.col("status") >= min_status)


def is_version_rejected() -> Column:
    """Check whether the service rejected the app version sent with the request."""
    return F.col("status").eqNullSafe(VERSION_REJECTED_STATUS)


def classify_call() -> Column:
    """Classify a call as one of six outcomes, using the first matching condition."""
    body = F.col("body")
    return (
        F.when(F.col("status").isNull(), "transport_error")
        .when(is_version_rejected(), "precondition_failed")
        .when(is_error(), "http_error")
        .when(is_empty_json(body), "empty")
        .when(is_json(body), "with_data")
        .otherwise("not_json")
    )


def has_data() -> Column:
    """Check whether the call succeeded and returned non-empty JSON."""
    return classify_call() == "with_data"


def has_failed() -> Column:
    """Check whether the call returned no usable response. Empty JSON counts as usable."""
    return ~classify_call().isin("empty", "with_data")
