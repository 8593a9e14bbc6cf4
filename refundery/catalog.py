"""Registry of jobs by name. A job is a public function in a `jobs` module that takes `(spark, data_dir)`."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from refundery.analytics import jobs as analytics
from refundery.crawl import jobs as crawl
from refundery.models import jobs as models
from refundery.plans import jobs as plans
from refundery.quality import jobs as quality
from refundery.serving import jobs as serving
from refundery.streaming import jobs as streaming

Job = Callable[..., DataFrame]


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in `modules`, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


JOBS = discover_jobs(crawl, plans, serving, quality, analytics, streaming, models)
