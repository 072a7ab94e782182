"""Registry of all queries over a data directory, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from forecourt.analytics import queries as analytics
from forecourt.learning import queries as learning
from forecourt.models import queries as models
from forecourt.plans import queries as plans
from forecourt.quality import queries as quality
from forecourt.spatial import queries as spatial
from forecourt.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]


def _discover_queries(*modules: ModuleType) -> dict[str, Query]:
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


#: Reports that can run on any dataset.
REPORTS = _discover_queries(models, quality, analytics, spatial, learning)
#: Reports that also read raw source responses, optionally from a separate landing directory.
LANDING_REPORTS = {
    name
    for name in REPORTS
    if "landing_dir" in inspect.signature(REPORTS[name]).parameters
}
#: Scenarios that run the write and streaming jobs in scratch space, on the sample data's dates.
SCENARIO_QUERIES = _discover_queries(plans, streaming)
QUERIES = REPORTS | SCENARIO_QUERIES
