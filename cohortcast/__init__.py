"""Population and regional economy forecasts as Spark jobs."""

from cohortcast.session import build_session
from cohortcast.sources.inputs import Inputs
from cohortcast.sources.results import ResultStore

__all__ = ["Inputs", "ResultStore", "build_session"]
