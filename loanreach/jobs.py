"""Job registry, keyed by name. A job is a public function whose first parameters are ``spark`` and ``data_dir``."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from loanreach.models import clusters, loan_size, response, take_up
from loanreach.plans import (
    closing,
    database,
    engagement,
    lending,
    loading,
    measurement,
    membership,
    quality,
    targeting,
    validation,
)
from loanreach.streaming import exports, feed, loans

_BATCH = (
    loading,
    database,
    quality,
    membership,
    targeting,
    validation,
    engagement,
    measurement,
    lending,
    closing,
)
_STREAMING = (exports, feed, loans)
_MODELS = (take_up, response, loan_size, clusters)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (*_BATCH, *_STREAMING, *_MODELS)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}
