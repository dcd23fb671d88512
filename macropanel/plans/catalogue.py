"""Catalogue of all built-in jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from macropanel.plans import (
    auditing,
    currencies,
    economies,
    extraction,
    load_steps,
    loading,
    report_steps,
    reporting,
    streams,
)

JOB_MODULES = (
    loading,
    extraction,
    reporting,
    auditing,
    currencies,
    economies,
    streams,
    load_steps,
    report_steps,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in JOB_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}
