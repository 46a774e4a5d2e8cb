"""Registry of queries by name: public plan and streaming functions that take `spark` and `data_dir` first."""

import inspect
import pkgutil
from collections.abc import Callable, Iterator
from importlib import import_module

from pyspark.sql import DataFrame

from waxtally import plans, streaming

Query = Callable[..., DataFrame]


def _discover_queries() -> Iterator[tuple[str, Query]]:
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                import_module(module_info.name), inspect.isfunction
            ):
                parameters = list(inspect.signature(function).parameters)
                if parameters[:2] == ["spark", "data_dir"] and not name.startswith("_"):
                    yield name, function


QUERIES: dict[str, Query] = dict(_discover_queries())
