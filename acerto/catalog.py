"""Discover the jobs that can be run by name and parse their options."""

import inspect
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from importlib import import_module
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame

from acerto import plans, streaming
from acerto.errors import BadParameterError
from acerto.plans import inputs

Job = Callable[..., DataFrame]


def jobs() -> dict[str, Job]:
    """Return the job packages' public functions that require only a session and an input path."""
    modules = [
        import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        )
    ]
    return {
        name: func
        for module in modules
        if module is not inputs
        for name, func in inspect.getmembers(module, inspect.isfunction)
        if func.__module__ == module.__name__ and _is_job(func)
    }


def get_job_options(job: Job) -> dict[str, inspect.Parameter]:
    """Return the job's optional parameters, keyed by name."""
    parameters = inspect.signature(job).parameters
    return {
        name: param
        for name, param in parameters.items()
        if param.default is not param.empty
    }


def parse_options(job: Job, raw_options: Mapping[str, str]) -> dict[str, Any]:
    """Parse option strings into the job's parameter types. Lists are comma-separated.

    Raises:
        BadParameterError: If the job has no such parameter, or a value is invalid for its type.
    """
    supported_options = get_job_options(job)
    parsed_options = {}
    for name, text in raw_options.items():
        if name not in supported_options:
            choices = ", ".join(supported_options) or "none"
            raise BadParameterError(
                f"{job.__name__} has no parameter {name}; it has {choices}"
            )
        try:
            parsed_options[name] = _parse_value(
                text, supported_options[name].annotation
            )
        except (ArithmeticError, KeyError, ValueError) as error:
            raise BadParameterError(f"{text!r} is not a valid {name}") from error
    return parsed_options


def _parse_value(text: str, target_type: Any) -> Any:
    if get_origin(target_type) is Sequence:
        return [_parse_value(part, *get_args(target_type)) for part in text.split(",")]
    if target_type is bool:
        return {"true": True, "false": False}[text.lower()]
    if target_type is date:
        return date.fromisoformat(text)
    return text if target_type == str | None else target_type(text)


def _is_job(func: Callable) -> bool:
    parameters = inspect.signature(func).parameters.values()
    required = [
        param.name for param in parameters if param.default is inspect.Parameter.empty
    ]
    has_job_signature = required in (["spark", "data_dir"], ["spark", "root"])
    return has_job_signature and not func.__name__.startswith("_")
