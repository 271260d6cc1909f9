"""Task functions are pickled by value and must load on executors without the package installed."""

import importlib
import pkgutil
import subprocess
import sys

import pytest
from pyspark import cloudpickle

# Simulate a worker that has every dependency installed, but not this package.
UNPICKLE_WITHOUT_PACKAGE_SCRIPT = (
    "import pickle, sys; sys.modules['histomill'] = None; pickle.load(sys.stdin.buffer)"
)


def assert_pickled_by_value(package: str) -> None:
    modules = pkgutil.iter_modules(
        importlib.import_module(package).__path__, f"{package}."
    )
    callables = [
        value
        for module in modules
        for value in vars(importlib.import_module(module.name)).values()
        if callable(value) and getattr(value, "__module__", None) == module.name
    ]
    command = [sys.executable, "-c", UNPICKLE_WITHOUT_PACKAGE_SCRIPT]
    result = subprocess.run(
        command, input=cloudpickle.dumps(callables), capture_output=True
    )
    assert callables and not result.returncode, result.stderr.decode()


@pytest.mark.parametrize("name", ["functions", "models", "operators", "sources"])
def test_callables_unpickle_without_package_installed(name):
    assert_pickled_by_value(f"histomill.{name}")
