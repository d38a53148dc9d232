"""Tests that executors do not need the package installed."""

import inspect
import pkgutil
import subprocess
import sys
from importlib import import_module

from pyspark import cloudpickle

import catalogwatch.llm

UNPICKLE_WITHOUT_PACKAGE_SCRIPT = "import pickle, sys; sys.modules['catalogwatch'] = None; pickle.load(sys.stdin.buffer)"


def test_functions_and_classes_are_pickled_by_value():
    module_names = [
        module.name
        for module in pkgutil.iter_modules(
            catalogwatch.llm.__path__, "catalogwatch.llm."
        )
    ]
    members = [
        member
        for name in module_names
        for _, member in inspect.getmembers(import_module(name), callable)
        if getattr(member, "__module__", None) == name
    ]
    picklable = []
    for member in members:
        try:
            cloudpickle.dumps(member)
            picklable.append(member)
        except TypeError as error:
            # Code that writes intermediate tables only runs on the driver, so it need not be picklable.
            assert "ContextVar" in str(error)
    assert len(picklable) > len(members) / 2
    subprocess.run(
        [sys.executable, "-c", UNPICKLE_WITHOUT_PACKAGE_SCRIPT],
        input=cloudpickle.dumps(picklable),
        check=True,
    )
