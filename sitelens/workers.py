"""Make the library's Python code available to Spark's Python workers.

Python functions handed to Spark (the HTML reader, streaming state
functions) are pickled on the driver.  Registering the package for pickling
by value sends their code along with them, so executors need no separate
installation of this library.
"""

from __future__ import annotations

import sys


def ship_package() -> None:
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules["sitelens"])
