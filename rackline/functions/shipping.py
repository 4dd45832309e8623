"""Ship task-side Python helpers with the functions that use them.

Functions run inside ``applyInPandas`` / ``mapInPandas`` tasks are pickled
by value for the modules registered here, so executors do not need this
package installed to run them.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
