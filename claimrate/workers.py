"""Make this package's code travel with the Python tasks that use it.

Pandas UDFs built here refer to helpers of this package. Registering the
package for by-value pickling ships those helpers inside each task, so
executors need no separate install of the package.
"""

from __future__ import annotations

import sys

_registered = False


def ship_package_code() -> None:
    global _registered
    if _registered:
        return
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules["claimrate"])
    _registered = True
