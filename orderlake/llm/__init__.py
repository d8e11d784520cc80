"""Operators for preparing language-model training data.

Each module holds one operator with its own general interface; `queries` applies them to
a folder of tables. Nothing outside this subpackage imports it.

Python functions that run in the executors are sent there by value, so the package needs
to be installed only where the Spark driver runs.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
