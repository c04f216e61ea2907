"""Ice-hockey box scores and betting lines on Apache Spark.

``functions`` contains column expressions, ``operators`` and ``models`` contain DataFrame transformations,
``sources`` handles I/O, ``jobs`` and ``streaming`` are the restartable entry points, and ``plans``
exposes every result as a query over one folder of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle the few helpers that run inside tasks by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
