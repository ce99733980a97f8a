"""linkrank: link extraction and random-surfer page ranking on Apache Spark.

The package's Python UDFs are pickled by value, so executors run them without
the package being installed on their machines.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
