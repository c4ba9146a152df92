"""NumPy and Arrow kernels that process batches and shards inside Spark tasks.

This package is pickled by value and shipped with each task, so the library does not need to be installed on executors.
It must therefore not import from the rest of the library, except for ``matinee.kernels``, which is shipped the same way.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
