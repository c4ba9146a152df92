"""NumPy and Arrow kernels that process record batches and blocks inside Spark tasks.

This package is pickled by value and shipped with each task, so the library need not be installed on executors. It
must therefore not import anything from the rest of the library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
