"""NumPy kernels that run inside Spark tasks, each on one tile or batch of bounded size.

They depend only on NumPy and Arrow and are pickled by value, so this package does not need to be
installed on executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
