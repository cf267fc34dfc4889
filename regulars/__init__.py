"""Customer-retention analytics for a food-delivery service, as Spark jobs."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the NumPy kernels by value so this package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
