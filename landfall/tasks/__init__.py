"""Python helpers that run inside Spark tasks.

They are pickled by value with each task, so this package need not be installed on the executors.
"""

from pyspark import cloudpickle

import landfall

cloudpickle.register_pickle_by_value(landfall)
