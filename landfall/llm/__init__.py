"""Prepare ingested text as training data for language models.

Nothing else in landfall depends on this package. Per-document operators are column expressions, so
they work on any table and need no shuffle. Operators that compare documents take and return
DataFrames.
"""

from pyspark import cloudpickle

import landfall

# Pickle helpers by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(landfall)
