"""Text corpus preprocessing for language-model training: extraction, filtering, deduplication, search and packing.

Operators take a DataFrame with ``doc_id`` (bigint) and ``text`` (string). Row-wise operators append their output
columns to the input, overwriting any with the same name. This subpackage is optional: nothing else in the library
imports it.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
