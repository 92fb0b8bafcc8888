"""Text corpus preprocessing for language-model training.

Operators take documents as a DataFrame with ``doc_id`` and ``text``. Nothing else in the library
depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
