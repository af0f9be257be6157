"""Text preprocessing for language-model training: filtering, deduplication, tokenisation and packing.

Each module contains one operator or a shared helper. Operators take a DataFrame of documents, with
configurable id and text column names, and return a DataFrame.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
