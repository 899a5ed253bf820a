"""Prepare text corpora and embeddings for language-model training. Nothing else in the library depends on this.

README.md in this folder describes the ten operators. Their Python helpers are pickled by value and shipped with each
job, so the library does not need to be installed on the executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
