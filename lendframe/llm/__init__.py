"""Corpus preprocessing for language-model training: filter, deduplicate, mix and tokenize.

Nothing else in the library imports this subpackage. Its task code is pickled by value and shipped
with each job, so executors need NumPy, PyArrow, xxhash and tokenizers, but not lendframe itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
