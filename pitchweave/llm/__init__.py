"""Preparing text for language-model training: each module holds one operator on a table of documents.

The code that runs inside tasks travels with them, so executors need NumPy, pandas,
PyArrow and tokenizers, but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
