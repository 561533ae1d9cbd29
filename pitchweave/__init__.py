"""Spark jobs for studying plate appearances that two-strike fouls extend.

The package turns a raw pitch-by-pitch feed into labelled token sequences, encodes
them, balances and splits them repeatably, trains and applies an out-classifier
across a cluster, and reports error rates by sequence length and token mix by
position. Operators are plain ``DataFrame -> DataFrame`` functions; ``plans`` composes
them into the jobs a team runs.
"""

import sys

from pyspark import cloudpickle

# Functions that run in tasks travel with them: executors don't need this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
