"""Operators that turn raw documents and web pages into training data for language models.

The warehouse does not depend on this package. Its task code is pickled by value and shipped with each job, so
executors need an operator's third-party dependencies but do not need this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
