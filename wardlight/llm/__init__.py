"""Prepare text corpora for language model training: scoring, filtering, searching, formatting and mixing.

Nothing else in the library depends on this package. Its executor-side code is pickled by value, so
executors need its third-party dependencies installed, but not the package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
