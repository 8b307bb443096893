"""Operators for preparing language-model training data at corpus scale.

The functions that run on executors are sent along with each job, so executors need the
third-party packages but no copy of this library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
