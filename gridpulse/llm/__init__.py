"""Text-corpus operators for preparing training data at cluster scale.

Functions that run in Python workers are sent with their code, so executors
need no installed copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
