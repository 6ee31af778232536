"""Small NumPy routines that run inside tasks, on pieces whose size the operators have checked.

They travel with the task, so executors need NumPy and PyArrow but no copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
