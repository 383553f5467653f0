"""Operators that prepare a text corpus for training language models.

Each operator takes and returns DataFrames; ``queries`` applies them to a folder of tables. Nothing
else in Starcart depends on this package.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so it need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
