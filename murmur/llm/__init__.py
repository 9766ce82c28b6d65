"""Operators that turn raw document tables into training data for language models.

Each module holds one operator with its own general interface; ``queries``
applies them to the tables of a folder.
"""

import sys

from pyspark import cloudpickle

# Functions that run in tasks travel with the job, so executors need not have
# this package installed. Such functions import helpers by name, not modules.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
