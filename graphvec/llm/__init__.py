"""Training-corpus operators: cleaning, de-duplicating, mixing and encoding text.

Every operator takes and returns DataFrames.  Each module also has a
``*_job(spark, folder)`` function that applies its operator to the tables of a
dataset folder with production settings.

Functions that run in Python workers are shipped with the job, so the workers
need this package's third-party libraries but not the package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
