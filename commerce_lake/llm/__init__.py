"""Operators that prepare text corpora for language-model training."""

import sys

from pyspark import cloudpickle

# Workers get these modules' functions along with each job, so they need only numpy, pyarrow and regex installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
