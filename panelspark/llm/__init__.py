"""Preparation of text corpora for language-model training.

Each module is one operator: a general function over DataFrames, and a job of
(spark, base_dir) that applies it to the tables of a folder. `texts` and
`running` hold what several of them share.
"""

import sys

from pyspark import cloudpickle

# tasks get these functions with the job, so executors need no copy of the package
cloudpickle.register_pickle_by_value(sys.modules[__name__])
