"""Preparation of text corpora for training language models, as Spark jobs.

Each module holds one operator that takes and returns DataFrames:
``quality_rules``, ``url_filter``, ``passages``, ``quality_model``, ``mixing``,
``neighbours``, ``line_dedup``, ``simhash``, ``segmentation`` and ``toxicity``.
``queries`` applies them to a folder of tables with production parameters.
"""

import sys

from pyspark import cloudpickle

# Functions travel to the executors with their code, so only the driver needs this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
