"""Operators for preparing language-model training data, as functions from DataFrames to DataFrames.

``tokens`` and ``token_files`` encode text and store token ids, ``mixing`` draws
documents to target weights, ``quality`` and ``repetition`` judge documents,
``near_duplicates`` groups near copies, ``language_id`` and ``language_model``
score text, ``top_k`` searches vectors and ``url_filter`` judges addresses.
``chat_windows`` formats conversations, ``filter_audit`` shows how text filters
interact, and ``source_divergence`` how sources differ in their words. ``jobs`` applies them to a folder of tables.
"""

import sys

from pyspark import cloudpickle

# Functions that run inside Python workers ship with their tasks, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
