"""Operators that prepare a text corpus for training a language model.

A *document* is a row with an integer ``doc_id`` and a ``text``. Intermediate results are materialized as tables
under ``spark.checkpoint.dir``, so losing an executor only reruns its active tasks. Nothing else in the library
depends on this subpackage.
"""

from seriesflow.runtime import register_module_by_value

register_module_by_value(__name__)
