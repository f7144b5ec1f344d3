"""Spark-native engine for multilingual talk corpora.

The package turns raw corpus deliveries (segment lists, line-aligned sentence
files, archive listings, recording headers) into a segment index with parallel
translations, and scores recogniser and translator output against it.  Every
operator is a DataFrame transformation built from Spark expressions, joins,
windows and aggregations, so the same code runs on a laptop sample or on a
cluster-sized corpus.

Sub-packages:

* ``functions`` – Column-level building blocks (Unicode strip, transcript
  normalisation, edit distance, n-gram overlap, id-array helpers).
* ``sources``   – declared-schema readers and writers (tables, text files,
  archives, audio, CSV hand-over files, merge-by-key table writes).
* ``operators`` – table operators (index build, evaluation, subwords, batches).
* ``plans``     – named corpus jobs that read a folder of tables and return the
  report DataFrame.
* ``streaming`` – Structured Streaming versions of the result upkeep jobs.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Pickle this package's functions by value, so Python workers on the
    executors can run its Arrow functions without the package installed."""
    import sys
    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
