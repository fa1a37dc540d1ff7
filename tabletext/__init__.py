"""tabletext: passenger-manifest preparation and word statistics as Spark jobs.

Two families of work, both expressed as lazy DataFrame plans that Catalyst can
optimise and that scale out with the cluster:

* passenger tables: merge labelled and unlabelled manifests with outcome
  labels, normalise dirty text, impute missing values, keep one row per key,
  derive features and build grouped outcome reports and chart series;
* word statistics: word frequencies and word-length statistics over table
  cells or plain text, with an ASCII-letter and a Unicode tokenizer.

Column-level helpers live in :mod:`tabletext.functions`, DataFrame-level
operators in :mod:`tabletext.operators`, readers and writers in
:mod:`tabletext.sources`, whole jobs in :mod:`tabletext.plans` and
incremental (Structured Streaming) jobs in :mod:`tabletext.streaming`.
"""

__version__ = "0.1.0"
