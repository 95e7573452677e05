"""wordcast: n-gram counting and next-word suggestion on Apache Spark.

The library turns 1-, 2- and 3-gram corpora (or raw document text) into word,
pair and triple counts, scores every observed triple with an interpolated
trigram formula and ranks the likely next words of each two-word context.
Every step is a DataFrame transformation built from Spark's own functions, so
Catalyst plans the joins, aggregations and sorts and the work spreads over the
cluster.

Layout:

* ``wordcast.functions`` -- column expressions (tokenising, the score formula,
  six-decimal formatting).
* ``wordcast.sources`` -- readers and writers: raw corpus lines, the text
  tables of the step-by-step job chain, sequence files, versioned tables.
* ``wordcast.operators`` -- DataFrame -> DataFrame operators: records, counts,
  joins, scoring, ranking, sketches, request lookups, evaluation.
* ``wordcast.plans`` -- whole jobs that read a folder of corpus tables and
  return a result DataFrame.
* ``wordcast.streaming`` -- Structured Streaming versions of the counting and
  lookup jobs.
"""

__version__ = "0.1.0"
