"""vectorfeed: question answering over a changing document collection, on Spark.

The library follows a document store's change feed, renders each document as
text, embeds it, keeps the texts and vectors in a Parquet vector collection,
retrieves the most similar stored texts for whole tables of questions (exactly
or through an inverted-file index), and assembles chat prompts and streamed
answers.  Every step is a DataFrame job: it partitions, shuffles and scales
with the cluster instead of handling one document or question per call.

Packages:

* ``sources``   -- table readers, the change-record stream and the vector collection.
* ``functions`` -- column expressions (JSON, URL, vector and text helpers).
* ``operators`` -- DataFrame-to-DataFrame operators (change feed, storage,
  search, inverted-file index, answers).
* ``models``    -- pluggable embedding and chat clients with offline stand-ins.
* ``plans``     -- end-to-end jobs over named tables (ingest, retrieve, answer).
* ``streaming`` -- Structured Streaming ingest and question answering.
"""

__version__ = "0.1.0"
