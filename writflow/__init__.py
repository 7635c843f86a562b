"""writflow: court-document ingestion on Apache Spark.

Requests arrive as JSON messages; each names a document in a key-to-bytes
store. The library parses the requests, fetches the documents, publishes
JSON envelopes with Base64 content, archives every document as one file in a
dated directory tree, and routes rows that fail to parse, fetch or write to
dead-letter outputs. Every step is a DataFrame transformation, so the same
code runs as a batch job over a table or as a Structured Streaming query.
"""

__version__ = "0.1.0"
