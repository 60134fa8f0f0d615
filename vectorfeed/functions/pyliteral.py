"""Rendering a document as the Python dictionary literal the store holds.

The stored collection keeps a document as ``str({'fullDocument': doc})``
with string values.  Python's quoting rules (quote choice, escapes of
non-printable characters by Unicode category) are exactly ``repr``, so this
one renderer runs as a UDF on Arrow arrays; everything around it stays
in the JVM.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _render(entries) -> str | None:
    if entries is None:
        return None
    return repr({"fullDocument": {k: v for k, v in entries}})


# Documents that are Python objects at a time.
DOCUMENTS_AT_A_TIME = 256


@F.arrow_udf(T.StringType())
def python_literal(doc_entries: pa.Array) -> pa.Array:
    """``{'fullDocument': {...}}`` for an ``ARRAY<STRUCT<key, value>>`` in field order."""
    texts = []
    for start in range(0, len(doc_entries), DOCUMENTS_AT_A_TIME):
        some = doc_entries.slice(start, DOCUMENTS_AT_A_TIME).to_pylist()
        texts.append(pa.array([_render(None if es is None else [(e["key"], e["value"]) for e in es]) for es in some], pa.string()))
    return pa.concat_arrays(texts) if texts else pa.array([], pa.string())
