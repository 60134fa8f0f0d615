"""The field profile of schemaless documents and cutting of long texts (all rows are made up for the tests)."""

from __future__ import annotations

import collections
import json
import os
import random

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from vectorfeed.functions.pieces import cut, piece_id
from vectorfeed.plans import jobs

KINDS = {str: "string", bool: "boolean", int: "number", float: "number", dict: "object", list: "array", type(None): "null"}


def profile(docs):
    """Types, documents and different values of every field, by reading each document in Python."""
    documents, values = collections.Counter(), collections.defaultdict(set)
    for doc in docs:
        try:
            pairs = json.loads(doc, object_pairs_hook=lambda p: ("object", p))
        except (ValueError, TypeError):
            continue
        if not isinstance(pairs, tuple) or len({k for k, _ in pairs[1]}) < len(pairs[1]):
            continue
        for field, value in json.loads(doc).items():
            key = field, KINDS[type(value)]
            documents[key] += 1
            if value is not None:
                values[key].add(json.dumps(value))
    return {key: (n, len(values[key])) for key, n in documents.items()}


def as_dict(df):
    return {(r.field, r.type): (r.documents, r.distinct_values) for r in df.collect()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_profile_of_the_current_documents(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    docs = pq.read_table(f"{data_dir}/people_current.parquet").column("doc").to_pylist()
    assert as_dict(jobs.document_field_profile(spark, data_dir)) == profile(docs)


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from("ab é😀\t\n\r "), max_size=40), st.integers(4, 12))
def test_pieces_are_the_longest_that_fit(text, size):
    data = text.encode()
    pieces = list(cut(data, size))
    assert b"".join(pieces) == data and all(0 < len(p) <= size and p.decode() for p in pieces)
    rest = text
    for piece in (p.decode() for p in pieces):
        starts = [rest[:n] for n in range(1, len(rest) + 1) if len(rest[:n].encode()) <= size]
        spaced = [s for s in starts if s[-1] in " \t\n\r"]
        assert piece == (rest if starts[-1] == rest else (spaced or starts)[-1])
        rest = rest[len(piece) :]


def test_piece_ids():
    ids = {piece_id(text, piece) for text in (-(2**43), -1, 0, 1, 2**43 - 1) for piece in (1, 2, 2**20)}
    assert len(ids) == 15 and min(ids) == -(2**63) and max(ids) == 2**63 - 1
    for text, piece in ((2**43, 1), (-(2**43) - 1, 1), (1, 2**20 + 1)):
        with pytest.raises(ValueError):
            piece_id(text, piece)
