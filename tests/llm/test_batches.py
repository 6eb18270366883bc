"""Tests that data compressed for a shuffle round-trips losslessly."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import EDGE_CASE_TEXTS, documents
from wardlight.llm.batches import (
    decompressed_texts,
    squeeze,
    decompress_array,
    with_compressed_text,
)


@pytest.mark.parametrize("dtype", [np.uint8, np.int32, np.int64])
def test_array_compression_round_trip_preserves_order(dtype):
    arrays = [[1, 2, np.iinfo(dtype).max], [], [0] * 1000]
    compressed = pa.array([squeeze(np.array(values, dtype)) for values in arrays])
    assert decompress_array(compressed, dtype).tolist() == [
        value for values in arrays for value in values
    ]
    assert len(compressed[2].as_py()) < 50


def test_text_compression_round_trip(spark):
    compressed = (
        with_compressed_text(documents(spark, EDGE_CASE_TEXTS), "text")
        .toArrow()
        .sort_by("doc_id")["text"]
    )
    assert decompressed_texts(compressed).to_pylist() == [
        text or "" for text in EDGE_CASE_TEXTS
    ]
