"""Remove repeated byte strings.

Positions picked by their content are put into buckets by a short gram, and
buckets are refined by the names of longer text at offsets around it. Positions
alone in a bucket are done at any step; see ``repeats``.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from logscope.llm.common import text_bytes
from logscope.llm.repeats import covered, repeated_spans


def byte_symbols(text: bytes) -> np.ndarray:
    return np.frombuffer(text, np.uint8)


def remove_repeated_strings(docs: DataFrame, length: int = 100) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept`` for every row, on UTF-8 bytes.

    A byte goes when it lies in a string of ``length`` bytes that also starts
    earlier: in a document with a smaller ``doc_id`` or further ahead in the same
    one. ``n_spans`` counts the removed runs; ``kept`` holds the other bytes, which may begin or end
    inside a character. NULL texts are empty; rows with a NULL id are neither changed nor used for comparison;
    rows that share an id count as one document. Other columns are ignored.
    """
    def remove(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for doc_id, text, spans in zip(frame["doc_id"], frame["text"], frame["spans"]):
                gone = covered(spans, len(text), length)
                kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
                runs = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
                rows.append((doc_id, len(text), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest(), kept))
            yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]).astype({"doc_id": "Int64"})

    return repeated_spans(text_bytes(docs), length, 12, byte_symbols, inside=True).mapInPandas(
        remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
