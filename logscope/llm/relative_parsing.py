"""Remove passages that repeat earlier documents.

Word grams of all documents, picked by their content, are indexed. Stretches
around a gram that repeat as a whole become duplicate spans at once; only
those that match in part are compared window by window; see ``repeats``.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from logscope.llm.common import hash_words, text_bytes
from logscope.llm.repeats import covered, repeated_spans


def word_symbols(text: bytes) -> np.ndarray:
    return hash_words(text.split())


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_sha256, kept_text`` for every row.

    A word goes when it lies in ``window`` consecutive words that also start in a
    document with a smaller ``doc_id``. What stays is joined by single spaces.
    NULL and empty texts have no words; rows with a NULL id are neither changed
    nor used as reference; rows that share an id count as one document. Other columns are ignored.
    """
    def remove(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for doc_id, text, spans in zip(frame["doc_id"], frame["text"], frame["spans"]):
                words = text.split()
                gone = covered(spans, len(words), window)
                kept = b" ".join(w for w, g in zip(words, gone.tolist()) if not g)
                rows.append((doc_id, len(words), int(gone.sum()), hashlib.sha256(kept).hexdigest(), kept.decode()))
            yield pd.DataFrame(rows, columns=["doc_id", "n_words", "n_removed", "kept_sha256", "kept_text"]).astype({"doc_id": "Int64"})

    return repeated_spans(text_bytes(docs), window, 2, word_symbols, inside=False).mapInPandas(
        remove, "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string")
