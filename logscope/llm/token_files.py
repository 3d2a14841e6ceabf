"""Token ids in Arrow files: equal-length sequences and masks that readers map without copying.

Documents are tokenized in ascending ``doc_id`` order into one stream of ids,
cut into sequences of equal length. Each range of documents becomes one Arrow
file whose record batches hold fixed-size lists. A small index table says where
each document starts.
"""

from __future__ import annotations

import os
import threading
import uuid
import zlib
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logscope.llm.common import text_bytes

SEQUENCES_PER_BATCH = 256
CACHED_WORDS = 1_200_000
TEXTS_PER_CALL, WORDS_PER_CALL = 500, 64
IDLE_SECONDS = 3
_ENCODERS: dict[int, WordEncoder] = {}
_RELEASES: list[threading.Timer] = []


class WordEncoder:
    """Encodes texts word by word and remembers the ids of words it has seen.

    For a vocabulary that drops white space this gives the ids of the whole
    text, several times faster. The memory is emptied when it is full. New words
    are encoded many at a time, with a line break between them, which no word holds.
    """

    def __init__(self, model: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(model)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.tokenizer.add_special_tokens(["\n"])
        self.line_break = self.tokenizer.token_to_id("\n")
        self.known: dict[bytes, bytes] = {}

    def learn(self, words: list[bytes]) -> None:
        lines = [b"".join(w + b"\n" for w in words[i:i + WORDS_PER_CALL]).decode() for i in range(0, len(words), WORDS_PER_CALL)]
        encoded = self.tokenizer.encode_batch_fast(lines, add_special_tokens=False)
        ids = np.concatenate([np.empty(0, np.int64), *[np.array(e.ids, np.int64) for e in encoded]])
        data, width, start = ids.astype(self.dtype).tobytes(), self.dtype.itemsize, 0
        for word, end in zip(words, (np.flatnonzero(ids == self.line_break) * width).tolist()):
            self.known[word] = data[start:end]
            start = end + width

    def __call__(self, texts: Sequence[bytes]) -> Iterator[bytes]:
        """The ids of each text, as bytes."""
        for part in range(0, len(texts), TEXTS_PER_CALL):
            split = [t.split() for t in texts[part:part + TEXTS_PER_CALL]]
            words = set().union(*split)
            fresh = words.difference(self.known)
            if len(self.known) + len(fresh) > CACHED_WORDS:
                self.known = {w: self.known[w] for w in words if w in self.known}
            self.learn(list(fresh))
            for found in split:
                yield b"".join(map(self.known.__getitem__, found))


def encoder_for(model: str) -> WordEncoder:
    """The process's encoder for a tokenizer definition; Python workers serve many tasks and keep it from one to the next."""
    while _RELEASES:
        _RELEASES.pop().cancel()
    key = zlib.crc32(model.encode())
    encoder = _ENCODERS[key] = _ENCODERS.get(key) or WordEncoder(model)
    return encoder


def release_encoders() -> None:
    """Forget the process's encoders unless a task asks for one within ``IDLE_SECONDS``. Workers outlive
    the job, and the words they remember, some hundred MB, would be missing in the jobs that follow."""
    timer = threading.Timer(IDLE_SECONDS, _ENCODERS.clear)
    timer.daemon = True
    timer.start()
    _RELEASES.append(timer)


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The Arrow file system of a URI or plain path, and the path inside it."""
    return fs.FileSystem.from_uri(path) if ":/" in path else (fs.LocalFileSystem(), path)


class SequenceWriter:
    """Appends ids to an Arrow file in batches of equal-length sequences; the last one is padded and masked."""

    def __init__(self, path: str, dtype: np.dtype, length: int):
        self.length, self.dtype, self.waiting, self.written = length, dtype, bytearray(), 0
        kind = pa.from_numpy_dtype(dtype)
        self.schema = pa.schema([("ids", pa.list_(kind, length)), ("mask", pa.list_(pa.bool_(), length))])
        system, inner = file_system(path)
        system.create_dir(inner.rpartition("/")[0], recursive=True)
        self.sink = system.open_output_stream(inner)
        self.writer = pa.ipc.new_file(self.sink, self.schema)

    def _write(self, ids: np.ndarray, filled: int) -> None:
        mask = np.arange(len(ids)) < filled
        lists = [pa.FixedSizeListArray.from_arrays(pa.array(a), self.length) for a in (ids, mask)]
        self.writer.write_batch(pa.record_batch(lists, schema=self.schema))

    def append(self, ids: bytes) -> None:
        self.waiting += ids
        self.written += len(ids) // self.dtype.itemsize
        size = SEQUENCES_PER_BATCH * self.length * self.dtype.itemsize
        while len(self.waiting) >= size:
            self._write(np.frombuffer(bytes(self.waiting[:size]), self.dtype), size)
            del self.waiting[:size]

    def close(self) -> None:
        rest = np.frombuffer(bytes(self.waiting), self.dtype)
        if len(rest):
            self._write(np.pad(rest, (0, -len(rest) % self.length)), len(rest))
        self.writer.close()
        self.sink.close()


class SequenceReader:
    """Random access to the ids of one file; local files are memory-mapped."""

    def __init__(self, path: str):
        system, inner = file_system(path)
        local = isinstance(system, fs.LocalFileSystem)
        self.file = pa.ipc.open_file(pa.memory_map(inner) if local else system.open_input_file(inner))
        self.length = self.file.schema.field("ids").type.list_size

    def ids(self, start: int, count: int) -> np.ndarray:
        """``count`` ids from position ``start``; a view of the file where they lie in one batch."""
        size, parts = SEQUENCES_PER_BATCH * self.length, []
        while count:
            batch, offset = divmod(start, size)
            values = self.file.get_batch(batch).column("ids").flatten().to_numpy(zero_copy_only=True)
            parts.append(values[offset:offset + count])
            start, count = start + len(parts[-1]), count - len(parts[-1])
        return parts[0] if len(parts) == 1 else np.concatenate(parts) if parts else np.empty(0, np.uint16)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 1, length: int = 2048) -> DataFrame:
    """Write every text (NULL: empty) as ids followed by ``end_id`` and return the stored index:
    ``doc_id, file, start, n_tokens``, with ``start`` counted over all files.

    ``tokenizer`` is the definition (JSON text) of a vocabulary that drops white
    space. Files follow each other in ascending ``doc_id`` (NULL first), repeated
    ids in an order fixed by their texts. A task that is run again writes a new
    file; only files named in the index count. An empty table gives an empty index.
    """
    spark = docs.sparkSession
    model = spark.sparkContext.broadcast(tokenizer)

    def encode(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, path, writer = encoder_for(model.value), f"{folder}/{uuid.uuid4().hex}.arrow", None
        end = np.array([end_id], encoder.dtype).tobytes()
        for frame in frames:
            starts, counts = [], []
            for ids in encoder(frame["text"].tolist()):
                writer = writer or SequenceWriter(path, encoder.dtype, length)
                starts.append(writer.written)
                writer.append(ids + end)
                counts.append(writer.written - starts[-1])
            yield pd.DataFrame({"doc_id": frame["doc_id"], "file": path, "start": starts, "n_tokens": counts})
        if writer:
            writer.close()
        release_encoders()

    ordered = text_bytes(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    index = f"{folder}/index"
    ordered.mapInPandas(encode, "doc_id long, file string, start long, n_tokens long").write.parquet(index)
    stored = spark.read.parquet(index)
    files = stored.groupBy("file").agg(F.sum("n_tokens").alias("_n"), F.min("doc_id").alias("_first"))
    before = Window.partitionBy(F.lit(0)).orderBy(F.col("_first").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    return stored.join(files, "file").select("doc_id", "file", F.col("start").alias("file_start"), "n_tokens",
                                             (F.col("_before") + F.col("start")).alias("start"))


def read_token_digests(index: DataFrame) -> DataFrame:
    """Read every document's ids back from the files: ``doc_id, start, n_tokens, ids_crc32``,
    the checksum taken over the ids as little-endian unsigned 32-bit integers."""
    def digest(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        name, reader = None, None
        for frame in frames:
            sums, counts = [], []
            for path, start, count in zip(frame["file"], frame["file_start"], frame["n_tokens"]):
                if path != name:
                    name, reader = path, SequenceReader(path)
                ids = reader.ids(start, count)
                sums.append(zlib.crc32(ids.astype("<u4").tobytes()))
                counts.append(len(ids))
            yield pd.DataFrame({"doc_id": frame["doc_id"], "start": frame["start"], "n_tokens": counts, "ids_crc32": sums})

    return index.mapInPandas(digest, "doc_id long, start long, n_tokens long, ids_crc32 long")
