"""Tokenize documents and pack them into fixed-length training sequences."""

import os
import string
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.llm.wordhash import LOWER, word_spans

CAPACITY = 4096
END_ID = 1
OPEN_BINS = 1 << 15
MARKS = string.punctuation.encode()
#: Words whose ids a Python worker remembers; with their ids they take about 150 MB.
REMEMBERED = 700_000


class WordIds:
    """Token ids of whole texts, put together from the remembered ids of their words.

    The tokenizer drops white space and never joins text across it, so the ids of a text
    are those of its words in order; it also parts letters from the marks after them.
    Words are the same in upper and lower case to it.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.known: dict[bytes, np.ndarray] = {}

    def _encode(self, texts: list[bytes]) -> list[np.ndarray]:
        found = self.tokenizer.encode_batch_fast([t.decode() for t in texts], add_special_tokens=False)
        return [np.array(e.ids, dtype="<u4") for e in found]

    def _learn(self, words: list[bytes]) -> None:
        """Remember the ids of ``words``; those made of letters are encoded as one text."""
        marks = {w: w[len(w.rstrip(MARKS)) :] for w in words}
        cores = {w[: len(w) - len(m)] for w, m in marks.items()}.difference(self.known)
        letters = [w for w in cores if w.decode().isalpha()]
        ids = self._encode([b"\n".join(letters)])[0]
        ends = np.flatnonzero(self.ends_word[ids]) + 1
        if len(ends) == len(letters):
            lows = [0, *ends.tolist()][:-1]
            self.known.update({w: ids[a:b] for w, a, b in zip(letters, lows, ends.tolist(), strict=True)})
        new_marks = list({*marks.values()}.difference(self.known))
        self.known.update(zip(new_marks, self._encode(new_marks), strict=True))
        others = []
        for word, mark in marks.items():
            core = word[: len(word) - len(mark)]
            if mark and core in self.known and core.decode().isalpha():
                self.known[word] = np.concatenate((self.known[core], self.known[mark]))
            elif word not in self.known:
                others.append(word)
        self.known.update(zip(others, self._encode(others), strict=True))

    def ids(self, texts: list[bytes]) -> list[np.ndarray]:
        """For each UTF-8 text its ids as little-endian unsigned 32-bit numbers."""
        whole = b"\n".join(texts).translate(LOWER)
        hashes, starts, ends = word_spans(whole)
        _, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        words = [whole[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist(), strict=True)]
        if len(self.known) > REMEMBERED:
            self.known = {w: self.known[w] for w in words if w in self.known}
        self._learn([w for w in words if w not in self.known])
        found = [self.known[w] for w in words]

        # Lay the ids of every word occurrence side by side.
        sizes = np.array([len(ids) for ids in found], dtype=np.int64)
        table = np.concatenate(found) if found else np.empty(0, "<u4")
        counts = sizes[which]
        upto = np.concatenate(([0], np.cumsum(counts)))
        source = np.repeat((np.cumsum(sizes) - sizes)[which] - upto[:-1], counts) + np.arange(upto[-1])
        stream = table[source]
        text_ends = np.cumsum([len(t) + 1 for t in texts])
        parts = np.split(stream, upto[np.searchsorted(starts, text_ends[:-1])])
        for row, text in enumerate(texts):
            if b"<|" in text:  # may spell a special token, which upper case would not
                parts[row] = self._encode([text])[0]
        return parts


@cache
def word_ids(tokenizer_file: str) -> WordIds:
    """The one encoder of a Python worker, which keeps the words it knows from task to task.

    Tasks must reach it by this module's name: what a nested function refers to is copied into each task.
    """
    return WordIds(tokenizer_file)


def batches_of(texts: list[bytes], size: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Ranges of ``texts`` of about ``size`` bytes each."""
    low = total = 0
    for k, text in enumerate(texts):
        total += len(text)
        if total >= size:
            yield low, k + 1
            low, total = k + 1, 0
    if low < len(texts):
        yield low, len(texts)


def token_pieces(
    documents: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end_id: int = END_ID
) -> DataFrame:
    """One row per piece: doc_id, piece, start, length and ``ids`` (binary, 4 bytes per token).

    A document is its text's ids and then ``end_id``; a null text has that id alone. Only
    documents of more than ``capacity`` tokens are cut, the last piece taking the rest.
    ``start`` counts the document's tokens before the piece. Repeated rows give repeated pieces.
    """
    doc_type = documents.schema["doc_id"].dataType
    fields = [("piece", T.IntegerType()), ("start", T.LongType()), ("length", T.LongType()), ("ids", T.BinaryType())]
    schema = T.StructType([T.StructField("doc_id", doc_type), *(T.StructField(n, t) for n, t in fields)])
    end = np.array([end_id], dtype="<u4")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_ids(tokenizer_file)
        for whole in batches:
            texts = [t or b"" for t in whole.column(1).cast(pa.binary()).to_pylist()]
            for first, last in batches_of(texts):
                rows, piece, start, length, ids = [], [], [], [], []
                for row, found in enumerate(encoder.ids(texts[first:last]), first):
                    tokens = np.concatenate((found, end))
                    for k, low in enumerate(range(0, len(tokens), capacity)):
                        part = tokens[low : low + capacity]
                        rows.append(row)
                        piece.append(k)
                        start.append(low)
                        length.append(len(part))
                        ids.append(part.tobytes())
                columns = [
                    whole.column(0).take(pa.array(rows)),
                    pa.array(piece, pa.int32()),
                    pa.array(start, pa.int64()),
                    pa.array(length, pa.int64()),
                    pa.array(ids, pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return documents.select("doc_id", "text").mapInArrow(cut, schema)


class OpenBins:
    """Best fit among a bounded number of open bins, held in a bitset keyed by free space."""

    def __init__(self, capacity: int, limit: int, first_id: int):
        self.capacity, self.limit, self.next_id = capacity, limit, first_id
        self.spaces = 0
        self.bins: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.count = 0

    def _take(self, free: int) -> int:
        found = self.bins[free].pop()
        if not self.bins[free]:
            self.spaces ^= 1 << free
        self.count -= 1
        return found

    def place(self, length: int) -> tuple[int, int]:
        """Put an item into the fullest bin that holds it: the bin's id and the item's offset."""
        fits = self.spaces >> length
        if fits:
            free = length + (fits & -fits).bit_length() - 1
            found = self._take(free)
        else:
            free, found = self.capacity, self.next_id
            self.next_id += 1
        left = free - length
        if left:
            if self.count >= self.limit:  # the fullest bin closes
                self._take((self.spaces & -self.spaces).bit_length() - 1)
            self.bins[left].append(found)
            self.spaces |= 1 << left
            self.count += 1
        return found, self.capacity - free


def pack_best_fit(pieces: DataFrame, capacity: int = CAPACITY, open_bins: int = OPEN_BINS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: each fills a gap in some sequence.

    Pieces (``length`` from 1 to ``capacity``) are spread over tasks by their doc_id and
    piece number, and each task packs its share, longest first. Only a task's last sequences
    stay partly empty, so the loss does not grow with the data. All other columns are carried
    along; columns named sequence_id or offset are replaced.
    """
    pieces = pieces.drop("sequence_id", "offset")
    schema = T.StructType([*pieces.schema, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = OpenBins(capacity, open_bins, TaskContext.get().partitionId() << 40)
        for batch in batches:
            placed = [bins.place(n) for n in batch.column("length").to_pylist()]
            ids, offsets = zip(*placed, strict=True) if placed else ((), ())
            columns = [*batch.columns, pa.array(ids, pa.int64()), pa.array(offsets, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    spread = pieces.repartition(F.xxhash64("doc_id", "piece"))
    return spread.sortWithinPartitions(F.desc("length"), "doc_id", "piece").mapInArrow(pack, schema)
