"""Documents as token ids, cut into pieces that fit a training sequence."""

import os
from collections.abc import Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col
from tokenizers import Tokenizer

from macropanel.llm.words import split_batches

ID_BYTES = 4
_WHITESPACE_PROBE_TEXT = "It's  one,\ttwo\n3 ."
# New words are encoded this many at a time, with a rare word of one token between them.
_WORDS_PER_CALL = 256
_SEPARATOR = "~"
_MAX_CACHE_BYTES = 32 * 2**20
_SPLIT_BATCH_BYTES = 8 * 2**20


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_file: str, end_id: int, max_length: int
) -> DataFrame:
    """Each row's token ids and a closing `end_id`, cut after every `max_length` of them.

    A piece has its `doc_id`, its `start` and `length` in tokens, the document's `doc_tokens` and
    its `ids` as little-endian unsigned 32-bit numbers. A null or empty text is the end id alone.
    Every row is encoded whole, whatever its id and however often it is repeated. Other columns are
    ignored. `tokenizer_file` is a JSON file of the `tokenizers` library; executors do not need it.
    """
    definition = Path(tokenizer_file).read_text("utf-8")
    per_worker = docs.sparkSession.sparkContext.broadcast({"definition": definition})
    piece_bytes = max_length * ID_BYTES

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A worker keeps its copy of a broadcast between tasks, and with it the words it has seen.
        kept = per_worker.value
        if "encoder" not in kept:
            kept["encoder"] = _CachingEncoder(kept["definition"])
        for batch, encoded in kept["encoder"].encode(batches):
            documents = (
                np.append(ids, end_id).astype("<u4").tobytes() for ids in encoded
            )
            rows, starts, totals, pieces = zip(
                *(
                    (
                        row,
                        at // ID_BYTES,
                        len(ids) // ID_BYTES,
                        ids[at : at + piece_bytes],
                    )
                    for row, ids in enumerate(documents)
                    for at in range(0, len(ids), piece_bytes)
                )
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(list(rows)),
                    "start": starts,
                    "length": [len(piece) // ID_BYTES for piece in pieces],
                    "doc_tokens": totals,
                    "ids": pieces,
                }
            )

    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return docs.select(col("doc_id").cast("long"), "text").mapInArrow(cut, schema)


def unpack_ids(ids: Column | str) -> Column:
    """Packed `ids` as an array of integers."""

    def unpack(packed: pa.Array) -> pa.Array:
        arrays = [np.frombuffer(content, "<i4") for content in packed.to_pylist()]
        return pa.array(arrays, pa.list_(pa.int32()))

    return arrow_udf(unpack, "array<int>")(ids)


class _CachingEncoder:
    """A tokenizer that encodes each distinct word only once, if white space only separates."""

    def __init__(self, definition: str):
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._separator = self._ids(_SEPARATOR)
        word_by_word = [
            token
            for word in _WHITESPACE_PROBE_TEXT.split()
            for token in self._ids(word)
        ]
        self._by_word = (
            len(self._separator) == 1
            and self._ids(_WHITESPACE_PROBE_TEXT) == word_by_word
        )
        self._forget()

    def encode(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, list]]:
        """Small batches of the rows, each with the ids of its texts."""
        for batch in split_batches(batches, "text", _SPLIT_BATCH_BYTES):
            documents = self._documents(batch["text"].fill_null(""))
            for rows in split_batches([batch], "text"):
                yield rows, [next(documents) for _ in range(len(rows))]

    def _documents(self, texts: pa.Array) -> Iterator[Sequence[int]]:
        if not self._by_word:
            return (self._ids(text.as_py()) for text in texts)
        split = pc.ascii_split_whitespace(texts)
        words = split.flatten().dictionary_encode()
        known = self._ids_of_words(words.dictionary)
        bounds = pairwise(split.offsets.to_pylist())
        return (
            known.take(words.indices[start:end]).flatten().to_numpy()
            for start, end in bounds
        )

    def _ids_of_words(self, words: pa.Array) -> pa.ListArray:
        if self._words.nbytes + self._word_ids.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        # Looked up this way round, the hash table holds the batch's words and not all known ones.
        found = pc.index_in(self._words, words)
        places = np.full(len(words), -1)
        places[found.drop_null()] = pc.indices_nonzero(found.is_valid())
        new = words.filter(places < 0).cast(pa.string())
        groups = pa.ListArray.from_arrays(
            [*range(0, len(new), _WORDS_PER_CALL), len(new)], new
        )
        encoded = map(
            self._encode_group, groups, pc.binary_join(groups, f" {_SEPARATOR} ")
        )
        places = np.where(
            places < 0, len(self._words) + np.cumsum(places < 0) - 1, places
        )
        self._word_ids = pa.concat_arrays([self._word_ids, *encoded])
        self._words = pa.concat_arrays([self._words, new])
        return self._word_ids.take(places)

    def _encode_group(
        self, words: pa.ListScalar, joined: pa.StringScalar
    ) -> pa.ListArray:
        ids = np.array(self._ids(joined.as_py()) + self._separator, np.uint32)
        ends = np.flatnonzero(ids == self._separator[0])
        if len(ends) != len(words):
            return pa.array(map(self._ids, words.as_py()), self._word_ids.type)
        offsets = np.append(0, ends - np.arange(len(ends))).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, np.delete(ids, ends))

    def _forget(self) -> None:
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], pa.list_(pa.uint32()))

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids
