"""Tokenize full documents using a tokenizer file from the ``tokenizers`` library."""

import json
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from cartilha.llm.frames import doc_id, text_or_empty
from cartilha.llm.tasks import limit_arrow_batch_bytes, slice_by_bytes

# Token ids are stored in the binary format that trainers memory-map: little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

_TEXT_BATCH_BYTES = 2 * 1024**2
_WORD_CACHE_BYTES = 5 * 1024**2

# Possible lead bytes of a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]


def tokenize(docs: DataFrame, tokenizer_path: str, eos_id: int = 0) -> DataFrame:
    """Return ``doc_id`` and ``token_ids`` per row: the full text encoded without special tokens, then ``eos_id``.

    Null or empty text yields only ``eos_id``. Document ids may be null or duplicated, other columns are ignored, and
    empty input yields empty output. The tokenizer file is read on the driver and broadcast to the executors.
    """
    limit_arrow_batch_bytes(docs.sparkSession)
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_bc.value)
        eos_bytes = np.array([eos_id], ID_TYPE).tobytes()
        for batch in batches:
            for chunk in slice_by_bytes(batch, "text", _TEXT_BATCH_BYTES):
                encoded = pa.array(
                    [
                        ids.tobytes() + eos_bytes
                        for ids in encoder.encode(chunk["text"])
                    ],
                    pa.binary(),
                )
                yield pa.record_batch({"doc_id": chunk["doc_id"], "token_ids": encoded})

    return docs.select(doc_id(), text_or_empty()).mapInArrow(
        encode_partition, "doc_id bigint, token_ids binary"
    )


class Encoder:
    """Batch text encoder. For byte-level BPE, it encodes word by word with a bounded word cache.

    The token ids match full-text encoding, because such a tokenizer always starts a new token at a space followed by
    a non-whitespace character, and at a comma or period that follows a letter, regardless of earlier context.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        self._by_word = _is_plain_byte_level(config)
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._may_start_word = np.ones(256, bool)
        self._may_start_word[
            _WHITESPACE_LEAD_BYTES
            + [token["content"].encode()[0] for token in config["added_tokens"]]
        ] = 0
        self._forget()

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Return the token ids of each text. ``texts`` must not contain nulls."""
        if not self._by_word:
            return (np.array(self._ids(text.as_py()), ID_TYPE) for text in texts)
        data, text_offsets = _to_bytes_and_offsets(texts)
        is_boundary = self._word_starts(data)
        before_punct = np.flatnonzero((data[1:] == ord(",")) | (data[1:] == ord(".")))
        is_boundary[
            before_punct[
                (data[before_punct] >= ord("a")) & (data[before_punct] <= ord("z"))
            ]
            + 1
        ] = True
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        encoded = self._look_up(_to_string_array(data, word_offsets))
        text_ends = encoded.offsets.to_numpy()[
            np.searchsorted(word_offsets, text_offsets[1:-1])
        ]
        return iter(np.split(encoded.values.to_numpy(), text_ends))

    def _forget(self) -> None:
        self._known, self._known_ids = pa.array([], pa.large_string()), pa.array(
            [], pa.large_list(pa.uint32())
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each word, encoding only the distinct cache misses."""
        if self._known.nbytes > _WORD_CACHE_BYTES:
            self._forget()
        n_cached = len(self._known)
        dict_encoded = pc.dictionary_encode(pa.concat_arrays([self._known, words]))
        self._known = dict_encoded.dictionary
        self._known_ids = pa.concat_arrays(
            [self._known_ids, self._encode_words(self._known[n_cached:])]
        )
        return self._known_ids.take(dict_encoded.indices[n_cached:])

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words in concatenated chunks to reduce tokenizer calls, then split per word by token byte length."""
        data, offsets = _to_bytes_and_offsets(words)
        is_chunk_start = ~self._word_starts(data)[offsets] | (
            np.arange(len(offsets)) % 256 == 0
        )
        # A single-space word must not be treated as the leading space of the next word.
        is_chunk_start[:-1] |= np.diff(offsets) == 1
        chunks = _to_string_array(data, offsets[is_chunk_start]).to_pylist()
        ids = np.fromiter(chain.from_iterable(map(self._ids, chunks)), ID_TYPE)
        return pa.LargeListArray.from_arrays(
            np.searchsorted(np.cumsum(self._token_bytes[ids]), offsets, "right"), ids
        )

    def _word_starts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask over all offsets, including the end, marking spaces followed by a non-whitespace character."""
        is_word_start = np.zeros(len(data) + 1, bool)
        space_offsets = np.flatnonzero(data[:-1] == ord(" "))
        is_word_start[space_offsets] = self._may_start_word[data[space_offsets + 1]]
        return is_word_start

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    added_text = "".join(token["content"] for token in config["added_tokens"])
    return (
        (pre_tokenizer.get("type"), model.get("type"), config["normalizer"])
        == ("ByteLevel", "BPE", None)
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and added_text.isascii()
        and set(" ,.").isdisjoint(added_text)
        and not any(
            token["lstrip"] or token["rstrip"] for token in config["added_tokens"]
        )
    )


def _to_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of ``texts`` and their ``len(texts) + 1`` boundary offsets."""
    texts = texts.cast(pa.large_string())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
