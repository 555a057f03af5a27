"""A byte-level BPE tokenizer shared across executors, with a cache for common words."""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Sequence
from functools import cached_property
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from larder.llm.corpus import Shared

DEFAULT_FILE = "byte_bpe_50k.json"
CACHED_PIECES = 1_000_000
MAX_CACHED_BYTES = 40
PIECES_PER_CALL = 500

_ID = np.dtype(np.uint32)
_PLAIN_TOKEN = re.compile(r"[!-+/-~-]+")


def default_tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)


class Encoder:
    """Encode full texts to the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``."""

    def __init__(self, definition: str):
        self.definition = definition
        self.by_word = _encodes_words_independently(json.loads(definition))
        self._known = self._known_ids = pa.array([], pa.large_binary())

    @classmethod
    def shared(cls, spark: SparkSession, path: str | None = None) -> Shared:
        """Load a shared encoder from a local ``tokenizers`` file. The encoder and its word cache
        persist for the lifetime of each Python worker."""
        definition = Path(path or default_tokenizer_path()).read_text(encoding="utf-8")
        return Shared(spark, cls(definition))

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """Return the token ids for each UTF-8 text. Requires at least one text."""
        if not self.by_word:
            return [
                np.frombuffer(self._ids(text.decode(errors="replace")), _ID)
                for text in texts
            ]
        data = b"".join(texts)
        text_offsets = np.cumsum([0, *map(len, texts)])
        is_boundary = _pretoken_boundary_mask(np.frombuffer(data, np.uint8))
        is_boundary[text_offsets] = True
        splits = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(splits), pa.py_buffer(data)]
        pieces = pa.Array.from_buffers(pa.large_binary(), len(splits) - 1, buffers)
        pieces = pieces.dictionary_encode()
        _, offsets, ids = (
            self._look_up(pieces.dictionary).take(pieces.indices).buffers()
        )
        bounds = np.frombuffer(offsets, np.int64, len(splits))[
            np.searchsorted(splits, text_offsets)
        ]
        ids = np.frombuffer(ids, np.uint8, bounds[-1]).view(_ID)
        return np.split(ids, bounds[1:-1] // _ID.itemsize)

    def largest_id(self) -> int:
        return len(self._token_bytes) - 1

    def _look_up(self, pieces: pa.Array) -> pa.Array:
        """Return the token ids for distinct pieces, caching short pieces in two flat arrays."""
        if len(self._known) > CACHED_PIECES:
            # Common words tend to be cached early, so evict the newer half.
            oldest = slice(CACHED_PIECES // 2)
            self._known, self._known_ids = self._known[oldest], self._known_ids[oldest]
        positions = pc.index_in(self._known, pieces)
        hit_indices = positions.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(pieces)), hit_indices)
        new_pieces = pieces.take(miss_indices)
        new_ids = self._encode_new(new_pieces)
        ids = pa.concat_arrays([self._known_ids.filter(positions.is_valid()), new_ids])
        is_cacheable = pc.less_equal(pc.binary_length(new_pieces), MAX_CACHED_BYTES)
        self._known = pa.concat_arrays([self._known, new_pieces.filter(is_cacheable)])
        self._known_ids = pa.concat_arrays(
            [self._known_ids, new_ids.filter(is_cacheable)]
        )
        return ids.take(np.argsort(np.append(hit_indices, miss_indices)))

    def _encode_new(self, pieces: pa.Array) -> pa.Array:
        encoded_batches = map(
            self._encode_together, batched(pieces.to_pylist(), PIECES_PER_CALL)
        )
        return pa.array([*chain.from_iterable(encoded_batches)], pa.large_binary())

    def _encode_together(self, pieces: Sequence[bytes]) -> list[bytes]:
        """Encode pieces, batching plain words into one call and splitting ids by token length."""
        texts = [piece.decode(errors="replace") for piece in pieces]
        words = [text for text in texts if text[0] in " \n" and not text[-1].isspace()]
        ids = self._ids("".join(words))
        token_ends = np.cumsum(self._token_bytes[np.frombuffer(ids, _ID)])
        word_ends = np.cumsum([len(word.encode()) for word in words])
        ends = (
            np.searchsorted(token_ends, word_ends, side="right") * _ID.itemsize
        ).tolist()
        ids_by_word = {
            word: ids[start:end] for word, start, end in zip(words, [0, *ends], ends)
        }
        return [ids_by_word.get(text) or self._ids(text) for text in texts]

    def _ids(self, text: str) -> bytes:
        [encoding] = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return array("I", encoding.ids).tobytes()

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Each Spark task has one core, so disable the library's multithreading.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """Token byte lengths, indexed by id. A byte-level vocabulary has one character per byte."""
        vocabulary = self._tokenizer.get_vocab()
        lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        lengths[list(vocabulary.values())] = list(map(len, vocabulary))
        return lengths


class RankEncoder(Encoder):
    """An encoder that uses tiktoken as a fast path for uncached alphabetic words.

    tiktoken applies merges in token id order, so it is only used if the merges are sorted by id.
    """

    def __init__(self, definition: str):
        super().__init__(definition)
        self._by_rank = self.by_word and _merges_are_sorted_by_id(
            json.loads(definition)
        )

    def _encode_new(self, pieces: pa.Array) -> pa.Array:
        is_word = pc.and_(
            pc.match_substring_regex(pieces.view(pa.large_string()), r"^[ \n]\pL+$"),
            pc.less_equal(pc.binary_length(pieces), MAX_CACHED_BYTES),
        )
        if not (self._by_rank and is_word.true_count):
            return super()._encode_new(pieces)
        _, offsets, data = pieces.filter(is_word).buffers()
        word_offsets = np.frombuffer(offsets, np.int64, is_word.true_count + 1)
        ids = self._ranks.encode_to_numpy(
            data[: word_offsets[-1]].to_pybytes().decode()
        )
        bounds = np.searchsorted(
            np.cumsum(self._token_bytes[ids]), word_offsets, side="right"
        )
        buffers = [None, pa.py_buffer(bounds * _ID.itemsize), pa.py_buffer(ids)]
        word_ids = pa.Array.from_buffers(pa.large_binary(), is_word.true_count, buffers)
        fallback_ids = super()._encode_new(pieces.filter(pc.invert(is_word)))
        sort_indices = pc.array_sort_indices(is_word, order="descending")
        return pa.concat_arrays([word_ids, fallback_ids]).take(np.argsort(sort_indices))

    @cached_property
    def _ranks(self) -> tiktoken.Encoding:
        """The vocabulary as a tiktoken encoding.

        The vocabulary maps visible bytes to themselves and the rest to code points from 256 up.
        """
        visible = [
            byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
        ]
        byte_decoder = dict(
            enumerate((byte for byte in range(256) if byte not in visible), 256)
        )
        tokens = self._tokenizer.get_vocab(with_added_tokens=False).items()
        ranks = {
            token.translate(byte_decoder).encode("latin-1"): rank
            for token, rank in tokens
        }
        pattern = r"\n| ?[^ \n]+"
        return tiktoken.Encoding(
            "words", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )


def _merges_are_sorted_by_id(definition: dict) -> bool:
    model = definition["model"]
    added_tokens = definition.get("added_tokens", [])
    if model.get("type") != "BPE" or any(
        token["content"].isalpha() for token in added_tokens
    ):
        return False
    merge_ids = [
        model["vocab"].get("".join(pair).replace(" ", ""), -1)
        for pair in model["merges"]
    ]
    base_vocab = model["vocab"].keys() - {token["content"] for token in added_tokens}
    return len(base_vocab) == 256 + len(merge_ids) and bool(
        (np.diff(merge_ids) > 0).all()
    )


def _pretoken_boundary_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of guaranteed pre-token boundaries for offsets 0 through ``len(data)``.

    The byte-level pre-tokenizer splits before whitespace that follows non-whitespace, and before a
    period or comma that follows a letter. No whitespace character has a UTF-8 lead byte from C3 to
    E0, or from E4 up.
    """
    padded = np.concatenate([np.zeros(3, np.uint8), data, np.zeros(1, np.uint8)])
    prev3, prev2, prev1, curr = (
        padded[start : start + len(data) + 1] for start in range(4)
    )
    after_multibyte_nonspace = (prev2 >= 0xC3) | (prev3 == 0xE0) | (prev3 >= 0xE4)
    after_nonspace = (prev1 > 0x20) & ((prev1 < 0x80) | after_multibyte_nonspace)
    after_letter = ((prev1 | 0x20) >= ord("a")) & ((prev1 | 0x20) <= ord("z"))
    is_space = (curr == ord(" ")) | (curr == ord("\n"))
    is_punct = (curr == ord(".")) | (curr == ord(","))
    return (after_nonspace & is_space) | (after_letter & is_punct)


def _encodes_words_independently(definition: dict) -> bool:
    """Return whether encoding word by word produces the same ids as encoding the full text."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        definition.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition["model"].get("dropout")
        and not any(
            token["rstrip"]
            or token["single_word"]
            or not _PLAIN_TOKEN.fullmatch(token["content"])
            for token in definition.get("added_tokens", [])
        )
    )
