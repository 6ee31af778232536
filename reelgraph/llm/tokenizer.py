"""Tokenize texts with a `tokenizers` JSON file, calling the library only once per distinct pre-token.

A BPE tokenizer splits a text into pre-tokens and applies merges within each one. This module splits texts only at
guaranteed pre-token boundaries, so concatenating the segments' token ids reproduces those of the full text. Most
segments are a single pre-token; the library splits the rest. Texts are passed through unsplit if the tokenizer's
splitting rules are not recognized.
"""

import json
import os
import re
import string
from collections.abc import Callable, Iterator
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from reelgraph.llm.batches import (
    BATCH_BYTES,
    Batches,
    binary_array,
    flatten_to_bytes,
    lengths_to_offsets,
    split_batches_by_bytes,
)
from reelgraph.llm.tables import select_ids_and_texts
from reelgraph.llm.words import hash_spans

# Storage format of token ids in a binary column.
ID_TYPE = np.dtype("<u4")
CACHE_SLOTS = 1 << 23
CACHE_BYTES = 48 << 20
PIECES_PER_CALL = 512

# Normalizers and pre-tokenizers that need no context across the start of whitespace or punctuation.
LOCAL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WORD_SPLITTERS = [
    [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}],
    [
        {
            "type": "Split",
            "pattern": {"Regex": WORD_PATTERN},
            "behavior": "Removed",
            "invert": True,
        },
        {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
    ],
]

_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_PLAIN_WORD = re.compile(f" ?[{_LATIN_LETTERS}]+")
_OTHER, _SPACE, _ALPHANUMERIC, _MARK = range(4)
# The last two UTF-8 bytes of each non-ASCII character that is whitespace in any Unicode version.
_WIDE_SPACE_ENDS = np.zeros((256, 256), bool)
for _space in ["\u180e", *filter(str.isspace, map(chr, range(0x80, 0x3001)))]:
    _WIDE_SPACE_ENDS[tuple(_space.encode()[-2:])] = True


class PretokenizedBatch(NamedTuple):
    """Dictionary-encoded segments: text `t` consists of `distinct[i]` for `i` in `order[bounds[t]:bounds[t + 1]]`."""

    distinct: pa.Array
    order: np.ndarray
    bounds: np.ndarray


class CachingEncoder:
    """A tokenizer with a size-bounded cache of encoded segments."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._byte_kinds = _byte_kinds(json.loads(definition))
        self._spelling = self._letter_spelling() if any(self._byte_kinds) else None
        self._forget()

    def cut(self, texts: pa.Array) -> PretokenizedBatch:
        """Split texts before whitespace, between a word and trailing punctuation, and after a single newline."""
        raw, offsets = flatten_to_bytes(texts)
        data = np.frombuffer(raw, np.uint8)
        byte_kinds = np.frombuffer(
            b"\0" + raw.translate(self._byte_kinds) + b"\0", np.uint8
        )
        previous = byte_kinds[:-1]
        current = byte_kinds[1:]
        is_boundary = (current == _MARK) & (previous == _ALPHANUMERIC)
        spaces = np.flatnonzero((current == _SPACE) & (previous != _SPACE))
        spaces = spaces[
            ~_WIDE_SPACE_ENDS[
                data.take(spaces - 2, mode="clip"), data.take(spaces - 1, mode="clip")
            ]
        ]
        line_starts = spaces[data[spaces] == ord("\n")] + 1
        for positions in (
            spaces,
            line_starts[current[line_starts] == _ALPHANUMERIC],
            offsets,
        ):
            is_boundary[positions] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = binary_array(raw, boundaries).dictionary_encode()
        return PretokenizedBatch(
            segments.dictionary,
            segments.indices.to_numpy(),
            np.searchsorted(boundaries, offsets),
        )

    def merge(self, segments: pa.Array) -> pa.Array:
        """Return each segment's token ids as `ID_TYPE` bytes, tokenizing only cache misses."""
        if self._known.nbytes + self._known_ids.nbytes > CACHE_BYTES:
            self._forget()
        raw, offsets = flatten_to_bytes(segments)
        slots = hash_spans(raw, offsets[:-1], np.diff(offsets)) % CACHE_SLOTS
        entries = self._entry_at[slots]
        misses = np.flatnonzero(pc.not_equal(self._known.take(entries), segments))
        entries[misses] = self._entry_at[slots[misses]] = len(self._known) + np.arange(
            len(misses)
        )
        self._known_ids = pa.concat_arrays(
            [self._known_ids, *self._ask_library(segments.take(misses))]
        )
        self._known = pa.concat_arrays([self._known, segments.take(misses)])
        return self._known_ids.take(entries)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with `end_id` after each text, and the per-text offsets."""
        segments = self.cut(texts)
        raw, offsets = flatten_to_bytes(
            self.merge(segments.distinct).take(segments.order)
        )
        bounds = offsets[segments.bounds] // ID_TYPE.itemsize
        return np.insert(
            np.frombuffer(raw, ID_TYPE), bounds[1:], end_id
        ), bounds + np.arange(len(bounds))

    def _ask_library(self, segments: pa.Array) -> Iterator[pa.Array]:
        """Tokenize segments. A plain word is one pre-token, so it goes directly to the BPE model (3x faster)."""
        apply_bpe = self.tokenizer.model.tokenize
        translation_table = self._spelling
        for start in range(0, len(segments), PIECES_PER_CALL):
            texts = (
                segment.decode(errors="replace")
                for segment in segments.slice(start, PIECES_PER_CALL).to_pylist()
            )
            token_ids = [
                (
                    [token.id for token in apply_bpe(text.translate(translation_table))]
                    if translation_table and _PLAIN_WORD.fullmatch(text)
                    else self.tokenizer.encode(text, add_special_tokens=False).ids
                )
                for text in texts
            ]
            offsets = (
                lengths_to_offsets(np.fromiter(map(len, token_ids), np.int64))
                * ID_TYPE.itemsize
            )
            yield binary_array(
                np.fromiter(chain.from_iterable(token_ids), ID_TYPE), offsets
            )

    def _letter_spelling(self) -> list[str]:
        """Build a translation table mapping each Latin letter, and a leading space, to its pre-tokenized form."""

        def pretokenize(text: str) -> str:
            normalizer = self.tokenizer.normalizer
            text = normalizer.normalize_str(text) if normalizer else text
            return "".join(
                part for part, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)
            )

        table = [pretokenize(chr(code)) for code in range(256)]
        table[ord(" ")] = pretokenize(" a").removesuffix(pretokenize("a"))
        return table

    def _forget(self) -> None:
        self._entry_at = np.zeros(CACHE_SLOTS, np.int32)
        self._known = self._known_ids = pa.array([b""], pa.binary())


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def broadcast_encoder(spark: SparkSession, path: str) -> Callable[[], CachingEncoder]:
    """Broadcast the tokenizer at `path` and return a function that gets or creates the worker's encoder.

    Worker processes reuse broadcast values across tasks, so the encoder and its cache are reused too.
    """
    broadcast = spark.sparkContext.broadcast(
        {"definition": Path(path).read_text(encoding="utf-8")}
    )

    def get_encoder() -> CachingEncoder:
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = CachingEncoder(broadcast.value["definition"])
        return broadcast.value["encoder"]

    return get_encoder


def encode_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int, id_type: np.dtype = ID_TYPE
) -> DataFrame:
    """Return `(doc_id, ids)` per row: token ids plus `end_id` as `id_type` bytes. Null texts are treated as empty."""
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)

    def encode_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, limit=BATCH_BYTES):
            token_ids, bounds = get_encoder().encode(batch["text"], end_id)
            packed_ids = binary_array(
                token_ids.astype(id_type), bounds * id_type.itemsize
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": packed_ids})

    return select_ids_and_texts(docs).mapInArrow(
        encode_batches, "doc_id bigint, ids binary"
    )


def _byte_kinds(definition: dict) -> bytes:
    """Classify each byte value, using `_OTHER` for all if splitting is unsafe. Added tokens are never split."""
    kinds = bytearray(256)
    if _splits_into_words(definition) and all(
        map(_is_delimited_token, definition["added_tokens"])
    ):
        punctuation = set(string.punctuation).difference(
            *(token["content"] for token in definition["added_tokens"])
        )
        characters_by_kind = {
            _SPACE: " \t\n\r",
            _ALPHANUMERIC: string.ascii_letters + string.digits,
            _MARK: punctuation,
        }
        for kind, characters in characters_by_kind.items():
            for character in characters:
                kinds[ord(character)] = kind
    return bytes(kinds)


def _splits_into_words(definition: dict) -> bool:
    normalizer = definition["normalizer"] or {"normalizers": []}
    pre_tokenizer = definition["pre_tokenizer"] or {}
    steps = [
        {key: value for key, value in step.items() if key != "trim_offsets"}
        for step in pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    ]
    return steps in WORD_SPLITTERS and all(
        step in LOCAL_NORMALIZERS
        for step in normalizer.get("normalizers", [normalizer])
    )


def _is_delimited_token(added_token: dict) -> bool:
    is_context_sensitive = any(
        added_token[flag] for flag in ("lstrip", "rstrip", "single_word")
    )
    return (
        not is_context_sensitive
        and re.fullmatch(r"[<\[]\S+", added_token["content"]) is not None
    )
