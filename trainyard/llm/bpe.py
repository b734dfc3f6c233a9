"""Byte-level BPE encoding and decoding using the JSON file of a trained tokenizer."""

from __future__ import annotations

import functools
import json
import re
import struct
from collections.abc import Iterator, Sequence
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, lit
from pyspark.sql.types import BinaryType

from trainyard.llm.texts import PORTION_BYTES, column, map_values, to_utf8_bytes
from trainyard.storage import Location, PathLike

# Limit the size because the tokenizer is broadcast to every executor.
MAX_TOKENIZER_BYTES = 256 << 20

# Each worker caches two generations of up to this many short words.
_WORD_CACHE_SIZE = 300_000
_MAX_CACHED_WORD_LENGTH = 48

# Byte-level pre-tokenizer regex, with placeholders for the letter, number and whitespace classes.
_WORD_PATTERN_TEMPLATE = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)

# Letters and numbers added after Unicode 16. The tokenizer format's reference regex engine does
# not recognize them and splits them as symbols.
_AFTER_UNICODE_16 = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D
    107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F
    12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA
    18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24
    1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED
    1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_SUPPLEMENTARY_CHAR = re.compile("[\U00010000-\U0010ffff]")
_WORD_BOUNDARY = regex.compile(r"(?<=\S)\s")


class Tokenizer:
    """A byte-level BPE tokenizer defined by a vocabulary, ranked merges and added tokens."""

    def __init__(self, config: dict):
        _require_plain_byte_level(config)
        model = config["model"]
        vocab = model["vocab"]
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._merges = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        self._priorities = {
            merge[:2]: rank << 32 for rank, merge in enumerate(self._merges)
        }
        byte_chars = _bytes_to_unicode()
        self._byte_ids = [vocab[char] for char in byte_chars]
        byte_decoder = {ord(char): byte for byte, char in enumerate(byte_chars)}
        id_to_bytes = {
            token_id: token.encode() for token, token_id in self._added.items()
        }
        for token, token_id in vocab.items():
            if token_id not in id_to_bytes:
                id_to_bytes[token_id] = token.translate(byte_decoder).encode("latin-1")
        self._strings = [
            id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)
        ]

    @staticmethod
    def load(path: PathLike) -> Tokenizer:
        """Load a ``tokenizer.json``, ignoring its truncation, padding and post-processor."""
        content = Location.of(path).read_bytes()
        if len(content) > MAX_TOKENIZER_BYTES:
            raise ValueError(f"{path} is too large to be sent to every executor")
        return Tokenizer(json.loads(content))

    def encode(self, text: str) -> bytes:
        """Encode text to token ids, packed as little-endian unsigned 32-bit integers."""
        parts = self._added_tokens.split(text) if self._added else [text]
        packed = []
        for index, part in enumerate(parts):
            if index % 2:
                packed.append(struct.pack("<I", self._added[part]))
            else:
                packed += (
                    b"".join(map(self._cache.__getitem__, words))
                    for words in _pretokenize(part)
                )
        return b"".join(packed)

    def decode(self, ids: np.ndarray) -> str:
        """Decode token ids to text. Unknown ids are skipped; invalid UTF-8 becomes U+FFFD."""
        tokens = self._string_array.take(ids[(ids >= 0) & (ids < len(self._strings))])
        joined = (
            tokens.buffers()[2][: tokens.total_values_length] if len(tokens) else b""
        )
        return str(joined, "utf-8", "replace")

    def merge(self, word: bytes) -> list[int]:
        """Apply BPE merges to a word, lowest rank first, breaking ties by leftmost position.

        The symbols form a doubly linked list, and a heap holds ``rank << 32 | position`` for each
        candidate pair. Stale entries, whose symbols have since changed, are skipped when popped.
        """
        get_priority = self._priorities.get
        merges = self._merges
        # The trailing None is a sentinel for both ends, since index -1 also refers to it.
        symbols = [*map(self._byte_ids.__getitem__, word), None]
        next_pos = list(range(1, len(word) + 2))
        prev_pos = list(range(-1, len(word)))
        priorities = enumerate(map(get_priority, pairwise(symbols)))
        heap = [
            priority | left for left, priority in priorities if priority is not None
        ]
        heapify(heap)
        while heap:
            entry = heappop(heap)
            left = entry & 0xFFFFFFFF
            left_id, right_id, merged_id = merges[entry >> 32]
            if symbols[left] != left_id or symbols[right := next_pos[left]] != right_id:
                continue
            symbols[left], symbols[right] = merged_id, None
            previous = prev_pos[left]
            following = next_pos[right]
            next_pos[left], prev_pos[following] = following, left
            if (priority := get_priority((symbols[previous], merged_id))) is not None:
                heappush(heap, priority | previous)
            if (priority := get_priority((merged_id, symbols[following]))) is not None:
                heappush(heap, priority | left)
        return [symbol for symbol in symbols if symbol is not None]

    def __getstate__(self) -> dict:
        return {name: value for name, value in vars(self).items() if name != "_cache"}

    @functools.cached_property
    def _cache(self) -> _WordCache:
        return _WordCache(self)

    @functools.cached_property
    def _string_array(self) -> pa.Array:
        return pa.array(self._strings, pa.large_binary())

    @functools.cached_property
    def _added_tokens(self) -> regex.Pattern:
        longest_first = sorted(self._added, key=len, reverse=True)
        return regex.compile(f"({'|'.join(map(regex.escape, longest_first))})")


def encode(
    docs: DataFrame,
    tokenizer: Tokenizer,
    packed: bool = False,
    text_col: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Tokenize each row's full text and return the ``keep`` columns with ``token_ids``.

    The ids are an array or, with ``packed``, the little-endian 32-bit integers that trainers read.
    No special tokens are inserted, but added tokens found in the text map to their ids. Null or
    empty text yields no ids, and invalid UTF-8 is treated as U+FFFD. Rows are encoded
    independently, without a shuffle.
    """
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encode_text(text: bytes) -> tuple:
        ids = tokenizer_bc.value.encode(text.decode(errors="replace"))
        return (ids if packed else np.frombuffer(ids, "<i4"),)

    schema = "token_ids binary" if packed else "token_ids array<int>"
    return map_values(docs, to_utf8_bytes(text_col), encode_text, schema, keep)


def decode(
    tokens: DataFrame,
    tokenizer: Tokenizer,
    ids_col: str = "token_ids",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Decode each row's ids (packed or array) and return the ``keep`` columns with ``decoded``.

    Added tokens are included. Null and unknown ids are skipped, and a null row yields empty text.
    """
    tokenizer_bc = tokens.sparkSession.sparkContext.broadcast(tokenizer)
    is_packed = isinstance(tokens.schema[ids_col].dataType, BinaryType)
    ids = coalesce(column(ids_col), lit(b"") if is_packed else array())

    def decode_ids(value: bytes | pa.Array) -> tuple:
        token_ids = (
            np.frombuffer(value, "<i4") if is_packed else value.drop_null().to_numpy()
        )
        return (tokenizer_bc.value.decode(token_ids),)

    return map_values(tokens, ids, decode_ids, "decoded string", keep)


def round_trip(
    docs: DataFrame,
    tokenizer: Tokenizer,
    text_col: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return packed ``token_ids`` (see ``encode``) and ``decoded`` text using one Python worker."""
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encode_and_decode(text: bytes) -> tuple:
        ids = tokenizer_bc.value.encode(text.decode(errors="replace"))
        return ids, tokenizer_bc.value.decode(np.frombuffer(ids, "<i4"))

    schema = "token_ids binary, decoded string"
    return map_values(docs, to_utf8_bytes(text_col), encode_and_decode, schema, keep)


class _WordCache(dict):
    """Cache of packed token ids by word. Words unused for two generations are evicted."""

    def __init__(self, tokenizer: Tokenizer):
        self._merge = tokenizer.merge
        self._older: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        packed = self._older.pop(word, None)
        if packed is None:
            ids = self._merge(word.encode())
            packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            if len(self) >= _WORD_CACHE_SIZE:
                self._older = self.copy()
                self.clear()
            self[word] = packed
        return packed


def _pretokenize(text: str) -> Iterator[list[str]]:
    """Split text into words, one bounded chunk at a time."""
    is_bmp_only = text.isascii() or not _SUPPLEMENTARY_CHAR.search(text)
    pattern = _word_pattern(0x10000 if is_bmp_only else 0x110000)
    start = 0
    while boundary := _WORD_BOUNDARY.search(text, start + PORTION_BYTES):
        yield pattern.findall(text, start, boundary.start())
        start = boundary.start()
    yield pattern.findall(text, start)


@functools.cache
def _word_pattern(code_points: int) -> re.Pattern:
    """Compile the pre-tokenizer regex for characters below ``code_points``.

    Character classes within the Basic Multilingual Plane (BMP) compile to fast bitmaps.
    """
    excluded = regex.sub(
        r"\w+", lambda match: chr(int(match[0], 16)), _AFTER_UNICODE_16
    )
    known_chars = re.sub(
        f"[{''.join(excluded.split())}]+", "!", "".join(map(chr, range(code_points)))
    )

    def get_ranges(char_class: str) -> str:
        return "".join(
            f"{run[0]}-{run[-1]}"
            for run in regex.findall(f"{char_class}+", known_chars)
        )

    return re.compile(
        _WORD_PATTERN_TEMPLATE.format(
            L=get_ranges(r"\p{L}"), N=get_ranges(r"\p{N}"), S=get_ranges(r"\s")
        )
    )


def _bytes_to_unicode() -> list[str]:
    """Map bytes to vocabulary characters: visible ones to themselves, others to U+0100 and up."""
    fallback_codes = iter(range(256, 512))
    is_visible = [chr(byte).isprintable() and byte != 32 for byte in range(256)]
    return [
        chr(byte if visible else next(fallback_codes))
        for byte, visible in enumerate(is_visible)
    ]


def _require_plain_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, model_options))
        or any(
            token.get(name)
            for token in config["added_tokens"]
            for name in token_options
        )
    ):
        raise ValueError(
            "only byte-level BPE without a normalizer or word markers is supported"
        )
