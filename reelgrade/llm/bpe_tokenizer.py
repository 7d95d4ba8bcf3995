"""A byte-level BPE tokenizer for Arrow arrays, loaded from a ``tokenizer.json`` file."""

import hashlib
import json
import re
import unicodedata
from collections.abc import Callable
from functools import partial
from operator import methodcaller

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from reelgrade.llm.arrays import lengths_to_offsets
from reelgrade.llm.bpe_merges import MergeTable
from reelgrade.llm.words import TextBytes, byte_class

# Supported pre-tokenizer patterns: the first drops whitespace, the second preserves it.
_BARE_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_SPACED_WORDS = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Vocabulary byte-to-Unicode mapping: printable bytes map to themselves, the rest to U+0100 onward.
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_HIDDEN_BYTES = sorted({*range(256)} - {*_VISIBLE_BYTES})
_SPELLING = {byte: chr(byte) for byte in _VISIBLE_BYTES} | {
    byte: chr(0x100 + idx) for idx, byte in enumerate(_HIDDEN_BYTES)
}
_SPELLED_BYTE = {char: byte for byte, char in _SPELLING.items()}

# Possible first bytes of a whitespace character in UTF-8.
_SPACE_LEADS = rb"\x09-\x0D\x20\xC2\xE1-\xE3"

_REMEMBERED_CHUNKS = 500_000
_REMEMBERED_BYTES = 32 * 2**20


class UnsupportedTokenizerError(ValueError):
    """Raised when a tokenizer file configures a step that cannot be reproduced exactly."""


class BpeTokenizer:
    """Encodes and decodes like the ``tokenizers`` library, without adding special tokens.

    The file's truncation, padding and post-processing settings are ignored. ``version`` includes
    a hash of the file's content. Instances cache encoded chunks and are not thread-safe.
    """

    def __init__(self, name: str, config_json: bytes):
        self.version = f"{name}@{hashlib.sha256(config_json).hexdigest()[:12]}"
        config = json.loads(config_json)
        _validate_model_config(config)
        vocabulary = config["model"]["vocab"]
        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._pattern = regex.compile(_word_pattern(config["pre_tokenizer"]))
        self._normalizers = _normalizers(config["normalizer"], self._pattern.pattern)

        suffix = config["model"]["end_of_word_suffix"] or ""
        self._inner_ids = np.array([vocabulary[_SPELLING[byte]] for byte in range(256)])
        self._final_ids = np.array(
            [vocabulary[_SPELLING[byte] + suffix] for byte in range(256)]
        )
        pairs = (
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        )
        merges = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
        self._merges = MergeTable(np.array(merges, np.int64).reshape(-1, 3))

        self._decodes_bytes = config["decoder"] is not None
        to_bytes = _token_to_bytes if self._decodes_bytes else str.encode
        pieces = {token_id: to_bytes(token) for token, token_id in vocabulary.items()}
        pieces |= {
            token_id: token.encode() for token, token_id in self._special.items()
        }
        self._pieces = pa.array(
            map(pieces.get, range(max(pieces) + 1)), pa.large_binary()
        )

        special_first_bytes = re.escape(
            bytes(token.encode()[0] for token in self._special)
        )
        self._word_leads = byte_class(b"[^" + _SPACE_LEADS + special_first_bytes + b"]")
        self._known_chunks = pa.array(list(self._special), pa.large_binary())
        self._known_ids = pa.array(
            [[token_id] for token_id in self._special.values()], pa.list_(pa.int32())
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids. Special token strings map to their special token ids."""
        text_bytes = TextBytes.of(texts)
        boundaries = self._chunk_limits(text_bytes)
        # Put cached chunks first so they keep their indices and only cache misses are tokenized.
        dict_array = pa.concat_arrays(
            [self._known_chunks, text_bytes.cut(boundaries)]
        ).dictionary_encode()
        n_cached = len(self._known_chunks)
        chunk_ids = pa.concat_arrays(
            [self._known_ids, self._merge(dict_array.dictionary[n_cached:])]
        )
        self._remember(dict_array.dictionary, chunk_ids)
        ids_per_chunk = chunk_ids.take(dict_array.indices[n_cached:])
        return _concatenate_lists(
            ids_per_chunk, np.searchsorted(boundaries, text_bytes.offsets)
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each id list, skipping null and unknown ids. A null list gives an empty string."""
        flat_ids = ids.flatten()
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._pieces))
        )
        pieces = self._pieces.take(pc.if_else(in_range, flat_ids, None))
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        if pieces.null_count:
            offsets = lengths_to_offsets(
                pieces.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
            pieces = pieces.drop_null()
        separator = pa.scalar(b"" if self._decodes_bytes else b" ", pa.large_binary())
        joined = pc.binary_join(
            pa.LargeListArray.from_arrays(offsets, pieces), separator
        )
        if self._decodes_bytes:
            joined = pa.array(
                [data.decode(errors="replace") for data in joined.to_pylist()]
            )
        return joined.cast(pa.string())

    def _chunk_limits(self, text_bytes: TextBytes) -> np.ndarray:
        """Find boundaries no token can span: text ends, special tokens and spaces before words."""
        is_boundary = np.zeros(len(text_bytes.data) + 1, bool)
        is_space = np.frombuffer(text_bytes.data, np.uint8) == ord(" ")
        is_boundary[:-2] = is_space[:-1] & text_bytes.matches(self._word_leads)[1:]
        is_boundary[text_bytes.offsets] = True
        special_tokens = sorted(map(str.encode, self._special), key=len, reverse=True)
        if any(token in text_bytes.data for token in special_tokens):
            special_pattern = re.compile(b"|".join(map(re.escape, special_tokens)))
            for start, end in zip(text_bytes.offsets[:-1], text_bytes.offsets[1:]):
                for match in special_pattern.finditer(text_bytes.data, start, end):
                    is_boundary[match.start() : match.end()] = False
                    is_boundary[list(match.span())] = True
        return np.flatnonzero(is_boundary)

    def _merge(self, chunks: pa.Array) -> pa.ListArray:
        """Normalize chunks, split them into words and apply BPE merges to each distinct word."""
        strings = chunks.cast(pa.large_string()).to_numpy(zero_copy_only=False)
        for normalize in self._normalizers:
            strings = map(normalize, strings)
        word_lists = pa.array(
            map(self._pattern.findall, strings), pa.list_(pa.large_string())
        )
        words = word_lists.flatten().dictionary_encode()
        data, offsets = TextBytes.of(words.dictionary)
        word_bytes = np.frombuffer(data, np.uint8)
        symbols = self._inner_ids[word_bytes]
        symbols[offsets[1:] - 1] = self._final_ids[word_bytes[offsets[1:] - 1]]
        tokens, offsets = self._merges.apply(symbols, offsets)
        ids_per_word = pa.ListArray.from_arrays(offsets.astype(np.int32), tokens).take(
            words.indices
        )
        return _concatenate_lists(ids_per_word, word_lists.offsets)

    def _remember(self, chunks: pa.Array, ids: pa.ListArray) -> None:
        """Cache the earliest chunks seen, which tend to include the most frequent ones."""
        chunks = chunks[:_REMEMBERED_CHUNKS]
        ids = ids[:_REMEMBERED_CHUNKS]
        if chunks.nbytes + ids.nbytes <= _REMEMBERED_BYTES:
            self._known_chunks, self._known_ids = chunks, ids


def _concatenate_lists(
    lists: pa.ListArray, offsets: np.ndarray | pa.Array
) -> pa.ListArray:
    return pa.ListArray.from_arrays(lists.offsets.take(offsets), lists.values)


def _token_to_bytes(token: str) -> bytes:
    is_byte_level = all(char in _SPELLED_BYTE for char in token)
    return bytes(map(_SPELLED_BYTE.get, token)) if is_byte_level else token.encode()


def _validate_model_config(config: dict) -> None:
    model = config["model"]
    options = ("dropout", "continuing_subword_prefix", "byte_fallback", "ignore_merges")
    if model["type"] != "BPE" or any(model.get(option) for option in options):
        raise UnsupportedTokenizerError(
            f"the model must be BPE without {', '.join(options)}"
        )
    flags = ("single_word", "lstrip", "rstrip", "normalized")
    if any(token[flag] for token in config["added_tokens"] for flag in flags):
        raise UnsupportedTokenizerError(f"added tokens must not be {', '.join(flags)}")
    if config["decoder"] and config["decoder"]["type"] != "ByteLevel":
        raise UnsupportedTokenizerError(f"unsupported decoder {config['decoder']}")


def _word_pattern(pre_tokenizer: dict | None) -> str:
    match pre_tokenizer:
        case {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}:
            return _SPACED_WORDS
        case {
            "pretokenizers": [
                {"pattern": {"Regex": pattern}, "behavior": "Removed", "invert": True},
                {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
            ]
        } if pattern in (_BARE_WORDS, _SPACED_WORDS):
            return pattern
    raise UnsupportedTokenizerError(f"unsupported pre-tokenizer {pre_tokenizer}")


def _normalizers(
    normalizer: dict | None, word_pattern: str
) -> list[Callable[[str], str]]:
    match normalizer:
        case None:
            return []
        case {"type": "Sequence", "normalizers": steps}:
            return [fn for step in steps for fn in _normalizers(step, word_pattern)]
        case {"type": "NFC" | "NFD" as form}:
            return [partial(unicodedata.normalize, form)]
        case {"type": "Lowercase"}:
            # Match per-character lowercasing, which does not apply the Greek final sigma rule.
            return [methodcaller("replace", "Σ", "σ"), str.lower]
        case {"pattern": {"Regex": r"\s+"}, "content": " "} if (
            word_pattern == _BARE_WORDS
        ):
            return []
    raise UnsupportedTokenizerError(f"unsupported normalizer {normalizer}")
