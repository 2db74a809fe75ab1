"""Batch-encode texts with a tokenizers ``.json`` definition, caching the token ids of each distinct word."""

import json
import os
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from millpond.llm.arrays import split_words, concat_bytes, expand_lexicon_entries

# The preprocessing under which words are known to encode independently: whitespace is dropped, text is lowercased,
# and the end of a run of letters is always a token boundary.
_WORDWISE_NORMALISERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_LEVEL_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# The lowest UTF-8 lead byte of a combining mark. Uppercase and lowercase letters may compose with a mark differently.
_FIRST_MARK_BYTE = 0xCC
# Latin letters up to this code point are already composed, and are classed as letters in every version of Unicode.
_LAST_LATIN_LETTER = "ƿ"
# Byte-level models map printable bytes to themselves and all other bytes to code points starting at 256.
_UNPRINTABLE = [
    byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
]
_BYTE_TO_UNICODE = {byte: 256 + i for i, byte in enumerate(_UNPRINTABLE)}
_WORD_CACHE_SIZE = 1_000_000
_TOKEN_IDS_TYPE = pa.list_(pa.uint32())


def load_tokenizer(tokenizer_json: bytes) -> Tokenizer:
    """Load a tokenizer for one task: single-threaded by default, with truncation and padding disabled."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # The model's cache is thread-local and outlives the model, so a worker would leak one cache per task.
    if resize_cache := getattr(tokenizer.model, "_resize_cache", None):
        resize_cache(0)
    return tokenizer


class WordEncoder:
    """Produces the same token ids as the tokenizer, without added special tokens, truncation or padding.

    The word cache is bypassed for texts that contain a special token and for tokenizers with unsupported preprocessing.
    """

    def __init__(self, tokenizer_json: bytes):
        self._tokenizer = load_tokenizer(tokenizer_json)
        self._model = self._tokenizer.model
        config = json.loads(tokenizer_json)
        self._special = [token["content"].encode() for token in config["added_tokens"]]
        self._is_wordwise = (
            (config["normalizer"] or {}).get("normalizers") == _WORDWISE_NORMALISERS
            and (config["pre_tokenizer"] or {}).get("pretokenizers")
            == _WORD_LEVEL_PRE_TOKENIZERS
            and not any(token["normalized"] for token in config["added_tokens"])
        )
        self._cuts = np.zeros((256, 256), bool)
        self._cuts[:, ord(" ")] = True
        self._cuts[
            np.ix_(
                list(string.ascii_lowercase.encode()), list(string.punctuation.encode())
            )
        ] = True
        self._forget()

    def encode(self, texts: list[bytes]) -> pa.ListArray:
        """Return the token ids of each UTF-8 text."""
        skip_cache = [
            not self._is_wordwise or any(special in text for special in self._special)
            for text in texts
        ]
        wordwise_ids = self._encode_by_word(
            [b"" if skip else text for text, skip in zip(texts, skip_cache)]
        )
        if not any(skip_cache):
            return wordwise_ids
        fallback_ids = [
            self._ask(text.decode(errors="replace")) if skip else []
            for text, skip in zip(texts, skip_cache)
        ]
        return pc.if_else(
            skip_cache, pa.array(fallback_ids, _TOKEN_IDS_TYPE), wordwise_ids
        )

    def _encode_by_word(self, texts: list[bytes]) -> pa.ListArray:
        if len(self._words) > _WORD_CACHE_SIZE:
            self._forget()
        data, offsets = concat_bytes(texts)
        words = split_words(_normalize_ascii(data), offsets, self._cuts)
        dict_encoded = words.values.dictionary_encode()
        # Look up the cached words in the batch's dictionary so that only the batch needs a hash table.
        batch_indices = (
            pc.index_in(self._words, value_set=dict_encoded.dictionary)
            .fill_null(-1)
            .to_numpy()
        )
        cache_indices = np.full(len(dict_encoded.dictionary), -1, np.int32)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        misses = dict_encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = np.arange(
            len(self._words), len(self._words) + len(misses)
        )
        self._words = pa.concat_arrays([self._words, misses])
        self._ids = pa.concat_arrays(
            [
                self._ids,
                pa.array(
                    [*map(self._encode_word, misses.to_numpy(False))], _TOKEN_IDS_TYPE
                ),
            ]
        )
        return expand_lexicon_entries(
            self._ids, cache_indices[dict_encoded.indices.to_numpy()], words.offsets
        )

    def _encode_word(self, word: bytes) -> list[int]:
        """Encode one word. Latin-only words just need lowercasing and go directly to the model, which is 5x faster."""
        text = word.lstrip().decode(errors="replace")
        if not (
            (lowercase := text.lower()).isalpha()
            and (text.isascii() or max(text) <= _LAST_LATIN_LETTER)
        ):
            return self._ask(text)
        model_input = (
            lowercase
            if text.isascii()
            else lowercase.encode().decode("latin-1").translate(_BYTE_TO_UNICODE)
        )
        return [token.id for token in self._model.tokenize(model_input)]

    def _ask(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.binary()), pa.array(
            [], _TOKEN_IDS_TYPE
        )


def _normalize_ascii(data: np.ndarray) -> np.ndarray:
    """Lowercase ASCII letters and replace ASCII whitespace with spaces to reduce the number of distinct words."""
    whitespace_table = bytes.maketrans(
        string.whitespace.encode(), b" " * len(string.whitespace)
    )
    normalized = np.frombuffer(
        bytearray(data).lower().translate(whitespace_table), np.uint8
    )
    preserved_indices = np.flatnonzero(data[1:] >= _FIRST_MARK_BYTE)
    preserved_indices = preserved_indices[data[preserved_indices] > ord(" ")]
    normalized[preserved_indices] = data[preserved_indices]
    return normalized
