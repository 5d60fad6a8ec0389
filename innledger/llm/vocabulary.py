"""Byte-level BPE vocabulary and pre-tokenisation, loaded from the JSON format of the `tokenizers` library."""

import json
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers

from innledger.llm.arrays import flatten_to_bytes
from innledger.llm.transducer import MergeTransducer

# Byte-level pre-tokenisation patterns: one drops whitespace, the other keeps it as a word prefix.
_SPLIT_PATTERN_WITHOUT_SPACES = (
    r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
)
_SPLIT_PATTERN_WITH_SPACES = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_LOWERCASE_NORMALISERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
# Latin letters, symbols and ASCII whitespace, which behave the same in all Unicode versions and regex engines.
_STABLE_CHARS = frozenset(
    map(chr, (*range(0x09, 0x0E), *range(0x20, 0x7F), *range(0xA1, 0x250)))
)
# Marks special tokens in the word list. It cannot collide with a word, as no word has a space after a letter.
_SPECIAL_TOKEN_PREFIX = "special "


def byte_alphabet() -> str:
    """Map each byte to a character: itself if printable and not a space, else the next unused one from U+0100."""
    unused_code_points = iter(range(256, 512))
    return "".join(
        chr(
            byte if chr(byte).isprintable() and byte != 32 else next(unused_code_points)
        )
        for byte in range(256)
    )


class Vocabulary:
    """Encodes text according to a tokenizer JSON spec. Specs with unsupported options are rejected."""

    def __init__(self, source: str):
        spec = json.loads(source)
        model = spec["model"]
        self._lower_case = _validate_tokenizer_spec(spec)
        self._words = regex.compile(
            _SPLIT_PATTERN_WITHOUT_SPACES
            if self._lower_case
            else _SPLIT_PATTERN_WITH_SPACES
        ).findall
        self._suffix = model.get("end_of_word_suffix") or ""
        self._ids = model["vocab"]
        self._has_decoder = spec["decoder"] is not None
        self._specials = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        longest_first = sorted(self._specials, key=len, reverse=True)
        self._around_specials = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        ).split
        plain_chars = _STABLE_CHARS - {content[0] for content in self._specials}
        self._is_plain = re.compile(
            f"[{re.escape(''.join(sorted(plain_chars)))}]*"
        ).fullmatch

        alphabet = byte_alphabet()
        self._unspell = {ord(char): byte for byte, char in enumerate(alphabet)}
        self._symbols = np.array([self._ids[char] for char in alphabet], np.int32)
        self._last_symbols = np.array(
            [self._ids[char + self._suffix] for char in alphabet], np.int32
        )
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self.transducer = MergeTransducer(
            [(self._ids[a], self._ids[b], self._ids[a + b]) for a, b in pairs]
        )
        empty_vocab_spec = spec | {
            "added_tokens": [],
            "model": model | {"vocab": {}, "merges": []},
        }
        self._unicode_rules = tokenizers.Tokenizer.from_str(
            json.dumps(empty_vocab_spec)
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token IDs of each text. Special tokens in the input are recognised, but none are added."""
        words = pa.array(
            map(self._split, texts.to_numpy(zero_copy_only=False)),
            pa.list_(pa.string()),
        )
        encoded = words.flatten().dictionary_encode()
        data, offsets = flatten_to_bytes(encoded.dictionary)
        symbols = self._symbols[data]
        symbols[offsets[1:] - 1] = self._last_symbols[data[offsets[1:] - 1]]
        tokens, token_offsets = self.transducer.encode_words(symbols, offsets)

        special_ids = pa.array(
            [[token_id] for token_id in self._specials.values()], pa.list_(pa.int32())
        )
        special_words = pa.array(
            [_SPECIAL_TOKEN_PREFIX + content for content in self._specials], pa.string()
        )
        bpe_ids = pa.ListArray.from_arrays(token_offsets.astype(np.int32), tokens)
        ids = pc.coalesce(
            special_ids.take(pc.index_in(encoded.dictionary, special_words)), bpe_ids
        ).take(encoded.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(words.offsets), ids.values)

    def _split(self, text: str) -> tuple[str, ...]:
        """Normalise and pre-tokenise text. Non-Latin text needs the Unicode tables of the `tokenizers` library."""
        if self._is_plain(text):
            return tuple(self._words(text.lower() if self._lower_case else text))
        words, tokenizer = [], self._unicode_rules
        for part in self._around_specials(text):
            if part in self._specials:
                words.append(_SPECIAL_TOKEN_PREFIX + part)
            else:
                normalised = (
                    tokenizer.normalizer.normalize_str(part)
                    if self._lower_case
                    else part
                )
                words += (
                    self._bytes_of(word).decode()
                    for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalised)
                )
        return tuple(words)

    def _bytes_of(self, token: str) -> bytes:
        return token.translate(self._unspell).encode("latin-1")

    def decoding(self, readable: bool) -> tuple[list[bytes], bytes]:
        """Return the lookup table from token ID to bytes, and the separator between tokens.

        A spec without a decoder decodes to space-separated raw token strings, unless `readable`
        requests the text they represent.
        """
        as_text = readable or self._has_decoder
        id_to_bytes = [b""] * (max([*self._ids.values(), *self._specials.values()]) + 1)
        for token, token_id in self._ids.items():
            stripped = token.removesuffix(self._suffix)
            id_to_bytes[token_id] = (
                self._bytes_of(stripped) + b" " * (stripped != token)
                if as_text
                else token.encode()
            )
        for content, token_id in self._specials.items():
            id_to_bytes[token_id] = content.encode()
        return id_to_bytes, b"" if as_text else b" "


def _validate_tokenizer_spec(spec: dict) -> bool:
    """Return whether the spec lowercases text and drops whitespace. Raise ValueError if it is unsupported."""
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    *splits, byte_level = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    no_space_splits = [
        {
            "type": "Split",
            "pattern": {"Regex": _SPLIT_PATTERN_WITHOUT_SPACES},
            "behavior": "Removed",
            "invert": True,
        }
    ]
    is_lowercase = (spec["normalizer"] or {}).get(
        "normalizers"
    ) == _LOWERCASE_NORMALISERS and splits == no_space_splits
    unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    unsupported_flags = (
        "single_word",
        "lstrip",
        "rstrip",
        *["normalized"] * is_lowercase,
    )
    if (
        model["type"] != "BPE"
        or any(model.get(option) for option in unsupported_options)
        or not (is_lowercase or (spec["normalizer"] is None and not splits))
        or byte_level.get("type") != "ByteLevel"
        or byte_level["add_prefix_space"]
        or byte_level.get("use_regex", True) == is_lowercase
        or (spec["decoder"] or byte_level)["type"] != "ByteLevel"
        or any(
            " " in token["content"] or any(map(token.get, unsupported_flags))
            for token in spec["added_tokens"]
        )
    ):
        raise ValueError(
            "only plain byte-level BPE files, with or without lower-cased word ends, are supported"
        )
    return is_lowercase
