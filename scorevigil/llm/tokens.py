"""Encode whole documents as token ids using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import json
from importlib import import_module
from importlib.util import find_spec
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

# Regex the byte-level pre-tokenizer uses to split text before BPE merges are applied.
_BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Possible lead bytes of a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
# Byte-level vocabularies map these bytes to themselves, and all others to code points starting at U+0100.
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


def load_encoder(path: str | Path) -> Encoder:
    """Load the fastest encoder compatible with a tokenizer file. Executors do not need access to the file."""
    tokenizer_json = Path(path).read_text(encoding="utf-8")
    use_tiktoken = find_spec("tiktoken") and ByteLevelEncoder.suits(tokenizer_json)
    return ByteLevelEncoder(tokenizer_json) if use_tiktoken else Encoder(tokenizer_json)


class Encoder:
    """Generic encoder for any tokenizer, with special token insertion, truncation and padding disabled."""

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        self._tokenizer = None

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's end offset in that array."""
        if self._tokenizer is None:
            self._tokenizer = Tokenizer.from_str(self._definition)
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()
        decoded = [text.decode(errors="replace") for text in texts]
        encodings = self._tokenizer.encode_batch_fast(decoded, add_special_tokens=False)
        ids = [np.array(encoding.ids, np.uint32) for encoding in encodings]
        return np.concatenate(ids), np.cumsum([len(part) for part in ids])


class ByteLevelEncoder(Encoder):
    """Encoder for plain byte-level BPE that produces the same ids as ``Encoder`` about ten times as fast.

    Tokens never cross the space before a word, so each distinct word in a batch is encoded only once.
    BPE merges are applied by ``tiktoken`` using the tokenizer file's vocabulary.
    """

    def __init__(self, tokenizer_json: str):
        super().__init__(tokenizer_json)
        config = json.loads(tokenizer_json)
        remapped_bytes = [byte for byte in range(256) if byte not in _VISIBLE_BYTES]
        byte_decoder = {
            0x100 + index: byte for index, byte in enumerate(remapped_bytes)
        }
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        vocab = {
            token: token_id
            for token, token_id in config["model"]["vocab"].items()
            if token not in self._added
        }
        self._ranks = {
            token.translate(byte_decoder).encode("latin-1"): token_id
            for token, token_id in vocab.items()
        }
        bytes_to_id = {
            **self._ranks,
            **{token.encode(): token_id for token, token_id in self._added.items()},
        }
        self._token_bytes = np.bincount(
            list(bytes_to_id.values()), [len(token) for token in bytes_to_id]
        ).astype(np.int64)
        self._starts_word = np.ones(256, bool)
        self._starts_word[
            _WHITESPACE_LEAD_BYTES + [token.encode()[0] for token in self._added]
        ] = False
        self._merger = None

    @staticmethod
    def suits(tokenizer_json: str) -> bool:
        """Return whether ranking merges by merged token id is guaranteed to match the tokenizer's own output."""
        config = json.loads(tokenizer_json)
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        if (
            (model.get("type"), pre_tokenizer.get("type"), config["normalizer"])
            != ("BPE", "ByteLevel", None)
            or (pre_tokenizer["add_prefix_space"], pre_tokenizer.get("use_regex", True))
            != (False, True)
            or any(
                model.get(option)
                for option in (
                    "dropout",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                )
            )
            or len(added_tokens) > 1
            or any(" " in token["content"] for token in added_tokens)
            or any(
                token["lstrip"] or token["rstrip"] or token["single_word"]
                for token in added_tokens
            )
        ):
            return False
        merged_tokens = [
            "".join(merge.split(" ") if isinstance(merge, str) else merge)
            for merge in model["merges"]
        ]
        bpe_model = Tokenizer.from_str(tokenizer_json).model
        return (
            len(model["vocab"].keys() - {token["content"] for token in added_tokens})
            == 256 + len(merged_tokens)
            and all(
                model["vocab"][first] < model["vocab"][second]
                for first, second in pairwise(merged_tokens)
            )
            and all(len(bpe_model.tokenize(token)) == 1 for token in merged_tokens)
        )

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's end offset in that array."""
        texts = [
            text if text.isascii() else text.decode(errors="replace").encode()
            for text in texts
        ]
        content = b"".join(texts)
        text_ends = np.cumsum([len(text) for text in texts])
        is_boundary = self._word_starts(content)
        is_boundary[0] = is_boundary[text_ends] = True
        offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(content)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(offsets) - 1, buffers
        ).dictionary_encode()
        try:
            encoded = self._encode_words(words.dictionary).take(words.indices)
        except ValueError:
            # tiktoken's regex engine overflows its stack on about a million consecutive whitespace characters.
            return super().encode(texts)
        return (
            encoded.values.to_numpy(),
            encoded.offsets.to_numpy()[np.searchsorted(offsets, text_ends)],
        )

    def _word_starts(self, content: bytes) -> np.ndarray:
        """Return a mask of the spaces that belong to the next token, with one entry per byte plus one for the end."""
        padded = np.frombuffer(content + bytes(2), np.uint8)
        is_start = padded[:-1] == ord(" ")
        space_offsets = np.flatnonzero(is_start)
        is_start[space_offsets] = self._starts_word[padded[space_offsets + 1]]
        return is_start

    def _encode_words(self, words: pa.LargeBinaryArray) -> pa.LargeListArray:
        """Encode concatenated words, splitting only where a text's first word could merge with the previous word."""
        self._merger = self._merger or import_module("tiktoken").Encoding(
            "vocabulary",
            pat_str=_BYTE_LEVEL_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens=self._added,
        )
        offsets = np.frombuffer(words.buffers()[1], np.int64, len(words) + 1)
        content = words.buffers()[2].to_pybytes()[: offsets[-1]]
        can_concatenate = self._word_starts(content)[offsets] & (
            np.diff(offsets, append=0) > 1
        )
        segments = (
            content[start:end].decode()
            for start, end in pairwise([0, *offsets[~can_concatenate].tolist()])
        )
        ids = np.concatenate(
            [
                self._merger.encode_to_numpy(segment, allowed_special="all")
                for segment in segments
            ]
        )
        return pa.LargeListArray.from_arrays(
            np.searchsorted(np.cumsum(self._token_bytes[ids]), offsets, "right"), ids
        )
