"""A byte-level BPE tokenizer, loaded from a ``tokenizers`` JSON file and serialized with tasks."""

from __future__ import annotations

import json
import os
import re
from functools import cached_property
from pathlib import Path

import numpy as np
import tiktoken
from tokenizers import Tokenizer

DEFAULT_FILE = "byte_bpe_50k.json"

# The byte-level pre-tokenizer's split pattern. No token spans two of its matches.
PRE_TOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Pre-token boundaries that hold regardless of wider context: before a word's leading space, and
# before a newline that follows a word. Both sides of such a split can be encoded independently.
SAFE_SPLIT_PATTERN = r"(?= \S)|(?<=\S)(?=\n)"
# A span of this many characters without a safe split point may be one very long pre-token.
_LONG_SEGMENT_CHARS = 4_096
_SAFE_SPLIT_REGEX = re.compile(SAFE_SPLIT_PATTERN)


class ByteBpe:
    """Matches the ids of ``tokenizers`` with ``add_special_tokens=False``, several times faster.

    Merges are applied by ``tiktoken``, which is faster on ordinary words but cannot handle very
    long pre-tokens; texts that may contain one fall back to ``tokenizers``. As in that library, a
    special token that appears literally in a text is encoded as its id.

    ``path`` defaults to ``byte_bpe_50k.json`` in the directory given by ``TOKENIZER_DIR``.
    """

    def __init__(self, path: str | Path | None = None):
        file_path = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        )
        self._definition = file_path.read_text(encoding="utf-8")
        self._quick = _as_encoding(json.loads(self._definition), file_path.name)

    def encode(self, text: str) -> np.ndarray:
        """Encode a text as a uint32 array of token ids."""
        chunk_ends = range(_LONG_SEGMENT_CHARS, len(text), _LONG_SEGMENT_CHARS)
        if all(
            _SAFE_SPLIT_REGEX.search(text, end - _LONG_SEGMENT_CHARS, end)
            for end in chunk_ends
        ):
            return self._quick.encode_to_numpy(
                text, allowed_special="all", disallowed_special=()
            )
        return np.array(
            self._thorough.encode(text, add_special_tokens=False).ids, np.uint32
        )

    @cached_property
    def _thorough(self) -> Tokenizer:
        return Tokenizer.from_str(self._definition)


def _as_encoding(definition: dict, name: str) -> tiktoken.Encoding:
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    is_supported = (
        model["type"] == "BPE"
        and definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )
    if not is_supported:
        raise ValueError(f"{name} is not a plain byte-level BPE tokenizer")
    merged_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    if merged_ids != sorted(merged_ids):
        raise ValueError(
            f"{name} does not number its tokens in the order of their merges"
        )

    special_tokens = {
        token["content"]: token["id"] for token in definition["added_tokens"]
    }
    # The file maps non-printable bytes to consecutive code points starting at U+0100.
    unprintable_bytes = (
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    )
    byte_decoder = dict(enumerate(unprintable_bytes, start=256))
    ranks = {
        token.translate(byte_decoder).encode("latin-1"): token_id
        for token, token_id in model["vocab"].items()
        if token not in special_tokens
    }
    return tiktoken.Encoding(
        name,
        pat_str=PRE_TOKEN_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )
