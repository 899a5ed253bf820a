"""Build a `tokenizers.Tokenizer` from a tiktoken-format BPE ranks file."""

import base64
import os
from collections.abc import Mapping
from pathlib import Path

from tokenizers import Regex, Tokenizer, models, pre_tokenizers

DEFAULT_RANKS = "byte_bpe_multi_50k.tiktoken"
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# `tokenizers` operates on characters. Visible Latin-1 bytes map to themselves, and the rest to U+0100 onwards.
_INVISIBLE_BYTES = [
    byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
]
BYTE_CHARACTERS = [
    chr(256 + _INVISIBLE_BYTES.index(byte) if byte in _INVISIBLE_BYTES else byte)
    for byte in range(256)
]
CHARACTER_BYTES = {character: byte for byte, character in enumerate(BYTE_CHARACTERS)}


def default_ranks_path() -> str:
    """Return the multilingual vocabulary's path in the directory set by the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS)


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a ranks file. Each line holds a base64-encoded token and its rank, which is also its token id."""
    lines = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def build_tokenizer(ranks: Mapping[bytes, int]) -> Tokenizer:
    """Build a BPE tokenizer that merges the lowest-ranked adjacent pair first, within each `SPLIT_PATTERN` match."""
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError("A byte-level vocabulary must hold every single byte")
    vocabulary = {_token_to_string(token): rank for token, rank in ranks.items()}
    splits = (_find_last_merge(token, ranks) for token in sorted(ranks, key=ranks.get))
    merges = [
        (_token_to_string(parts[0]), _token_to_string(parts[1]))
        for parts in splits
        if len(parts) == 2
    ]
    tokenizer = Tokenizer(models.BPE(vocabulary, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [
            pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated"),
            pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
        ]
    )
    return tokenizer


def _token_to_string(token: bytes) -> str:
    return "".join(BYTE_CHARACTERS[byte] for byte in token)


def _find_last_merge(token: bytes, ranks: Mapping[bytes, int]) -> list[bytes]:
    """Run BPE on a token's bytes until two parts remain or no merge applies.

    Whenever BPE produces the token by merging, it does so from these two parts.
    """
    parts = [bytes([byte]) for byte in token]
    while len(parts) > 2:
        pairs = (left + right for left, right in zip(parts, parts[1:], strict=False))
        candidates = [
            (ranks[pair], position)
            for position, pair in enumerate(pairs)
            if pair in ranks
        ]
        if not candidates:
            break
        _, position = min(candidates)
        parts[position : position + 2] = [parts[position] + parts[position + 1]]
    return parts
