"""Reading files of byte-level BPE vocabularies."""

from __future__ import annotations

import base64

#: How text is cut before merging: contractions, then letters, digits or signs with the
#: space before them, then white space.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Token ranks from lines of a base64 token and its rank."""
    lines = (line.split() for line in content.splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}
