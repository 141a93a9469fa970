"""The words of long texts, a block at a time."""

from __future__ import annotations

import re
from collections.abc import Iterator

BLOCK_BYTES = 1 << 20
SPACE = re.compile(rb"[\x20\x09-\x0D]")


def word_blocks(raw: bytes) -> Iterator[list[bytes]]:
    """The words of a text, which ASCII white space parts, in blocks of about a megabyte, so that long texts need little memory."""
    at = 0
    while at < len(raw):
        space = SPACE.search(raw, at + BLOCK_BYTES)
        end = space.start() if space else len(raw)
        yield raw[at:end].split()
        at = end
