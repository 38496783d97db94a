"""Reading very long texts in blocks, so that memory does not grow with the text."""

from __future__ import annotations

import re
from collections.abc import Iterator

BLOCK_BYTES = 1 << 20
#: White space after a visible ASCII sign: a place where no word and no run of white space is cut.
GAP = re.compile(rb"(?<=[!-~])[\x20\x09-\x0D]")


def text_blocks(text: str | None, size: int = BLOCK_BYTES) -> Iterator[bytes]:
    """UTF-8 blocks of at least ``size`` bytes (the last may be shorter), each ending before a gap.

    Joined, they are the whole text. Null and empty texts have no block.
    """
    raw, at = (text or "").encode(), 0
    while at < len(raw):
        gap = GAP.search(raw, at + size)
        stop = gap.start() if gap else len(raw)
        yield raw[at:stop]
        at = stop
