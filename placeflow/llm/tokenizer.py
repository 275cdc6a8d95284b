"""Byte-level BPE encoding of whole texts of any length.

The vocabulary file is a ``tokenizers`` JSON file. Its ids are merge ranks, so
``tiktoken`` gives the same ids from the same vocabulary several times faster;
texts that its matcher handles badly (runs of tens of thousands of characters
without a break) go through ``tokenizers`` itself.

Long texts are encoded in overlapping chunks. Two neighbouring chunks are
spliced at a token boundary that both have and that is proven to be one of the
whole text too: the split pattern never matches across the place where a letter
or digit is followed by white space or plain punctuation, and it scans onward
from there without looking back. If an overlap holds no such place, it is
doubled until it does or until the two chunks have become one.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: Split pattern of byte-level BPE vocabularies of this kind.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

CHUNK_CHARS = 65_536
OVERLAP_CHARS = 256

#: Where every encoding of a text that holds both neighbours has a boundary. The
#: punctuation is that of Latin, Chinese, Japanese, Hindi and Arabic texts; none of it
#: occurs in contractions or special tokens.
STABLE = re.compile(r"(?<=[^\W_])(?=[\s.,;:!?。、，．；：！？「」『』（）《》・।،؛؟])")
#: Runs on which a merge loop or a look-ahead takes more than linear time.
UNBROKEN = re.compile(r"[^\W_]{5000}|\s{5000}|[^\w\s]{5000}|_{5000}")


def vocabulary_path(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _byte_of_symbol() -> dict[str, int]:
    """The byte that each vocabulary symbol stands for: printable Latin-1
    characters stand for themselves, the other bytes follow from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


class ByteEncoder:
    """Token ids of whole texts; special strings in a text become special ids."""

    def __init__(
        self, path: str, chunk_chars: int = CHUNK_CHARS, overlap_chars: int = OVERLAP_CHARS
    ):
        if not 0 < overlap_chars < chunk_chars:
            raise ValueError("the overlap must be shorter than a chunk")
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        symbols = _byte_of_symbol()
        ranks = {
            bytes(symbols[c] for c in token): i
            for token, i in spec["model"]["vocab"].items()
            if token not in special
        }
        self.path = path
        self.chunk_chars, self.overlap_chars = chunk_chars, overlap_chars
        self.size = max([*ranks.values(), *special.values()]) + 1
        self._fast = tiktoken.Encoding(
            os.path.basename(path),
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=special,
        )
        self._special = set(special)
        self._slow: Tokenizer | None = None
        self.widened = 0
        self._bytes = np.zeros(self.size, np.int64)
        for token, i in ranks.items():
            self._bytes[i] = len(token)
        for token, i in special.items():
            self._bytes[i] = len(token.encode())

    def _encode(self, text: str) -> np.ndarray:
        if len(text) >= 5000 and UNBROKEN.search(text):
            if self._slow is None:
                self._slow = Tokenizer.from_file(self.path)
            ids = self._slow.encode(text, add_special_tokens=False).ids
        else:
            ids = self._fast.encode(text, allowed_special=self._special, disallowed_special=())
        return np.array(ids, np.uint32)

    def encode(self, text: str) -> np.ndarray:
        """Ids of the whole text, without begin, end or other added tokens."""
        if len(text) <= self.chunk_chars:
            return self._encode(text)
        parts: list[np.ndarray] = []
        start, end = 0, self.chunk_chars
        left = self._encode(text[start:end])
        while end < len(text):
            overlap = self.overlap_chars
            while True:
                begin = max(start, end - overlap)
                if begin > start and not STABLE.search(text, begin + 1, end):
                    overlap *= 2
                    self.widened += 1
                    continue
                stop = min(len(text), end + max(self.chunk_chars, end - begin))
                right = self._encode(text[begin:stop])
                cut = None if begin == start else self._splice(text, begin, end, left, right)
                if cut is not None or begin == start:
                    break
                overlap *= 2
                self.widened += 1
            if cut is None:  # the overlap has grown over the whole left chunk
                left = right
            else:
                parts.append(left[: cut[0]])
                left, begin = right[cut[1] :], cut[2]
            start, end = begin, stop
        return np.concatenate([*parts, left])

    def _splice(
        self, text: str, begin: int, end: int, left: np.ndarray, right: np.ndarray
    ) -> tuple[int, int, int] | None:
        """Tokens of the left chunk to keep, tokens of the right one to skip, and
        the character where they meet; None if the overlap has no such place."""
        shared = text[begin:end]
        left_ends = np.cumsum(self._bytes[left])
        right_ends = np.cumsum(self._bytes[right])
        overlap_start = int(left_ends[-1]) - len(shared.encode())
        for found in STABLE.finditer(shared):
            at = found.start()
            if not at:
                continue
            offset = len(shared[:at].encode())
            k = int(np.searchsorted(left_ends, overlap_start + offset))
            j = int(np.searchsorted(right_ends, offset))
            if left_ends[k] == overlap_start + offset and right_ends[j] == offset:
                return k + 1, j + 1, begin + at
        return None


@lru_cache(maxsize=2)
def encoder(path: str) -> ByteEncoder:
    """One encoder for each Python worker."""
    return ByteEncoder(path)
