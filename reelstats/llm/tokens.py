"""Token ids of whole texts, by the tokenizers library, with each distinct word encoded about once in a Python worker."""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from itertools import batched

import numpy as np

#: Characters with Unicode's White_Space property.
_WHITE = r" \t\n\r\f\v\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: A word up to its punctuation, if any follows; other text up to white space; white space at the end.
_PIECE = re.compile(rf"[{_WHITE}]*+[^\W_]++(?=[!-/:-@\[-`{{-~])|[{_WHITE}]*[^{_WHITE}]+|[{_WHITE}]+")
#: What ends each word where many are encoded as one text, and how many are.
_MARK = "."
_TOGETHER = 256
#: Texts whose new pieces are looked up together.
_TEXTS = 64
#: Pieces that a worker remembers (about 200 bytes each) before it starts afresh.
_REMEMBERED = 1_000_000
_encoders: dict[str, Encoder] = {}


class Encoder:
    """Ids of texts as little-endian unsigned 32-bit integers.

    A text is cut before each run of white space and after a word that punctuation follows. Tokenizers that split texts
    into words before they merge, with the white space left out or put before the word, give a text the ids of its pieces
    in order, so ids of pieces are kept and joined. Text is never cut inside a word or a run of white space.
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {}
        self.mark = self._ids([_MARK])[0]

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text, none for null. New pieces of many texts are encoded together."""
        for group in batched(texts, _TEXTS):
            pieces = [_PIECE.findall(text or "") for text in group]
            new = set().union(*pieces).difference(self.known)
            if new and len(self.known) > _REMEMBERED:
                self.known.clear()
                new = set().union(*pieces)
            self._learn(list(new))
            for found in pieces:
                yield b"".join(map(self.known.__getitem__, found))

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, "<u4") for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, pieces: list[str]) -> None:
        """Encode new pieces. Plain words after a space are encoded many at a time, as one text."""
        plain = [p for p in pieces if p[0] == " " and p[1:].isalpha()]
        for at in range(0, len(plain), _TOGETHER):
            group = plain[at : at + _TOGETHER]
            ids = self._ids([_MARK.join([*group, ""])])[0]
            ends = (4 * np.flatnonzero(ids == self.mark[-1]) + 4).tolist()
            begin, data, mark = 0, ids.tobytes(), 4 * len(self.mark)
            for piece, end in zip(group, ends, strict=True):
                self.known[piece] = data[begin : end - mark]
                begin = end
        other = list(set(pieces).difference(plain))
        self.known.update(zip(other, (x.tobytes() for x in self._ids(other)), strict=True))


def encoder(path: str) -> Encoder:
    """The worker's encoder for this tokenizer file, kept from task to task."""
    if path not in _encoders:
        _encoders[path] = Encoder(path)
    return _encoders[path]
