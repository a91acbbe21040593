"""Token ids of texts under a vocabulary file of the `tokenizers` library."""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

#: Pieces whose ids a worker remembers before it starts afresh; bounds its memory.
REMEMBERED = 600_000
#: White space, printable ASCII and Latin-1 letters: texts of these can be cut without the Unicode tables.
_PLAIN = re.compile(r"[\t-\r -~À-ÖØ-öø-ÿ]*")
#: How the vocabulary cuts a lower-case text before merging: contractions, letters, single digits, the rest.
_PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^\sa-z0-9ß-öø-ÿ]+")


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in byte-level vocabularies: itself if printable, else one from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + k) for k, b in enumerate(others)}


class PieceEncoder:
    """Encodes texts piece by piece, remembering the ids of pieces met before.

    For byte-level vocabularies that lower-case, cut texts as `_PIECES` does and drop white space.
    Texts with other letters, and those that may name a special token, go to the library whole.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.letters = byte_letters()
        self.known: dict[str, bytes] = {}

    def _learn(self, piece: str) -> None:
        spelt = piece if piece.isascii() else piece.encode().decode("latin-1").translate(self.letters)
        self.known[piece] = array("I", [token.id for token in self.model.tokenize(spelt)]).tobytes()

    def encode(self, text: bytes) -> bytes:
        """The ids of a text as unsigned 32-bit numbers, without special tokens around them."""
        letters = text.decode("utf-8", "replace")
        if "<|" in letters or not _PLAIN.fullmatch(letters):
            return array("I", self.tokenizer.encode(letters, add_special_tokens=False).ids).tobytes()
        if len(self.known) > REMEMBERED:
            self.known.clear()
        pieces = _PIECES.findall(letters.lower())
        for piece in set(pieces).difference(self.known):
            self._learn(piece)
        return b"".join(map(self.known.__getitem__, pieces))


@lru_cache(maxsize=1)
def piece_encoder(path: str) -> PieceEncoder:
    """The worker's encoder for a vocabulary file."""
    return PieceEncoder(path)
