"""Token ids of whole texts, with a tokenizer file of the ``tokenizers`` library."""

from __future__ import annotations

import os
import re
from array import array
from functools import cache
from string import ascii_letters, punctuation

from tokenizers import Tokenizer

#: White space with the word after it: byte-pair tokenizers never join tokens over these borders.
PIECE = re.compile(r"\s*\S+|\s+")
#: Pieces whose ids a task remembers in each of two generations, about 150 MB in all.
REMEMBERED = 400_000
#: Letters that no normalization to composed characters changes, alone or beside each other.
LETTERS = ascii_letters + "".join(c for c in map(chr, range(0xC0, 0x100)) if c.isalpha())
WORD = re.compile(f" ?[{LETTERS}]+")


def split_pieces(text: str) -> list[str]:
    """Cut a text before every space and line break; where white space adjoins, before the whole of it."""
    if "\0" not in text:
        pieces = text.replace(" ", "\0 ").replace("\n", "\0\n").split("\0")
        if " " not in pieces and "\n" not in pieces:
            return pieces
    return PIECE.findall(text)


def stem(piece: str) -> str:
    """The piece without the punctuation after its last letter or digit, which has tokens of its own."""
    found = piece.rstrip(punctuation)
    return found if found[-1:].isalnum() else piece


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; ``folder`` defaults to the environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class PieceIds(dict):
    """Ids of pieces, found when first asked for; those not met for long are forgotten.

    A word of common letters goes to the tokenizer's merges at once, in the spelling that these use,
    which takes less than half as long as the whole way through the tokenizer.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer, self.older = tokenizer, {}
        self.spelling = str.maketrans({c: self.spelled(c) for c in LETTERS} | {" ": self.spelled(" a").removesuffix(self.spelled("a"))})

    def spelled(self, text: str) -> str:
        normalizer = self.tokenizer.normalizer
        return self.tokenizer.pre_tokenizer.pre_tokenize_str(normalizer.normalize_str(text) if normalizer else text)[0][0]

    def find(self, piece: str) -> bytes:
        if WORD.fullmatch(piece):
            return array("I", [t.id for t in self.tokenizer.model.tokenize(piece.translate(self.spelling))]).tobytes()
        first = stem(piece)
        if first != piece:
            return self[first] + self[piece[len(first):]]
        return array("I", self.tokenizer.encode(piece, add_special_tokens=False).ids).tobytes()

    def __missing__(self, piece: str) -> bytes:
        ids = self.older.get(piece)
        if ids is None:
            ids = self.find(piece)
        if len(self) >= REMEMBERED:
            self.older = dict(self)
            self.clear()
        self[piece] = ids
        return ids


class Encoder:
    """Encodes texts piece by piece and remembers the ids of pieces met before.

    Right for byte-level tokenizers that split text into words before merging, a space going with the word
    after it. Strings of special tokens in a text are ordinary text.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.known = PieceIds(self.tokenizer)

    def encode(self, texts: list[str | None], end: int) -> list[bytes]:
        """Ids of each text with ``end`` appended, as little-endian unsigned 32-bit integers; null is an empty text."""
        tail, ids = array("I", [end]).tobytes(), self.known.__getitem__
        return [b"".join(map(ids, split_pieces(text))) + tail if text else tail for text in texts]


@cache
def encoder(path: str) -> Encoder:
    """One encoder per file and worker process, in a single thread: Spark has a task for every core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Encoder(path)
