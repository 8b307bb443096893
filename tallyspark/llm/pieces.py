"""What the tokenizer operators share: the vocabulary of a SentencePiece BPE model and the
places where no piece can cross, so that texts fall into short, often repeated parts.

The model kinds supported are byte-pair models with byte fallback that leave characters
unchanged and put a space before each text (`Vocabulary` checks this).  A space is written
``▁`` in pieces; no piece of such a model has a ``▁`` after another character, so the part
of a text from one run of spaces to the next is tokenized independently of the rest.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import sentencepiece

SPACE = "▁"
# Characters of text handled at a time; longer texts are cut where no piece can cross.
SEGMENT_CHARS = 1 << 20
_PART = re.compile(r" *[^ \n]+| +|\n")
_PART_WITH_BREAKS = re.compile(r" *[^ ]+| +")


def default_model() -> str:
    """The 32,000-piece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class Vocabulary:
    """Pieces, merge order and byte pieces of the model file at ``path``.

    ``rank[id]`` orders merges: 0 for single characters (never merged into), then from the
    first merge to the last; pieces with equal scores share a rank.
    """

    def __init__(self, path: str) -> None:
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        self.size = size
        self.pieces = [model.id_to_piece(i) for i in range(size)]
        special = [model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i) for i in range(size)]
        self.ids = {p: i for i, p in enumerate(self.pieces) if not special[i]}
        self.byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        scores = {model.get_score(i) for p, i in self.ids.items() if len(p) > 1}
        order = {s: k for k, s in enumerate(sorted(scores, reverse=True), 1)}
        self.rank = [0] * size
        for p, i in self.ids.items():
            if len(p) > 1:
                self.rank[i] = order[model.get_score(i)]
        joined = [p for p in self.ids if len(p) > 1]
        if (
            not all(model.is_byte(i) for i in self.byte_ids)
            or model.encode("ﬁ x", out_type=str)[0][0] != SPACE
            or model.decode(model.encode("ﬁ  x ")) != "ﬁ  x "
            or any(SPACE in p.lstrip(SPACE) for p in joined)
        ):
            raise ValueError(f"{path}: not a byte-fallback model that keeps characters and starts with a space")
        self.max_length = max(map(len, joined), default=1)
        # Line breaks end a part too, unless some longer piece holds one.
        self.breaks = not any("\n" in p for p in joined)

    def parts(self, text: str) -> list[str]:
        """Keys of the independently tokenized parts of ``text``, in order; see ``spell``.

        Most texts need one replace and one split: a key is then a word without its space,
        or a NUL character and what follows a line break.  Other texts (doubled or leading
        spaces, control characters) take the exact pattern, marked by a leading U+0001.
        """
        if not text:
            return []
        if SPACE in text:
            text = text.replace(SPACE, " ")
        if self.breaks and text[0] != " " and "  " not in text and " \n" not in text and text[-1] != " " and "\0" not in text and "\1" not in text:
            return text.replace("\n", " \0").split(" ")
        return ["\1" + p for p in (_PART if self.breaks else _PART_WITH_BREAKS).findall(" " + text)]

    @staticmethod
    def spell(key: str) -> str:
        """The characters of a part as the model sees them."""
        if key[:1] == "\1":
            return key[1:].replace(" ", SPACE)
        return "\n" + key[1:] if key[:1] == "\0" else SPACE + key


class Recent(dict):
    """A memo of bounded size that keeps what is still in use.

    `turn` starts a new generation once ``limit`` entries are reached; entries of the last one
    come back when they are asked for, the others are forgotten at the next turn.
    """

    def __init__(self, limit: int) -> None:
        super().__init__()
        self.limit, self.old = limit, {}

    def turn(self) -> None:
        if len(self) >= self.limit:
            self.old = dict(self)
            self.clear()

    def knows(self, key: str) -> bool:
        return key in self or key in self.old

    def __missing__(self, key: str) -> object:
        value = self[key] = self.old[key]
        return value


def segments(text: str, size: int = SEGMENT_CHARS) -> Iterator[str]:
    """``text`` in pieces of about ``size`` characters, cut at the first space of a run: that
    space becomes the one that the model puts before each text, so results just add up.
    A stretch without spaces stays whole."""
    start = 0
    while len(text) - start > size:
        cut = text.find(" ", start + size)
        while cut > 0 and text[cut - 1] in (" ", SPACE):
            cut = text.find(" ", cut + 1)
        if cut < 0:
            break
        yield text[start:cut]
        start = cut + 1
    yield text[start:] if start else text
