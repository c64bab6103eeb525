"""SentencePiece BPE encoding and decoding as a shortest path through a weighted transducer.

The transducer composes the normaliser (a space before the text, spaces as
``▁``), the model's pieces and the byte fallback. Its states are the pieces last
written. A piece may follow another at weight 0 if byte-pair merging of the two
together gives just these two, and at infinite weight otherwise. Exactly one
path of finite weight, the tropical shortest one, then reads a text, and it is
the model's own segmentation. As no piece has a space after another character,
paths of words join to that of the text, and each distinct word is searched once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
KNOWN_WORDS = 500_000
ONE = (1,)
RESULT = "doc_id long, n_ids long, ids array<int>, decoded string"

_WORDS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


class PieceTransducer(dict):
    """Ids of words, as little-endian 32-bit numbers; a word that is not remembered is searched."""

    def __init__(self, model: str):
        super().__init__()
        spec = sentencepiece.SentencePieceProcessor(model_file=model)
        count = spec.get_piece_size()
        plain = [i for i in range(count) if not (spec.is_byte(i) or spec.is_control(i) or spec.is_unknown(i) or spec.is_unused(i))]
        self.ids = {spec.id_to_piece(i): i for i in plain}
        if any(SPACE in piece.lstrip(SPACE) for piece in self.ids):
            raise ValueError("pieces with a space after another character are not supported")
        self.bytes = {int(spec.id_to_piece(i)[3:5], 16): i for i in range(count) if spec.is_byte(i)}
        self._unknown = spec.unk_id()
        self._scores = {spec.id_to_piece(i): spec.get_score(i) for i in plain}
        # For the next two or three characters, the lengths that pieces may have, longest first.
        starts: dict[str, set[int]] = {}
        for piece in self.ids:
            for size in (2, 3):
                if len(piece) >= size:
                    starts.setdefault(piece[:size], {1}).add(len(piece))
        for start, sizes in starts.items():
            if len(start) == 3 and start[:2] in self.ids:
                sizes.add(2)
        self._lengths = {start: tuple(sorted(sizes, reverse=True)) for start, sizes in starts.items()}
        self._follows: dict[tuple[str, str], bool] = {}
        text = {i: piece.replace(SPACE, " ").encode() for piece, i in self.ids.items()}
        text |= {i: bytes([b]) for b, i in self.bytes.items()}
        self._text = [text.get(i, b"") for i in range(count)]

    def merged(self, text: str) -> list[str]:
        """Byte-pair merging by definition: best score first, leftmost among equals."""
        parts = list(text)
        while len(parts) > 1:
            scores = [self._scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:], strict=False)]
            best = max(scores)
            if best == -np.inf:
                break
            at = scores.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def follows(self, before: str, piece: str) -> bool:
        """Whether the arc from state ``before`` that writes ``piece`` has a finite weight."""
        known = self._follows.get((before, piece))
        if known is None:
            if len(self._follows) >= 1_000_000:
                self._follows.clear()
            known = self.merged(before + piece) == ([before, piece] if before else [piece])
            self._follows[before, piece] = known
        return known

    def path(self, word: str) -> list[str]:
        """Pieces and unknown characters along the only path of finite weight, longest pieces tried first."""
        size, path, at, before, closed = len(word), [], 0, "", None
        ids, known, lengths = self.ids, self._follows, self._lengths
        tried = []
        left = iter(lengths.get(word[:3]) or lengths.get(word[:2], ONE))
        while at < size:
            for length in left:
                end = at + length
                piece = word[at:end]
                if end > size or (length > 1 and piece not in ids) or (closed and end in closed):
                    continue
                arc = known.get((before, piece))
                if arc or (arc is None and self.follows(before, piece)):
                    path.append(piece)
                    tried.append(left)
                    at, before = end, piece
                    left = iter(lengths.get(word[at : at + 3]) or lengths.get(word[at : at + 2], ONE))
                    break
            else:
                # A prefix has one path only: if it leads nowhere, no other path need come here.
                closed = closed or set()
                closed.add(at)
                at -= len(path.pop())
                before, left = path[-1] if path else "", tried.pop()
        return path

    def __missing__(self, word: str) -> bytes:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        ids: list[int] = []
        for piece in self.path(word):
            if piece in self.ids:
                ids.append(self.ids[piece])
            else:
                ids += [self.bytes.get(b, self._unknown) for b in piece.encode()]
        self[word] = packed = np.array(ids, "<i4").tobytes()
        return packed

    def encode(self, text: str) -> bytes:
        if not text:
            return b""
        return b"".join(map(self.__getitem__, _WORDS.findall(SPACE + text.replace(" ", SPACE))))

    def decode(self, ids: np.ndarray) -> str:
        """The text that the ids were made from; a ``▁`` of the original comes back as a space."""
        return b"".join(map(self._text.__getitem__, ids.tolist()))[1:].decode("utf-8", "replace")


@lru_cache(maxsize=2)
def transducer(model: str) -> PieceTransducer:
    """One compiled transducer for each model and Python worker."""
    return PieceTransducer(model)


def encode_texts(docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_ids, ids`` of every text, and the text ``decoded`` from the ids again.

    Null and empty texts have no ids and decode to an empty text. Rows are
    answered one by one, repeated ones too; other columns are ignored. ``model``
    is the path of a SentencePiece BPE model that every executor can read.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = transducer(model)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                ids = [np.frombuffer(pieces.encode(x.as_py() or ""), "<i4") for x in part.column("text")]
                sizes = [len(x) for x in ids]
                values = pa.array(np.concatenate(ids))
                yield pa.record_batch({
                    "doc_id": part.column("doc_id"), "n_ids": pa.array(sizes, pa.int64()),
                    "ids": pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), values),
                    "decoded": pa.array([pieces.decode(x) for x in ids], pa.string()),
                })

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(encode, RESULT)
