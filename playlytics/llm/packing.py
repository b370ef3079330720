"""Packing tokenised examples into training sequences as vector bin packing.

Every sequence has three limits at once: tokens, segments and loss-bearing tokens. An example goes to the
open sequence whose free room points most in the direction of the example's own needs (the largest dot
product of the two vectors, each measured in shares of the limits). Where no open sequence has room for
all of it, it is cut and fills the roomiest one to the brim, so sequences close full.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlytics.llm.bpe import shared_tokenizer

OPEN_SEQUENCES = 16
PIECES = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


class Packer:
    """Packs the examples of one task; ``closed`` collects the pieces of finished sequences."""

    def __init__(self, tokens: int, segments: int, loss_tokens: int, first_id: int = 0):
        self.limits = (tokens, segments, loss_tokens)
        self.room = [self.limits] * OPEN_SEQUENCES
        self.pieces: list[list[tuple]] = [[] for _ in range(OPEN_SEQUENCES)]
        self.next_id = first_id
        self.closed: list[tuple] = []

    def _close(self, pieces: list[tuple]) -> None:
        offset = 0
        for key, ids, _, start, length in pieces:
            self.closed.append((key, start, length, ids[4 * start:4 * (start + length)], len(ids) // 4, self.next_id, offset))
            offset += length
        self.next_id += 1

    def _put(self, at: int, piece: tuple, loss: int) -> None:
        self.pieces[at].append(piece)
        tokens, segments, loss_tokens = self.room[at]
        self.room[at] = tokens - piece[4], segments - 1, loss_tokens - loss
        if min(self.room[at]) <= 0:
            self._close(self.pieces[at])
            self.pieces[at], self.room[at] = [], self.limits

    def add(self, key, ids: bytes, no_loss: int) -> None:
        """Place one example: little-endian 32-bit ids, the first ``no_loss`` of which bear no loss."""
        start, end = 0, len(ids) // 4
        while start < end:
            length, loss = end - start, max(0, end - max(start, no_loss))
            # An example's own shares of the limits, over the limits again: its product with the free room.
            by_tokens, by_segments, by_loss = (need / limit ** 2 for need, limit in zip((length, 1, loss), self.limits))
            at, best = -1, -1.0
            for k, (tokens, segments, loss_tokens) in enumerate(self.room):
                if tokens >= length and loss_tokens >= loss:
                    product = tokens * by_tokens + segments * by_segments + loss_tokens * by_loss
                    if product > best:
                        at, best = k, product
            if at < 0:
                lengths = [min(tokens, max(no_loss - start, 0) + loss_tokens) for tokens, _, loss_tokens in self.room]
                length = min(length, max(lengths))
                at = lengths.index(max(lengths))
            loss = max(0, start + length - max(start, no_loss))
            self._put(at, (key, ids, no_loss, start, length), loss)
            start += length

    def finish(self) -> None:
        """Pour what open sequences hold into full ones; the rest into sequences as long as a power of two."""
        waiting = [p for pieces in self.pieces for p in pieces][::-1]
        left, limits = sum(p[4] for p in waiting), self.limits
        while waiting:
            target = limits[0] if left >= limits[0] else 1 << (left.bit_length() - 1)
            room, segments, loss, taken = target, limits[1], limits[2], []
            while waiting and room and segments:
                key, ids, no_loss, start, length = waiting.pop()
                part = min(length, room, max(no_loss - start, 0) + loss)
                if part < length:
                    waiting.append((key, ids, no_loss, start + part, length - part))
                if not part:
                    break
                taken.append((key, ids, no_loss, start, part))
                room, segments, loss = room - part, segments - 1, loss - max(0, start + part - max(start, no_loss))
            left -= target - room
            self._close(taken)


def pack_texts(docs: DataFrame, tokenizer: str | None = None, id_col: str = "doc_id", text_col: str = "text",
               no_loss_col: str | None = None, end_id: int = 1, tokens: int = 2048, segments: int = 256,
               loss_tokens: int | None = None) -> DataFrame:
    """Tokenise every whole text, end it with ``end_id`` and pack all tokens into sequences.

    A sequence takes at most ``tokens`` tokens, ``segments`` pieces and ``loss_tokens`` loss-bearing
    tokens (by default all may bear loss). ``no_loss_col`` names a column with the number of leading
    tokens that bear none, such as the length of an instruction. ``tokenizer`` is a BPE file, by default
    ``word_bpe_49k.json`` in the folder TOKENIZER_DIR.

    Returns one row per piece: the id, ``start`` (the text's tokens before it), ``length``, ``ids``
    (little-endian unsigned 32-bit numbers), ``doc_tokens``, ``sequence_id`` and ``offset`` in the
    sequence. Every token lies in exactly one piece. Null and empty texts are one token, ``end_id``;
    repeated rows are packed each; no rows give no rows. Each task packs its own rows, so sequences
    never span tasks and a repeated task gives the same sequences.
    """
    load = shared_tokenizer(docs, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), speculate=False)
    end = end_id.to_bytes(4, "little")
    columns = ["id", *(part.split()[0] for part in PIECES.split(", "))]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        packer = Packer(tokens, segments, loss_tokens or tokens, TaskContext.get().partitionId() << 36)
        for batch in batches:
            for key, skip, ids in zip(batch["id"].tolist(), batch["skip"].tolist(), load().encode(batch["text"])):
                packer.add(key, ids + end, skip)
            yield pd.DataFrame(packer.closed, columns=columns)
            packer.closed = []
        packer.finish()
        yield pd.DataFrame(packer.closed, columns=columns)

    skip = F.coalesce(F.col(no_loss_col), F.lit(0)) if no_loss_col else F.lit(0)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), skip.cast("long").alias("skip"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInPandas(run, f"id {kind}, {PIECES}").withColumnRenamed("id", id_col)
