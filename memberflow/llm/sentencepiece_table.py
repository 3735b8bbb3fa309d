"""SentencePiece encoding and decoding through a table of distinct chunks.

A chunk is a run of spaces with the characters up to the next space.  Where no piece of the model has a
marker after another character, merges never cross chunks: each task segments every distinct chunk once
and joins the ids back by position.  The table is emptied when it reaches ``table_rows`` entries, which
bounds its memory and changes no result.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from memberflow.llm.common import add_columns

MARKER = "▁"
CHUNK = re.compile(" +[^ ]*")


class ChunkTable:
    """Ids of whole texts, equal to those of the library for the same model."""

    def __init__(self, model: bytes, rows: int) -> None:
        import sentencepiece

        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        crossing = re.compile(f"[^{MARKER}]{MARKER}")
        if any(crossing.search(self.pieces.id_to_piece(i)) for i in range(self.pieces.get_piece_size())):
            raise ValueError("a piece of this model crosses a white-space marker")
        self.rows = rows
        self.ids: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        """The ids as packed 32-bit integers."""
        if not text:
            return b""
        chunks = CHUNK.findall(" " + text.replace(MARKER, " "))
        try:
            return b"".join(map(self.ids.__getitem__, chunks))
        except KeyError:
            new = [c for c in set(chunks) if c not in self.ids]
            if len(self.ids) + len(new) > self.rows:
                self.ids, new = {}, list(set(chunks))
            # The library puts a marker of its own before each chunk it is given.
            found = self.pieces.encode([c[1:] for c in new], num_threads=1)
            self.ids.update((c, np.array(i, np.int32).tobytes()) for c, i in zip(new, found))
            if " " in new:
                self.ids[" "] = np.array([self.pieces.piece_to_id(MARKER)], np.int32).tobytes()
            return b"".join(map(self.ids.__getitem__, chunks))


def encode_decode(docs: DataFrame, model: bytes, text: str = "text", table_rows: int = 400_000) -> DataFrame:
    """``docs`` with ``token_ids`` (array of int) and ``decoded`` (the library's decoding of those ids).

    Null and empty texts have no ids and decode to the empty string.  Repeated rows are encoded alike.
    Existing columns named ``token_ids`` or ``decoded`` are replaced.
    """
    def prepare():
        chunks = ChunkTable(model, table_rows)

        def compute(texts: pa.Array) -> list:
            packed = [chunks.encode(t or "") for t in texts.to_pylist()]
            ends = np.cumsum([0] + [len(p) // 4 for p in packed], dtype=np.int32)
            ids = np.frombuffer(b"".join(packed), np.int32)
            decoded = [chunks.pieces.decode(ids[a:b].tolist()) if b > a else "" for a, b in zip(ends, ends[1:])]
            return [pa.ListArray.from_arrays(pa.array(ends), pa.array(ids)), pa.array(decoded, pa.string())]

        return compute

    fields = [T.StructField("token_ids", T.ArrayType(T.IntegerType())), T.StructField("decoded", T.StringType())]
    return add_columns(docs, text, fields, prepare)
