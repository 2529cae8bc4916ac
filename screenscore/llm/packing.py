"""Pack documents into training sequences of like cost.

A piece of ``n`` tokens costs ``n`` steps through the layers, which are linear, and ``n * n``
in the attention, which stays within the piece.  Documents go in falling order
of cost, each to the sequence that costs least so far and still has room for all of it.  What fits
nowhere whole is cut to fill the rooms that are left, so no sequence is padded.

Each task packs its own documents, in groups of a bounded number of tokens, so nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .token_files import UnitEncoder

CAPACITY = 2048
# Cost of a token in the linear layers, in units of one attended token: 12 times the model's width.
LINEAR_COST = 12 * 1024
GROUP_TOKENS = 1 << 21
END_ID = 1
_PIECES = "start long, length int, doc_tokens long, sequence_id long, offset int, token_ids binary"


def assign(lengths: np.ndarray, capacity: int = CAPACITY, linear: int = LINEAR_COST) -> np.ndarray:
    """Pieces of documents of the given lengths, as rows (document, start, length, sequence, offset).

    Every token lies in one piece.  All sequences hold ``capacity`` tokens but for the last few: these take what is
    left over, in lengths that are powers of two.  Documents longer than a sequence fill whole ones first.
    """
    full, rest = np.divmod(np.asarray(lengths, dtype=np.int64), capacity)
    first = int(full.sum())
    document = np.repeat(np.arange(len(full)), full)
    start = capacity * (np.arange(first) - np.repeat(np.cumsum(full) - full, full))
    whole = np.stack([document, start, np.full(first, capacity), np.arange(first), np.zeros(first, dtype=np.int64)], axis=1)

    count, over = divmod(int(rest.sum()), capacity)
    used, cost = np.zeros(count, dtype=np.int64), np.zeros(count)
    placed, uncut = [], []
    for d in np.argsort(-rest, kind="stable"):
        size, at = int(rest[d]), int(full[d]) * capacity
        best = int(np.where(used + size <= capacity, cost, np.inf).argmin()) if count and size else 0
        if not size:
            break
        if not count or used[best] + size > capacity:
            uncut.append((d, at, size))
            continue
        placed.append((d, at, size, first + best, used[best]))
        used[best] += size
        cost[best] += size * (linear + size)

    rooms = [(first + s, int(used[s]), capacity - int(used[s])) for s in np.argsort(cost, kind="stable") if used[s] < capacity]
    ends = [1 << b for b in reversed(range(over.bit_length())) if over >> b & 1]
    rooms += [(first + count + i, 0, size) for i, size in enumerate(ends)]
    rooms.reverse()
    for d, at, size in uncut:
        while size:
            sequence, offset, room = rooms.pop()
            piece = min(size, room)
            placed.append((d, at, piece, sequence, offset))
            at, size = at + piece, size - piece
            if room > piece:
                rooms.append((sequence, offset + piece, room - piece))
    pieces = np.concatenate([whole, np.array(placed, dtype=np.int64).reshape(-1, 5)])
    return pieces[np.lexsort((pieces[:, 4], pieces[:, 3]))]


def pack_documents(documents: DataFrame, definition: str, capacity: int = CAPACITY) -> DataFrame:
    """Pieces of all documents: ``doc_id``, ``start`` in the document, ``length``, ``doc_tokens``, ``sequence_id``, ``offset``, ``token_ids``.

    ``definition`` is the tokenizer's JSON text; each document ends in the end id, and a null text is empty.  ``token_ids`` holds
    little-endian 32-bit integers.  Null and repeated ``doc_id`` are kept: each row is packed alone.  Rows come sequence by
    sequence; store them before use, since another run over rows in another order packs them differently.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = UnitEncoder(definition, END_ID)
        sequence = TaskContext.get().partitionId() << 33
        keys, ids, held = [], [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                part = batch.slice(at, 64)
                keys += part.column(0).to_pylist()
                new = encoder.encode(part.column(1).to_pylist())
                ids += new
                held += sum(map(len, new))
                if held >= GROUP_TOKENS:
                    yield packed(keys, ids, sequence)
                    sequence += held
                    keys, ids, held = [], [], 0
        if ids:
            yield packed(keys, ids, sequence)

    def packed(keys: list, ids: list[np.ndarray], sequence: int) -> pa.RecordBatch:
        pieces = assign(np.array([len(x) for x in ids]), capacity)
        document, start, length, number, offset = pieces.T
        tokens = [ids[d][s:s + n].astype("<i4").tobytes() for d, s, n in zip(document, start, length)]
        columns = [pa.array([keys[d] for d in document], pa.int64()), pa.array(start), pa.array(length, pa.int32()),
                   pa.array([len(ids[d]) for d in document], pa.int64()), pa.array(sequence + number),
                   pa.array(offset, pa.int32()), pa.array(tokens, pa.binary())]
        return pa.RecordBatch.from_arrays(columns, names=["doc_id", *(f.split()[0] for f in _PIECES.split(", "))])

    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(run, f"doc_id long, {_PIECES}")
