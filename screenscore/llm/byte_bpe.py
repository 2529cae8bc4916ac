"""Byte-level BPE encoding and decoding by tree reduction.

Encodings form a monoid under "join and mend the seam".  A long piece is encoded
in halves, recursively.  Two neighbours are joined by encoding a window around the seam anew
and doubling it until both of its edges hold.  An edge holds if its two tokens, encoded
together, stay as they are: a token sequence is the encoding of its bytes exactly
when this is true of every two neighbours, so all tokens outside the window are final.
Decoding concatenates the bytes of tokens in any grouping.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The split pattern that belongs to the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_LEAF_BYTES = 32
_CACHED_PIECES = 400_000


def parse_ranks(text: str) -> dict[bytes, int]:
    """Token bytes and ids of a rank file: one base64 token and its rank per line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(str.split, filter(None, text.splitlines()))}


class ByteBpe:
    """Encoder and decoder of one vocabulary."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.split = regex.compile(pattern).findall
        self.known: dict[str, bytes] = {}

    def merge(self, piece: bytes) -> list[int]:
        """Encode a piece as it stands: merge the first pair of lowest rank until none is left."""
        rank, never = self.ranks.get, len(self.ranks) + 1
        parts = [piece[i:i + 1] for i in range(len(piece))]
        pairs = [rank(piece[i:i + 2], never) for i in range(len(piece) - 1)]
        least, at = min(pairs, default=never), 0
        while least < never:
            try:
                at = pairs.index(least, at)
            except ValueError:
                least, at = min(pairs, default=never), 0
                continue
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            del pairs[at]
            if at < len(pairs):
                pairs[at] = rank(parts[at] + parts[at + 1], never)
                least = min(least, pairs[at])
            if at:
                at -= 1
                pairs[at] = rank(parts[at] + parts[at + 1], never)
                least = min(least, pairs[at])
        return [self.ranks[p] for p in parts]

    def _holds(self, left: int, right: int) -> bool:
        return self.merge(self.tokens[left] + self.tokens[right]) == [left, right]

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """Encoding of the bytes of two encodings in a row."""
        reach = 1
        while True:
            window = self.merge(self.decode(left[-reach:] + right[:reach]))
            before, after = left[:-reach], right[reach:]
            if (not before or self._holds(before[-1], window[0])) and (not after or self._holds(window[-1], after[0])):
                return before + window + after
            reach *= 2

    def encode_piece(self, piece: bytes) -> list[int]:
        """Ids of one match of the split pattern."""
        if len(piece) <= _LEAF_BYTES:
            return self.merge(piece)
        half = len(piece) // 2
        return self.join(self.encode_piece(piece[:half]), self.encode_piece(piece[half:]))

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text as little-endian 32-bit integers; none for null or empty text."""
        pieces = self.split(text or "")
        if len(self.known) > _CACHED_PIECES:
            self.known.clear()
        found = list(map(self.known.get, pieces))
        if None in found:
            for at, piece in enumerate(pieces):
                if found[at] is None:
                    if piece not in self.known:
                        self.known[piece] = array("i", self.encode_piece(piece.encode())).tobytes()
                    found[at] = self.known[piece]
        return b"".join(found)

    def decode(self, ids) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


def encode_and_decode(documents: DataFrame, ranks: str) -> DataFrame:
    """The rows with ``token_ids`` (little-endian 32-bit integers) and ``decoded``, the bytes decoded from them.

    ``ranks`` is the text of a rank file.  A null text has no tokens.  Columns of those
    names are replaced; all others, and repeated rows, stay as they are.
    """
    rows = documents.drop("token_ids", "decoded")
    text_at = rows.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = ByteBpe(parse_ranks(ranks))
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                ids = [coder.encode(text.as_py()) for text in part.column(text_at)]
                decoded = [coder.decode(memoryview(x).cast("i")) for x in ids]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(ids, pa.binary()), pa.array(decoded, pa.binary())],
                                                 names=[*part.schema.names, "token_ids", "decoded"])

    return rows.mapInArrow(run, rows.withColumns({c: F.lit(b"") for c in ("token_ids", "decoded")}).schema)
