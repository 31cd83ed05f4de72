"""Pack tokenised documents into training sequences of several context sizes.

Every document becomes its token ids and an end id.  Whole windows of the
longest context are cut off long documents; what remains is routed to the
smallest context size (a power of two) that holds it.  Windows are then packed
from the longest size to the shortest: each opens with the longest document of
its size, its gap is filled with the longest shorter documents that fit, and a
last document is cut to close it exactly; the rest of that one is routed again.
Only when no document is left can a window stay open; its tokens are dealt to
windows of smaller powers of two, so nothing is padded.

A task packs its own documents, in pools of bounded size, so tokens are never
shuffled and memory doesn't grow with the input.  Windows of one size are dealt
evenly to training steps of about the same number of tokens.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

LONGEST = 2048
END_ID = 1
STEP_TOKENS = 1 << 16
POOL_TOKENS = 1 << 22
POOL_DOCUMENTS = 1 << 15
CACHED_WORDS = 400_000

#: (document, first token, number of tokens)
Piece = tuple[int, int, int]


class TokenBytes:
    """Token ids of whole texts, 4 little-endian bytes each.

    White space always ends a token, so texts are split there and each distinct
    part is encoded once while it stays in the cache.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.known: dict[str, bytes] = {"": b""}

    def __call__(self, text: str) -> bytes:
        parts = text.replace("\n", " ").split(" ")
        try:
            return b"".join(map(self.known.__getitem__, parts))
        except KeyError:
            pass
        if len(self.known) > CACHED_WORDS:
            self.known = {"": b""}
        new = [part for part in set(parts) if part not in self.known]
        for part, encoded in zip(new, self.tokenizer.encode_batch(new, add_special_tokens=False)):
            self.known[part] = b"".join(i.to_bytes(4, "little") for i in encoded.ids)
        return b"".join(map(self.known.__getitem__, parts))


def pack(lengths: list[int], longest: int = LONGEST) -> Iterator[tuple[int, list[Piece]]]:
    """Windows (context size, pieces) that hold every token of documents of these lengths once.

    All windows are full, and their sizes are powers of two up to ``longest``.
    """
    rest: list[tuple[int, int, int]] = []  # (tokens, document, first token), shortest first
    for document, length in enumerate(lengths):
        whole = length - length % longest
        yield from ((longest, [(document, at, longest)]) for at in range(0, whole, longest))
        if length > whole:
            rest.append((length - whole, document, whole))
    rest.sort()
    while rest:
        n, document, first = rest.pop()
        size = 1 << (n - 1).bit_length()
        window, gap = [(document, first, n)], size - n
        while gap and rest:
            fits = bisect_right(rest, (gap, len(lengths), 0)) - 1
            if fits >= 0:
                n, document, first = rest.pop(fits)
            else:
                n, document, first = rest.pop(0)
                insort(rest, (n - gap, document, first + gap))
                n = gap
            window.append((document, first, n))
            gap -= n
        if not gap:
            yield size, window
            continue
        while window:  # nothing is left to fill the gap: close with smaller windows
            size = 1 << (sum(piece[2] for piece in window).bit_length() - 1)
            part, room = [], size
            while room:
                document, first, n = window.pop(0)
                if n > room:
                    window.insert(0, (document, first + room, n - room))
                    n = room
                part.append((document, first, n))
                room -= n
            yield size, part


def pack_task(tokenizer_json, with_ids: bool, longest: int):
    """Tokenise and pack the documents of one task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, serial = TokenBytes(tokenizer_json.value), TaskContext.get().partitionId() << 40
        ids, documents, size = [], [], 0
        for batch in batches:
            for row, text in zip(batch.column("doc_id"), batch.column("text")):
                ids.append(encode(text.as_py() or "") + END_ID.to_bytes(4, "little"))
                documents.append(row.as_py())
                size += len(ids[-1]) // 4
                if size >= POOL_TOKENS or len(ids) >= POOL_DOCUMENTS:
                    out, serial = pieces(documents, ids, serial, with_ids, longest)
                    yield out
                    ids, documents, size = [], [], 0
        if ids:
            yield pieces(documents, ids, serial, with_ids, longest)[0]

    return run


def pieces(documents: list[int | None], ids: list[bytes], serial: int, with_ids: bool, longest: int) -> tuple[pa.RecordBatch, int]:
    """The packed pieces of a pool of documents, and the next free sequence id."""
    windows = defaultdict(list)
    for size, window in pack([len(x) // 4 for x in ids], longest):
        windows[size].append(window)
    columns = defaultdict(list)
    for size, own in windows.items():
        steps = -(-len(own) * size // STEP_TOKENS)
        first_step = serial
        for k, window in enumerate(own):
            at = 0
            for document, first, n in window:
                part = memoryview(ids[document])[4 * first:4 * (first + n)]
                for name, value in (("doc_id", documents[document]), ("start", first), ("length", n), ("ids_crc32", zlib.crc32(part)),
                                    ("doc_tokens", len(ids[document]) // 4), ("sequence_id", serial), ("offset", at),
                                    ("context", size), ("step", first_step + k % steps)):
                    columns[name].append(value)
                if with_ids:
                    columns["ids"].append(part.cast("I"))
                at += n
            serial += 1
    arrays = {name: pa.array(values, pa.int64()) for name, values in columns.items() if name != "ids"}
    if with_ids:
        lengths = pa.array([0, *columns["length"]], pa.int64()).to_numpy().cumsum()
        flat = pa.Array.from_buffers(pa.int32(), int(lengths[-1]), [None, pa.py_buffer(b"".join(columns["ids"]))])
        arrays["ids"] = pa.ListArray.from_arrays(pa.array(lengths, pa.int32()), flat)
    return pa.RecordBatch.from_pydict(arrays), serial


def pack_documents(documents: DataFrame, tokenizer: str, longest: int = LONGEST, with_ids: bool = True) -> DataFrame:
    """Training sequences of all ``documents`` (doc_id, text; others are ignored).

    ``tokenizer`` is the path of a tokenizer file on the driver whose tokens never span
    white space.  Returns one row per piece: doc_id, start (tokens of the document before
    it), length, ids_crc32 (of its ids, 4 little-endian bytes each), doc_tokens (with the
    end id), sequence_id, offset (in the sequence), context (size of the sequence), step
    (training step group) and ids.  A null or empty text is its end id alone; repeated rows
    are packed each; a null doc_id is kept.
    """
    with open(tokenizer, encoding="utf-8") as file:
        shared = documents.sparkSession.sparkContext.broadcast(file.read())
    schema = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, "
              "context long, step long") + ", ids array<int>" * with_ids
    return documents.select(documents["doc_id"].cast("long"), "text").mapInArrow(pack_task(shared, with_ids, longest), schema)
