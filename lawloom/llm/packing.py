"""Pack tokenized documents into training sequences with bounded-space best-fit bin packing.

Each partition streams its documents through a fixed number of open windows (bins). A piece goes into the fullest
window that can hold it. If none can, a new window is opened, and the fullest is evicted once the limit is exceeded.
Only the windows still open at the end of a partition are shuffled, to be merged in groups of bounded size.
"""

import math
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import batched, count
from operator import attrgetter
from pathlib import Path
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lawloom.functions.columns import alias_columns
from lawloom.llm.cluster import sanitize_utf8, ship_library
from lawloom.llm.tokenizing import ID_TYPE, encoder_for
from lawloom.sources.scratch import materialize_counting

# A sequence ID is a partition or group ID followed by this many bits. The highest of these flags merged leftovers.
_SEQUENCE_BITS = 32
_WINDOWS_PER_BATCH = 256


class Piece(NamedTuple):
    """A contiguous slice of a document's token IDs, beginning at token offset ``start``."""

    document: Any
    start: int
    length: int
    doc_tokens: int
    ids: bytes


@dataclass
class _PackingWindow:
    room: int
    pieces: list[Piece] = field(default_factory=list)


class OpenWindows:
    """A pool of at most ``limit`` partially filled sequences, sorted by ascending remaining capacity."""

    def __init__(self, capacity: int, limit: int) -> None:
        self._capacity, self._limit = capacity, limit
        self._open: list[_PackingWindow] = []

    def place(self, pieces: Iterable[Piece]) -> Iterator[list[Piece]]:
        """Assign each piece to its best-fit window, and yield windows as they fill up or are evicted."""
        for piece in pieces:
            best_fit = bisect_left(self._open, piece.length, key=attrgetter("room"))
            window = (
                self._open.pop(best_fit)
                if best_fit < len(self._open)
                else _PackingWindow(self._capacity)
            )
            window.pieces.append(piece)
            window.room -= piece.length
            insort(self._open, window, key=attrgetter("room"))
            if not window.room or len(self._open) > self._limit:
                yield self._open.pop(0).pieces

    def leftovers(self) -> list[list[Piece]]:
        return [window.pieces for window in self._open]


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    end_id: int,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = 4096,
    open_windows: int = 64,
    merged_windows: int = 256,
) -> DataFrame:
    """Tokenize each row, append ``end_id``, and pack the pieces into sequences of at most ``capacity`` tokens.

    Returns one row per piece: the document ID, ``start`` and ``length`` within the document's ``doc_tokens``, the
    token ``ids`` as little-endian uint32 values, and the ``offset`` within its ``sequence_id``. Sequence IDs are not
    contiguous. Only documents longer than ``capacity`` are split. Leftover windows are merged in groups of about
    ``merged_windows``.

    Null or empty text produces only ``end_id``. Every row is packed, including rows with null or duplicate IDs.
    ``tokenizer_file`` is read on the driver and broadcast to the executors.
    """
    if min(capacity, open_windows, merged_windows) < 1:
        raise ValueError(
            "The capacity and the numbers of open and merged windows must be positive"
        )
    ship_library(documents.sparkSession)
    tokenizer_bc = documents.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    texts_df = documents.select(
        *alias_columns(document=id_col, text=sanitize_utf8(text_col))
    )
    piece_ddl = "start long, length long, doc_tokens long, ids binary, sequence_id long, offset long, leftover boolean"
    schema = StructType([texts_df.schema["document"], *StructType.fromDDL(piece_ddl)])
    arrow_schema = to_arrow_schema(schema)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = OpenWindows(capacity, open_windows)
        sequence_ids = count(TaskContext.get().partitionId() << _SEQUENCE_BITS)
        for closed_windows in batched(
            windows.place(
                _tokenize_into_pieces(batches, tokenizer_bc.value, end_id, capacity)
            ),
            _WINDOWS_PER_BATCH,
        ):
            yield _windows_to_record_batch(closed_windows, sequence_ids, arrow_schema)
        yield _windows_to_record_batch(
            windows.leftovers(), sequence_ids, arrow_schema, leftover=True
        )

    def merge_leftovers(group_key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by(
            [
                ("length", "descending"),
                ("sequence_id", "ascending"),
                ("offset", "ascending"),
            ]
        )
        pieces = map(Piece, *(table[name].to_pylist() for name in Piece._fields))
        windows = OpenWindows(capacity, len(table))
        sequence_ids = count(
            (group_key[0].as_py() << _SEQUENCE_BITS) + (1 << (_SEQUENCE_BITS - 1))
        )
        return pa.Table.from_batches(
            [
                _windows_to_record_batch(
                    [*windows.place(pieces), *windows.leftovers()],
                    sequence_ids,
                    arrow_schema,
                )
            ]
        )

    # Materialize the first pass so assignments stay consistent even if a retried task reads rows in a different order.
    is_leftover_start = F.col("leftover") & (F.col("offset") == 0)
    packed_df, num_leftover_windows = materialize_counting(
        texts_df.mapInArrow(pack_partition, schema), is_leftover_start
    )
    num_groups = max(math.ceil(num_leftover_windows / merged_windows), 1)
    leftover_df = packed_df.where("leftover").withColumn(
        "group", F.pmod(F.xxhash64("sequence_id"), F.lit(num_groups))
    )
    merged_df = leftover_df.groupBy("group").applyInArrow(merge_leftovers, schema)
    return (
        packed_df.where("NOT leftover")
        .union(merged_df)
        .drop("leftover")
        .withColumnRenamed("document", id_col)
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its unpadded ``ids`` and the ``piece_lengths`` for attention masking."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    sequences_df = pieces.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    return sequences_df.select(
        "sequence_id", *alias_columns(ids=token_ids, piece_lengths="pieces.length")
    )


def _tokenize_into_pieces(
    batches: Iterator[pa.RecordBatch], tokenizer_json: str, end_id: int, capacity: int
) -> Iterator[Piece]:
    itemsize = ID_TYPE.itemsize
    for batch in batches:
        encoded = encoder_for(tokenizer_json).encode(batch["text"])
        for doc_id, text_ids in zip(
            batch["document"].to_pylist(), encoded, strict=True
        ):
            token_ids = text_ids + end_id.to_bytes(itemsize, "little")
            num_tokens = len(token_ids) // itemsize
            for start in range(0, num_tokens, capacity):
                length = min(capacity, num_tokens - start)
                yield Piece(
                    doc_id,
                    start,
                    length,
                    num_tokens,
                    token_ids[start * itemsize : (start + length) * itemsize],
                )


def _windows_to_record_batch(
    windows: Iterable[list[Piece]],
    sequence_ids: Iterator[int],
    schema: pa.Schema,
    leftover: bool = False,
) -> pa.RecordBatch:
    rows = []
    for window in windows:
        sequence_id, offset = next(sequence_ids), 0
        for piece in window:
            rows.append((*piece, sequence_id, offset, leftover))
            offset += piece.length
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))
