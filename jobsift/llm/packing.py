"""Packing tokenised documents into sequences of a fixed length, by squared counts of gaps.

A document's tokens are cut into pieces only where they are longer than a sequence. The
pieces are placed one by one, longest first. A sequence that is not full is known by its gap,
the tokens that still fit in. Each piece goes to the gap where the sum of the squared numbers
of sequences per gap becomes smallest, which keeps gaps of many sizes open for later
pieces; a new sequence is begun only where no gap is wide enough.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType
from tokenizers import Tokenizer

from jobsift.llm.shingles import row_windows, text_bytes
from jobsift.session import ship_by_value, stored

ship_by_value(__name__)

END_OF_TEXT = 2
# Bytes of text whose words are looked up together.
WINDOW = 1 << 23
# Pieces that are packed by one task; with so many, about one sequence in a thousand stays half empty.
PACKED_TOGETHER = 50_000
# How byte-level vocabularies split a text before they join bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The splitter of tiktoken gives up on endless white space; such words go to the tokenizer itself.
LONG_WORD = 50_000


def byte_ranks(tokenizer: Tokenizer) -> dict[bytes, int]:
    """Token ids of a byte-level vocabulary by the bytes they stand for."""
    # Such vocabularies write a byte as its Latin-1 character if that is visible, else as one from 256 on.
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    value = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
    special = {t.content for t in tokenizer.get_added_tokens_decoder().values()}
    return {bytes(map(value.get, token)): i for token, i in tokenizer.get_vocab().items() if token not in special}


def _word_starts(text: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where texts begin, and spaces after a visible ASCII character: no token spans these places."""
    begins = text == 32
    begins[1:] &= (text[:-1] > 32) & (text[:-1] < 127)
    begins[offsets[offsets < len(text)]] = True
    return np.flatnonzero(begins)


def _encode(text: np.ndarray, offsets: np.ndarray, encoding: tiktoken.Encoding, tokenizer: Tokenizer) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts and the number of ids before each; every distinct word is encoded once."""
    begins = _word_starts(text, offsets)
    spans = pa.py_buffer(np.append(begins, len(text)).astype(np.int32))
    words = pa.Array.from_buffers(pa.string(), len(begins), [None, spans, pa.py_buffer(text)]).dictionary_encode()
    found = [
        encoding.encode_ordinary(w) if len(w) < LONG_WORD else tokenizer.encode(w, add_special_tokens=False).ids
        for w in words.dictionary.to_pylist()
    ]
    sizes = np.fromiter(map(len, found), np.int64, len(found))
    ids = np.fromiter(chain.from_iterable(found), np.uint32, sizes.sum())
    kind = words.indices.to_numpy()
    total = np.append(0, np.cumsum(sizes[kind]))
    first = (np.cumsum(sizes) - sizes)[kind]
    return ids[np.arange(total[-1]) + np.repeat(first - total[:-1], sizes[kind])], total[np.searchsorted(begins, offsets)]


def _cut(ids: np.ndarray, at: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
    """For each piece its row, number, first token in its document, length, and first token in ``ids``."""
    tokens = np.diff(at)
    pieces = -(-tokens // size)
    row = np.repeat(np.arange(len(tokens)), pieces)
    number = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    # Only the first piece may be shorter.
    start = np.maximum(0, tokens[row] - (pieces[row] - number) * size)
    end = tokens[row] - (pieces[row] - number - 1) * size
    return row, number, start, end - start, at[row] + start


def token_pieces(docs: DataFrame, tokenizer_file: str, size: int) -> DataFrame:
    """``doc_id, piece, start, length, tokens`` of every row of ``docs`` (doc_id, text).

    ``tokenizer_file`` is a byte-level BPE tokenizer that this process can read. Each text's ids
    are followed by ``END_OF_TEXT``, so a NULL or empty text has one token. ``tokens`` are
    little-endian unsigned 32-bit ids. A document of more than ``size`` tokens is cut into
    pieces of ``size``, of which the first may be shorter; ``start`` counts the tokens before a
    piece. Names of special tokens count as plain text. Other columns are ignored.
    """
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.encode_special_tokens = True
    shared = docs.sparkSession.sparkContext.broadcast((byte_ranks(tokenizer), tokenizer))

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks, tokenizer = shared.value
        encoding = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            for first, last in row_windows(offsets, WINDOW):
                own = offsets[first : last + 1]
                ids, at = _encode(data[own[0] : own[-1]], own - own[0], encoding, tokenizer)
                ids = np.insert(ids, at[1:], END_OF_TEXT).astype("<u4")
                row, number, start, length, begin = _cut(ids, at + np.arange(len(at)), size)
                ends = pa.py_buffer(np.append(4 * begin, 4 * len(ids)).astype(np.int32))
                tokens = pa.Array.from_buffers(pa.binary(), len(row), [None, ends, pa.py_buffer(ids)])
                columns = [batch.column(0).take(pa.array(first + row)), number.astype(np.int32), start, length, tokens]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], schema.names)

    schema = StructType(
        [
            docs.schema["doc_id"],
            StructField("piece", IntegerType()),
            StructField("start", LongType()),
            StructField("length", LongType()),
            StructField("tokens", BinaryType()),
        ]
    )
    return docs.select("doc_id", "text").mapInArrow(tokenise, schema)


class Sequences:
    """The sequences of one task; ``open`` has those that are not full by their gap."""

    def __init__(self, size: int):
        self.size, self.begun = size, 0
        self.counts = np.zeros(size, np.int64)
        self.open = defaultdict(list)

    def place(self, length: int) -> tuple[int, int]:
        """Sequence and offset for a piece."""
        # Moving a sequence from gap g to g - length changes the squares by 2 (n[g - length] - n[g] + 1).
        before, after = self.counts[length:], self.counts[: self.size - length]
        change = 2 * (after - before + 1)
        if len(change):
            # A full sequence has no gap and isn't counted.
            change[0] -= 1 + 2 * after[0]
        fitting = np.flatnonzero(before)
        if len(fitting):
            gap = length + int(fitting[change[fitting].argmin()])
            sequence = self.open[gap].pop()
            self.counts[gap] -= 1
        else:
            gap, sequence = self.size, self.begun
            self.begun += 1
        if gap > length:
            self.open[gap - length].append(sequence)
            self.counts[gap - length] += 1
        return sequence, self.size - gap


def _place_all(size: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sequences = Sequences(size)
    first = TaskContext.get().partitionId() << 40
    for batch in batches:
        placed = np.array([sequences.place(n) for n in batch.column("length").to_pylist()], np.int64).reshape(-1, 2)
        columns = [*batch.columns, pa.array(first + placed[:, 0]), pa.array(placed[:, 1])]
        yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "sequence_id", "offset"])


def pack_pieces(pieces: DataFrame, size: int) -> DataFrame:
    """``pieces`` with their place: ``sequence_id`` and ``offset``, the tokens before it there.

    ``pieces`` has a column ``length`` from 1 to ``size``, and any others, which are carried
    along; columns named like the results are replaced. No sequence holds more than ``size``
    tokens, and offsets have no gaps. Leave the tokens out where only places are
    wanted, since all columns are shuffled. Repeated rows are packed one by one.
    """
    pieces = stored(pieces.drop("sequence_id", "offset"), "pieces")
    tasks = -(-pieces.count() // PACKED_TOGETHER)
    # Dealt by content and sorted, so a task that runs again places everything as before.
    plain = [F.col(f"`{c}`") for c in pieces.columns]
    dealt = pieces.repartition(max(1, tasks), F.xxhash64(*plain)).sortWithinPartitions(F.desc("length"), F.xxhash64(*plain))
    placed = pieces.schema.add("sequence_id", LongType()).add("offset", LongType())
    return dealt.mapInArrow(partial(_place_all, size), placed)
