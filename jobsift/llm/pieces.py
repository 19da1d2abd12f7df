"""SentencePiece encoding and decoding (byte-pair models) by suffix-array matching.

Pieces never span the beginning of a word, so each batch of texts is encoded through its
distinct words. These are joined into one text and indexed by a suffix array. A binary
search finds the range of suffixes that start with each piece, which gives every
occurrence of every piece as an edge. The edges are laid out by position, and the words
are relaxed together: in each round, every word joins the two neighbouring symbols whose
piece has the best score, the leftmost of equals, until no edge joins two symbols.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsift.llm.shingles import row_windows, text_bytes, tidy
from jobsift.session import ship_by_value

ship_by_value(__name__)

SPACE = "▁"
# Bytes of text whose words are encoded together, and bytes of distinct words in an index.
WINDOW, INDEXED = 1 << 22, 1 << 18
# Longer words would keep the others waiting and are relaxed one by one.
LONG_WORD = 64
NONE = np.iinfo(np.int32).max


@dataclass
class Vocabulary:
    """Pieces with their ids, best score first; ``surface`` has the bytes of every id."""

    ids: np.ndarray
    ranks: np.ndarray
    pieces: list[bytes]
    surface: list[bytes]
    byte_ids: np.ndarray


def load_vocabulary(model_file: str) -> Vocabulary:
    """The pieces of a SentencePiece model file that this process can read."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    byte_ids, surface, ranked = np.full(256, model.unk_id(), np.int32), [], []
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            surface.append(bytes([int(piece[3:5], 16)]))
            byte_ids[surface[-1][0]] = i
        elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
            surface.append(b"")
        else:
            surface.append(piece.replace(SPACE, " ").encode())
            ranked.append((-model.get_score(i), i))
    ranked.sort()
    scores = np.array([s for s, _ in ranked])
    ids = np.array([i for _, i in ranked], np.int32)
    return Vocabulary(ids, np.unique(scores, return_inverse=True)[1], [surface[i] for i in ids], surface, byte_ids)


class Encoder:
    """Encodes words with the pieces of a vocabulary."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.width = max(8, *map(len, vocabulary.pieces))
        self.lengths = np.array([len(p.decode()) for p in vocabulary.pieces])
        self.low = np.array(vocabulary.pieces, f"S{self.width}")
        self.high = np.array([p.ljust(self.width, b"\xff") for p in vocabulary.pieces])

    def edges(self, text: np.ndarray, chars: np.ndarray, room: np.ndarray) -> np.ndarray:
        """For each character and length in characters: the piece there, or NONE.

        ``room`` has the number of characters from each one to the end of its word.
        """
        padded = np.concatenate([text, np.zeros(self.width, np.uint8)])
        suffixes = np.lib.stride_tricks.sliding_window_view(padded, self.width)[chars]
        suffixes = np.ascontiguousarray(suffixes).view(f"S{self.width}").ravel()
        # Most suffixes are in order by eight bytes; only the others are compared whole.
        eight = np.ascontiguousarray(padded[chars[:, None] + np.arange(8)]).view(">u8").ravel().astype(np.uint64)
        order = np.argsort(eight)
        same = np.diff(eight[order]) == 0
        tied = np.append(False, same) | np.append(same, False)
        order[tied] = order[tied][np.argsort(suffixes[order[tied]])]
        ordered = suffixes[order]
        first = np.searchsorted(ordered, self.low, "left")
        found = np.maximum(np.searchsorted(ordered, self.high, "right") - first, 0)
        piece = np.repeat(np.arange(len(found)), found)
        at = order[np.arange(len(piece)) + np.repeat(first - np.cumsum(found) + found, found)]
        inside = self.lengths[piece] <= room[at]
        table = np.full((len(chars), self.lengths.max() + 1), NONE, np.int32)
        table[at[inside], self.lengths[piece[inside]]] = piece[inside]
        return table

    def encode_words(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words, and for each word the number of ids before it."""
        ids, counts = [np.empty(0, np.int32)], [np.zeros(1, np.int64)]
        for first, last in row_windows(offsets, INDEXED):
            own = offsets[first : last + 1]
            tokens, at = self._encode(data[own[0] : own[-1]], own - own[0])
            ids.append(tokens)
            counts.append(np.diff(at))
        return np.concatenate(ids), np.cumsum(np.concatenate(counts))

    def _encode(self, text: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        chars = np.flatnonzero((text & 0xC0) != 0x80)
        bounds = np.searchsorted(chars, offsets)
        sizes = np.diff(bounds)
        word = np.repeat(np.arange(len(sizes)), sizes)
        table = self.edges(text, chars, bounds[1:][word] - np.arange(len(chars)))
        start, length = self._relax(table, word, sizes)
        piece = table[start, length]
        # A character without a piece is spelled out in bytes.
        ends = np.append(chars, len(text))
        spelled = piece == NONE
        size = np.where(spelled, ends[start + 1] - chars[start], 1)
        ids = np.repeat(np.where(spelled, 0, self.vocabulary.ids[np.where(spelled, 0, piece)]), size)
        begin = np.cumsum(size) - size
        which = np.repeat(spelled, size)
        place = np.arange(len(ids)) - np.repeat(begin, size) + np.repeat(chars[start], size)
        ids[which] = self.vocabulary.byte_ids[text[place[which]]]
        return ids.astype(np.int32), np.append(begin, len(ids))[np.searchsorted(start, bounds)]

    def _relax(self, table: np.ndarray, word: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First character and length of the symbols that are left, in text order."""
        ranks, widest = self.vocabulary.ranks, table.shape[1] - 1
        done = [self._relax_one(table, np.flatnonzero(word == w)) for w in np.flatnonzero(sizes > LONG_WORD)]
        start = np.flatnonzero(sizes[word] <= LONG_WORD)
        word, length = word[start], np.ones(len(start), np.int64)
        while len(start):
            joined = np.append(length[:-1] + length[1:], 0)
            piece = table[start, np.minimum(joined, widest)]
            usable = (piece != NONE) & (joined <= widest) & (np.append(word[1:], -1) == word)
            key = np.where(usable, ranks[np.where(usable, piece, 0)] << 32 | np.arange(len(start)), np.iinfo(np.int64).max)
            begins = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            best = np.minimum.reduceat(key, begins)
            active = best != np.iinfo(np.int64).max
            going = np.repeat(active, np.diff(np.append(begins, len(start))))
            done.append((start[~going], length[~going]))
            left = best[active] & 0xFFFFFFFF
            length[left] += length[left + 1]
            going[left + 1] = False
            start, length, word = start[going], length[going], word[going]
        start, length = (np.concatenate([d[i] for d in done]) if done else np.empty(0, np.int64) for i in (0, 1))
        order = np.argsort(start, kind="stable")
        return start[order], length[order]

    def _relax_one(self, table: np.ndarray, chars: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The same for the characters of a single long word, with a queue of edges."""
        first, n = int(chars[0]), len(chars)
        length, before, queue = [1] * n, list(range(-1, n - 1)), []

        def offer(i: int) -> None:
            j = i + length[i]
            if i >= 0 and j < n and length[i] + length[j] < table.shape[1]:
                piece = table[first + i, length[i] + length[j]]
                if piece != NONE:
                    heapq.heappush(queue, (int(self.vocabulary.ranks[piece]), i, length[i], length[j]))

        for i in range(n):
            offer(i)
        while queue:
            _, i, own, other = heapq.heappop(queue)
            j = i + own
            if length[i] == own and length[j] == other:
                length[i], length[j] = own + other, 0
                if i + length[i] < n:
                    before[i + length[i]] = i
                if before[i] >= 0:
                    offer(before[i])
                offer(i)
        kept = np.flatnonzero(length)
        return first + kept, np.array(length)[kept]


def _encode_column(column: pa.Array, encoder: Encoder) -> pa.Array:
    data, offsets = text_bytes(column)
    parts = []
    for first, last in row_windows(offsets, WINDOW):
        own = offsets[first : last + 1]
        text, own = data[own[0] : own[-1]], own - own[0]
        begins = text == 32
        begins[1:] &= text[:-1] != 32
        begins[own[own < len(text)]] = True
        begins = np.flatnonzero(begins)
        spans = pa.py_buffer(np.append(begins, len(text)).astype(np.int32))
        words = pa.Array.from_buffers(pa.binary(), len(begins), [None, spans, pa.py_buffer(text)]).dictionary_encode()
        ids, at = encoder.encode_words(*text_bytes(words.dictionary.cast(pa.string())))
        kind = words.indices.to_numpy()
        counts = np.diff(at)[kind]
        total = np.append(0, np.cumsum(counts))
        tokens = ids[np.arange(total[-1]) + np.repeat(at[:-1][kind] - total[:-1], counts)]
        rows = total[np.searchsorted(begins, own)].astype(np.int32)
        parts.append(pa.ListArray.from_arrays(pa.array(rows), pa.array(tokens)))
    return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))


def encode_texts(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id, token_ids`` for every row of ``docs`` (doc_id, text).

    The ids are those of the model's own encoder. A NULL or empty text has none; other
    columns are ignored.
    """
    # Plain values, so that the executors can read them without this package.
    shared = docs.sparkSession.sparkContext.broadcast(vars(load_vocabulary(model_file)))

    @tidy
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(Vocabulary(**shared.value))
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), _encode_column(batch.column(1), encoder)], ["doc_id", "token_ids"]
            )

    # The model starts every text with a space and takes its own space sign for one.
    text = F.when(F.col("text") != "", F.concat(F.lit(" "), F.replace("text", F.lit(SPACE), F.lit(" "))))
    return docs.select("doc_id", text.alias("text")).mapInArrow(encode, "doc_id bigint, token_ids array<int>")


def decode_tokens(tokens: DataFrame, model_file: str) -> DataFrame:
    """``doc_id, token_ids, text`` for every row of ``tokens`` (doc_id, token_ids).

    Control tokens and ids outside the vocabulary give no text, NULL or no ids an empty one.
    Bytes that make no valid character become the replacement character.
    """
    surface = load_vocabulary(model_file).surface

    @tidy
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Ids outside the vocabulary take the empty entry at the end.
        known = pa.array([*surface, b""], pa.large_binary())
        for batch in batches:
            rows = batch.column(1).fill_null([])
            ids = rows.flatten().fill_null(len(surface)).to_numpy()
            ids = np.where((ids >= 0) & (ids < len(surface)), ids, len(surface))
            taken = known.take(pa.array(ids))
            spans = np.frombuffer(taken.buffers()[1], np.int64)[: len(taken) + 1]
            at = np.append(0, np.cumsum(pc.list_value_length(rows).to_numpy(zero_copy_only=False)))
            ends = pa.py_buffer(spans[at])
            text = pa.Array.from_buffers(pa.large_binary(), len(rows), [None, ends, taken.buffers()[2]])
            try:
                text = text.cast(pa.string())
            except pa.ArrowInvalid:
                text = pa.array([t.decode(errors="replace") for t in text.to_pylist()])
            text = pc.replace_substring_regex(text, r"\A ", "")
            columns = [batch.column(0), batch.column(1), text.cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "token_ids", "text"])

    return tokens.select("doc_id", "token_ids").mapInArrow(decode, "doc_id bigint, token_ids array<int>, text string")
