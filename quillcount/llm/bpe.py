"""Byte-level BPE: texts to token ids and back, by the merge ranks of a vocabulary file."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quillcount.llm.work import text_slices
from quillcount.sources.corpus import read_table

#: Pre-tokens: nothing merges across their borders.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
#: A task remembers the ids of words of up to so many characters, in all up to so many characters.
LONGEST_REMEMBERED, REMEMBERED_CHARS = 40, 6_000_000
#: Texts are encoded together in blocks of about so many characters or bytes.
BLOCK = 1 << 22


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to rank, from lines of base64 text and rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class RankQueue:
    """Positions waiting to merge, by merge rank.

    One bucket per rank holds positions. Three levels of 64-bit maps tell
    which buckets are in use, so the lowest is found by three find-first-set
    steps whatever the number of ranks or positions.
    """

    def __init__(self) -> None:
        self.buckets: dict[int, list[np.ndarray]] = {}
        self.top = 0
        self.middle: dict[int, int] = {}
        self.low: dict[int, int] = {}

    def push_all(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        order = np.argsort(ranks, kind="stable")
        ranks, positions = ranks[order], positions[order]
        cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
        for rank, part in zip(ranks[np.concatenate(([0], cuts))].tolist() if len(ranks) else [], np.split(positions, cuts)):
            self.push(rank, part)

    def push(self, rank: int, positions: np.ndarray) -> None:
        bucket = self.buckets.get(rank)
        if bucket is not None:
            bucket.append(positions)
            return
        self.buckets[rank] = [positions]
        self.top |= 1 << (rank >> 12)
        self.middle[rank >> 12] = self.middle.get(rank >> 12, 0) | 1 << (rank >> 6 & 63)
        self.low[rank >> 6] = self.low.get(rank >> 6, 0) | 1 << (rank & 63)

    def pop(self) -> tuple[int, np.ndarray] | None:
        """The lowest rank in use and its positions in ascending order."""
        if not self.top:
            return None
        high = (self.top & -self.top).bit_length() - 1
        bits = self.middle[high]
        word = high << 6 | (bits & -bits).bit_length() - 1
        bits = self.low[word]
        rank = word << 6 | (bits & -bits).bit_length() - 1
        self.low[word] ^= 1 << (rank & 63)
        if not self.low[word]:
            self.middle[high] ^= 1 << (word & 63)
            if not self.middle[high]:
                self.top ^= 1 << high
        bucket = self.buckets.pop(rank)
        return rank, np.unique(np.concatenate(bucket)) if len(bucket) > 1 else np.sort(bucket[0])


class Vocabulary:
    """Merge ranks, and which two tokens join into which."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        pairs = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        self.pairs = np.array(sorted(pairs), np.int64)
        self.joined = np.array([pairs[p] for p in self.pairs.tolist()], np.int64)

    def join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank at which two neighbours merge; -1 if they don't."""
        if not len(self.pairs):
            return np.full(len(left), -1)
        wanted = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where(self.pairs[at] == wanted, self.joined[at], -1)


def merge_pieces(pieces: list[bytes], vocabulary: Vocabulary, singly: bool = False) -> list[bytes]:
    """Each pre-token's ids as packed 32-bit integers: the leftmost pair of the lowest rank merges first.

    All pre-tokens lie in one linked list and merge together, since nothing
    merges across their borders. With ``singly`` each visit to a rank merges
    one pair only. Otherwise all pairs of the rank merge at once, which could
    differ only where a merge makes a pair of lower rank in a pre-token that
    has further pairs of this rank; those pre-tokens are done again singly.
    """
    whole = np.array([vocabulary.ranks.get(piece, -1) for piece in pieces], np.int64)
    sizes = np.array([len(piece) if rank < 0 else 0 for piece, rank in zip(pieces, whole, strict=True)], np.int64)
    data = np.frombuffer(b"".join(piece for piece, rank in zip(pieces, whole, strict=True) if rank < 0), np.uint8)
    n = len(data)
    piece_of = np.append(np.repeat(np.arange(len(pieces)), sizes), -1)
    token = np.append(vocabulary.byte_ids[data], 0)
    after, before = np.arange(1, n + 2), np.arange(-1, n)
    rank_at = np.full(n + 1, -1)
    inner = np.flatnonzero(piece_of[:-1] == piece_of[1:])
    rank_at[inner] = vocabulary.join(token[inner], token[inner + 1])
    queue, again = RankQueue(), set()
    waiting = np.flatnonzero(rank_at >= 0)
    queue.push_all(rank_at[waiting], waiting)
    while (found := queue.pop()) is not None:
        rank, at = found
        at = at[rank_at[at] == rank]  # the others are stale: a part of theirs has merged
        if not len(at):
            continue
        if singly and len(at) > 1:
            queue.push(rank, at[1:])
            at = at[:1]
        chained = after[at[:-1]] == at[1:]
        if chained.any():  # as in "aaaa": every second pair of an unbroken run
            place = np.arange(len(at))
            start = np.maximum.accumulate(np.where(np.concatenate(([True], ~chained)), place, 0))
            at = at[(place - start) % 2 == 0]
        gone = after[at]
        end = after[gone]
        after[at], before[end], token[at], rank_at[gone] = end, at, rank, -1
        left = before[at]
        new_left = left >= 0
        new_left[1:] &= left[1:] != at[:-1]
        touched = np.concatenate((left[new_left], at))
        right = after[touched]
        new = np.where(piece_of[right] == piece_of[touched], vocabulary.join(token[touched], token[right]), -1)
        rank_at[touched] = new
        fresh = new >= 0
        if fresh.any():
            queue.push_all(new[fresh], touched[fresh])
            if not singly and (lower := fresh & (new < rank)).any():
                several = piece_of[at]
                again.update(np.intersect1d(piece_of[touched[lower]], several[1:][several[1:] == several[:-1]]).tolist())
    alive = np.zeros(n + 1, bool)
    starts = np.concatenate(([0], np.cumsum(sizes)))
    # A position is alive if the one before it leads to it.
    alive[starts[:-1][sizes > 0]] = True
    alive[:n] |= after[before[:n]] == np.arange(n)
    alive[n] = False
    packed = token[:n][alive[:n]].astype(np.int32).tobytes()
    ends = (4 * np.concatenate(([0], np.cumsum(alive[:n])))[starts]).tolist()
    out = [packed[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]
    for k in np.flatnonzero(whole >= 0).tolist():
        out[k] = np.int32(whole[k]).tobytes()
    for k in again:
        out[k] = merge_pieces([pieces[k]], vocabulary, singly=True)[0]
    return out


class Encoder:
    """Encodes texts, remembering the ids of words it has met as packed 32-bit integers."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.known: dict[str, bytes] = {}
        self.known_chars = 0
        self.pieces = regex.compile(PATTERN)
        #: A space before anything but white space always begins a pre-token; others may not.
        self.unsafe = regex.compile(r" (?=\s|$)")
        self.border = regex.compile(r"(?= \S)", regex.V1)

    def words(self, text: str) -> list[str]:
        """The text cut where a pre-token begins in any case."""
        if self.unsafe.search(text):
            return self.border.split(text)
        first, *rest = text.split(" ")
        return [first, *map(" ".__add__, rest)]

    def learn(self, words: set[str]) -> None:
        """Work out all words together, by their distinct pre-tokens."""
        split = {word: self.pieces.findall(word) for word in words}
        distinct = list({piece for pieces in split.values() for piece in pieces})
        merged = merge_pieces([piece.encode() for piece in distinct], self.vocabulary)
        ids = dict(zip(distinct, merged, strict=True))
        self.known.update((word, b"".join(map(ids.__getitem__, pieces))) for word, pieces in split.items())

    def encode(self, texts: list[str]) -> list[bytes]:
        """The packed ids of each text. Texts go through in blocks of some megabytes, long ones alone."""
        out, block, size = [], [], 0
        for text in texts:
            block.append(self.words(text))
            size += len(text)
            if size >= BLOCK:
                out += self._encode(block)
                block, size = [], 0
        return out + self._encode(block)

    def _encode(self, block: list[list[str]]) -> list[bytes]:
        if self.known_chars > REMEMBERED_CHARS:
            self.known.clear()
            self.known_chars = 0
        new = set().union(*block).difference(self.known)
        self.learn(new)
        out = [b"".join(map(self.known.__getitem__, words)) for words in block]
        for word in new:
            if len(word) > LONGEST_REMEMBERED:
                del self.known[word]
            else:
                self.known_chars += len(word)
        return out


def load_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """The vocabulary in a folder of tokenizer files, ``TOKENIZER_DIR`` unless one is named."""
    return Vocabulary(read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)))


def encode_column(column: pa.Array, encoder: Encoder) -> pa.Array:
    """The token ids of each text of a column, read in slices so that few texts are held as Python strings."""
    parts = []
    for _, texts in text_slices(pa.record_batch([column], ["text"]), max_bytes=BLOCK):
        packed = encoder.encode([t.decode() for t in texts])
        ends = np.cumsum([0, *(len(p) // 4 for p in packed)])
        parts.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(packed), np.int32))))
    return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))


def decode_column(column: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """The bytes that each row's token ids stand for; none for null."""
    out = []
    for row in range(len(column)):
        values = column.slice(row, 1).flatten()
        out.append(b"".join(map(vocabulary.tokens.__getitem__, values.to_numpy(zero_copy_only=False).tolist())))
    return pa.array(out, pa.binary())


def token_ids(text: Column | str, vocabulary: Vocabulary) -> Column:
    """The token ids of a text as an array; none for a null or empty text."""
    holder = SparkSession.active().sparkContext.broadcast(vocabulary)

    @F.arrow_udf("array<int>")
    def encode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(holder.value)
        for column in columns:
            yield encode_column(column, encoder)

    return encode(text)


def decoded_bytes(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """The bytes that token ids stand for, the inverse of :func:`token_ids`; none for null."""
    holder = SparkSession.active().sparkContext.broadcast(vocabulary)

    @F.arrow_udf("binary")
    def decode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            yield decode_column(column, holder.value)

    return decode(ids)


def ids_and_bytes(text: Column | str, vocabulary: Vocabulary) -> Column:
    """A text's token ids and the bytes decoded from them, by one Python worker rather than two in a row."""
    holder = SparkSession.active().sparkContext.broadcast(vocabulary)

    @F.arrow_udf("struct<ids:array<int>,decoded:binary>")
    def both(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(holder.value)
        for column in columns:
            ids = encode_column(column, encoder)
            yield pa.StructArray.from_arrays([ids, decode_column(ids, holder.value)], ["ids", "decoded"])

    return both(text)


def encode_texts(docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text") -> DataFrame:
    """The table with ``ids`` (the text's token ids) in place of its text.

    Texts are encoded whole, pre-token by pre-token, without special tokens:
    strings that look like one are plain text. A null or empty text has no
    ids, repeated rows stay, and an ``ids`` column that the table has already
    is replaced.
    """
    rest = [c for c in docs.columns if c not in (text_col, "ids")]
    return docs.select(*rest, token_ids(F.col(text_col), vocabulary).alias("ids"))


def round_trip_report(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document: how many tokens it has, and digests of its ids and of the bytes decoded from them."""
    coded = ids_and_bytes("text", load_vocabulary(tokenizer_dir))
    return read_table(spark, tables_dir, "documents").select("doc_id", coded.alias("coded")).select(
        "doc_id",
        F.size("coded.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("coded.ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )
