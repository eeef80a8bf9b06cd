"""SentencePiece encoding and decoding of whole tables, by suffix-array matching.

For byte-pair models with byte fallback. Spaces become ``▁``, and as no piece holds
a ``▁`` after another character, a text falls apart into words that are encoded
independently. The different words of a batch are laid end to end and indexed by
a suffix array. A binary search finds where each vocabulary piece occurs, the
occurrences are edges between positions, and the edges are relaxed in the order
of their ends: an edge continues the path to its start exactly if byte-pair
merging would leave the path's last piece and the edge's piece side by side.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

SPACE = "▁"
LETTER = "[A-Za-z\u00c0-\u024f]"
NORMAL, BYTE = 1, 6
NEVER = np.iinfo(np.int64).max
#: Characters of new words that are indexed at once, and that are remembered between batches.
INDEX_CHARS = 1 << 19
REMEMBER_CHARS = 1 << 22
#: Characters of text that are split into words at once.
SPLIT_CHARS = 1 << 21
#: Longer words are merged pair by pair instead.
LONG_WORD = 200
#: Slots of a table that tells most pairs that never merge; a prime number.
HINTS = 4194301


class Numbers(dict):
    """Numbers words as they are asked for."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


class Encoder:
    """Encodes with one model, given as the bytes of its file."""

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        rules = proto.normalizer_spec
        if proto.trainer_spec.model_type != 2 or not proto.trainer_spec.byte_fallback:
            raise ValueError("only byte-pair models with byte fallback are supported")
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.add_dummy_prefix:
            raise ValueError("only models that leave the text as it is and put a space before it are supported")
        self.size = len(proto.pieces)
        self.ids = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == NORMAL}
        if any(re.search(f"[^{SPACE}]{SPACE}|.\n|\n.", p) for p in self.ids):
            raise ValueError("pieces with a space after another character or with line breaks are not supported")
        # What is encoded by itself: a word with the spaces before it, spaces at an end, or a line break. Marks
        # that never share a piece with a letter before them also end a word.
        marks = "".join(m for m in ".,;:!?#$%&*" if not any(re.search(LETTER + re.escape(m), p) for p in self.ids))
        ends = f"{SPACE}*{LETTER}+(?=[{re.escape(marks)}])|" if marks else ""
        self.word = re.compile(f"{ends}{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")
        self.byte_ids = np.zeros(256, np.int32)
        for i, p in enumerate(proto.pieces):
            if p.type == BYTE:
                self.byte_ids[int(p.piece[1:-1], 16)] = i
        order = {s: n for n, s in enumerate(sorted({proto.pieces[i].score for i in self.ids.values()}, reverse=True))}
        self.rank = {p: order[proto.pieces[i].score] for p, i in self.ids.items()}
        self._learn_merges()
        self._forget()

    def _forget(self) -> None:
        """Words met so far: their numbers, and where each one's ids lie in one long row."""
        self.words = Numbers()
        self.row = np.empty(0, np.int32)
        self.begin, self.count = np.empty(0, np.int64), np.empty(0, np.int64)
        self.remembered = 0

    def merge(self, text: str) -> tuple[list[str], tuple[str, str] | None]:
        """Byte-pair merging of ``text``, best pair first, and the last pair that was merged."""
        parts: list[str | None] = list(text)
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        heap: list[tuple[int, int, str]] = []

        def offer(left: int, right: int) -> None:
            if left >= 0 and right < len(parts) and (rank := self.rank.get(both := parts[left] + parts[right])) is not None:
                heapq.heappush(heap, (rank, left, both))

        for i in range(len(parts) - 1):
            offer(i, i + 1)
        last = None
        while heap:
            _, left, both = heapq.heappop(heap)
            right = after[left]
            if parts[left] is None or right >= len(parts) or parts[left] + parts[right] != both:
                continue
            last = (parts[left], parts[right])
            parts[left], parts[right] = both, None
            after[left] = after[right]
            if after[left] < len(parts):
                before[after[left]] = left
            offer(before[left], left)
            offer(left, after[left])
        return [p for p in parts if p is not None], last

    def _learn_merges(self) -> None:
        """For each piece when merging makes it and from which two, and for each pair when it would merge."""
        n = self.size + 1
        self.made, self.left, self.right = np.full(n, -1), np.arange(n), np.arange(n)
        self.reached = np.zeros(n, bool)
        for piece in sorted(self.ids, key=len):
            i, (parts, last) = self.ids[piece], self.merge(piece)
            self.reached[i] = len(parts) == 1
            if last and len(parts) == 1:
                self.left[i], self.right[i] = self.ids[last[0]], self.ids[last[1]]
                self.made[i] = max(self.rank[piece], self.made[self.left[i]], self.made[self.right[i]])
        pairs = {
            self.ids[p[:i]] * n + self.ids[p[i:]]: self.rank[p]
            for p in self.ids for i in range(1, len(p)) if p[:i] in self.ids and p[i:] in self.ids
        }
        self.pairs = np.array(sorted(pairs), np.int64)
        self.pair_rank = np.array([pairs[k] for k in sorted(pairs)], np.int64)
        self.hints = np.zeros(HINTS, bool)
        self.hints[self.pairs % HINTS] = True
        self.pieces = [p for p in self.ids if self.reached[self.ids[p]]]
        self.piece_ids = np.array([self.ids[p] for p in self.pieces])
        self.piece_len = np.array([len(p) for p in self.pieces])
        self.piece_codes = np.full((len(self.pieces), self.piece_len.max()), -1, np.int64)
        for row, piece in zip(self.piece_codes, self.pieces):
            row[:len(piece)] = list(map(ord, piece))

    def side_by_side(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging leaves piece ``a`` before piece ``b`` as they are.

        Undoes the merges of both pieces from the last to the first. A pair that
        stood at the border at some time must not have merged before one of the
        two went into a larger piece; of equal pairs the left one merges first.
        """
        apart = np.ones(len(a), bool)
        live = np.arange(len(a))
        a_until, b_until = np.full(len(a), NEVER), np.full(len(a), NEVER)
        while len(live):
            key = a * (self.size + 1) + b
            rank = np.full(len(key), NEVER)
            maybe = np.flatnonzero(self.hints[key % len(self.hints)])
            at = np.minimum(np.searchsorted(self.pairs, key[maybe]), len(self.pairs) - 1)
            rank[maybe] = np.where(self.pairs[at] == key[maybe], self.pair_rank[at], NEVER)
            merged = (rank < a_until) & (rank <= b_until)
            apart[live[merged]] = False
            a_made, b_made = self.made[a], self.made[b]
            undo_a = a_made > b_made
            on = ~merged & ((a_made >= 0) | (b_made >= 0))
            a, a_until = np.where(undo_a, self.right[a], a)[on], np.where(undo_a, a_made, a_until)[on]
            b, b_until = np.where(undo_a, b, self.left[b])[on], np.where(undo_a, b_until, b_made)[on]
            live = live[on]
        return apart

    def suffixes(self, codes: np.ndarray) -> np.ndarray:
        """Positions in the order of what follows them, as far as the longest piece reaches."""
        signs, code = np.unique(codes, return_inverse=True)
        bits = len(signs).bit_length()
        rank, reach = code + 1, 1
        while reach < 63 // bits:
            ahead = np.append(code[reach:] + 1, np.zeros(min(reach, len(code)), np.int64))
            rank, reach = rank << bits | ahead, reach + 1
        while True:
            order = np.argsort(rank)
            if reach >= self.piece_codes.shape[1]:
                return order
            step = np.empty(len(rank), np.int64)
            step[order] = np.cumsum(np.diff(rank[order], prepend=rank[order[0]]) != 0)
            ahead = np.concatenate([step[reach:] + 1, np.zeros(min(reach, len(step)), np.int64)])
            rank, reach = step * (len(step) + 1) + ahead, 2 * reach

    def occurrences(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(start, piece)`` for every place where a vocabulary piece stands in ``codes``."""
        order = self.suffixes(codes)
        padded = np.concatenate([codes, np.full(self.piece_codes.shape[1], -2)])
        low, high = np.zeros(len(self.pieces), np.int64), np.full(len(self.pieces), len(codes))
        for depth in range(self.piece_codes.shape[1]):
            on = np.flatnonzero((self.piece_len > depth) & (low < high))
            sign = self.piece_codes[on, depth]
            edges = []
            for side in (0, 1):  # the first suffix with this sign here, and the first beyond it
                a, b = low[on], high[on]
                while (a < b).any():
                    middle = (a + b) // 2
                    here = padded[order[np.minimum(middle, len(order) - 1)] + depth]
                    less = (a < b) & (here < sign + side)
                    a, b = np.where(less, middle + 1, a), np.where(less | (a >= b), b, middle)
                edges.append(a)
            low[on], high[on] = edges
        found = np.maximum(0, high - low)
        index = np.repeat(low - np.concatenate([[0], np.cumsum(found)[:-1]]), found) + np.arange(found.sum())
        return order[index], np.repeat(np.arange(len(self.pieces)), found)

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in one row, and how many each has, by relaxing the edges between positions."""
        text = SPACE.join(words) + SPACE
        codes = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.int64)
        size = np.array([len(w) for w in words])
        first = np.concatenate([[0], np.cumsum(size + 1)[:-1]])
        codes[first + size] = -1
        start, piece = self.occurrences(codes)
        end, piece = start + self.piece_len[piece], self.piece_ids[piece]
        # Characters outside the vocabulary are edges of their own.
        alone = np.ones(len(codes), bool)
        alone[start[end == start + 1]] = False
        alone[first + size] = False
        lost = np.flatnonzero(alone)
        start, end = np.concatenate([start, lost]), np.concatenate([end, lost + 1])
        piece = np.concatenate([piece, np.full(len(lost), self.size)])

        word = np.repeat(np.arange(len(words)), size + 1)[start]
        offset = end - first[word]
        by_end = np.argsort(offset.astype(np.int16), kind="stable")
        start, end, piece, word = start[by_end], end[by_end], piece[by_end], word[by_end]
        last, back = np.full(len(codes) + 1, -1), np.zeros(len(codes) + 1, np.int64)
        cuts = np.flatnonzero(np.diff(offset[by_end], prepend=0, append=NEVER))
        for a, b in zip(cuts[:-1], cuts[1:]):
            s, p = start[a:b], piece[a:b]
            begins = s == first[word[a:b]]
            fits = begins.copy()
            fits[~begins] = self.side_by_side(last[s[~begins]], p[~begins])
            last[end[a:b][fits]], back[end[a:b][fits]] = p[fits], s[fits]

        on_path, at = np.zeros(len(codes) + 1, bool), first + size
        floor = first
        while len(at):
            on_path[at] = True
            at = back[at]
            at, floor = at[at > floor], floor[at > floor]
        ends = np.flatnonzero(on_path)
        ids, owner = last[ends], np.searchsorted(first, ends - 1, "right") - 1
        lost = ids == self.size
        if not lost.any():
            return ids.astype(np.int32), np.bincount(owner, minlength=len(words))
        # A character that the vocabulary lacks is written as its bytes.
        code = np.where(lost, codes[ends - 1], 0)
        width = 1 + (code >= 0x80) + (code >= 0x800) + (code >= 0x10000)
        octets = np.frombuffer("".join(map(chr, code[lost])).encode(), np.uint8)
        ids = np.repeat(ids, width)
        ids[np.repeat(lost, width)] = self.byte_ids[octets]
        return ids.astype(np.int32), np.bincount(owner, width, len(words)).astype(np.int64)

    def _merge_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same for long words, merged pair by pair."""
        ids = [[i for p in self.merge(w)[0] for i in ([self.ids[p]] if p in self.ids else self.byte_ids[list(p.encode())])]
               for w in words]
        return np.array([i for row in ids for i in row], np.int32), np.array(list(map(len, ids)), np.int64)

    def _learn(self, words: list[str]) -> None:
        """Encodes newly numbered words in bounded portions."""
        size = np.fromiter(map(len, words), np.int64, len(words))
        long = size > LONG_WORD
        portion = np.where(long, -1, np.cumsum(np.where(long, 0, size + 1)) // INDEX_CHARS)
        counts = np.zeros(len(words), np.int64)
        begins = np.zeros(len(words), np.int64)
        rows, filled = [self.row], len(self.row)
        for number in np.unique(portion):
            members = np.flatnonzero(portion == number)
            encoder = self._merge_words if number < 0 else self.encode_words
            ids, count = encoder([words[i] for i in members])
            counts[members], begins[members] = count, filled + np.cumsum(count) - count
            rows.append(ids)
            filled += len(ids)
        self.row = np.concatenate(rows)
        self.count, self.begin = np.append(self.count, counts), np.append(self.begin, begins)
        self.remembered += int(size.sum())

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one row, and where each text begins in it."""
        if self.remembered > REMEMBER_CHARS:
            self._forget()
        split = [self.word.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        number = np.fromiter(map(self.words.__getitem__, chain.from_iterable(split)), np.int64)
        if len(self.words) > len(self.count):
            self._learn(list(islice(self.words, len(self.count), None)))
        count = self.count[number]
        ends = np.cumsum(count)
        ids = self.row[np.repeat(self.begin[number] - ends + count, count) + np.arange(ends[-1] if len(ends) else 0)]
        words = np.cumsum([0, *map(len, split)])
        return ids, np.concatenate([[0], ends])[words]


class Decoder:
    """Decodes with one model, given as the bytes of its file."""

    def __init__(self, model: bytes):
        pieces = sentencepiece_model_pb2.ModelProto.FromString(model).pieces
        self.plain = [
            bytes([int(p.piece[1:-1], 16)]) if p.type == BYTE else p.piece.replace(SPACE, " ").encode() if p.type == NORMAL else b""
            for p in pieces
        ]

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``; ids without text, such as control pieces, add nothing."""
        text = b"".join([self.plain[i] for i in ids.tolist()]).decode("utf-8", "replace")
        return text.removeprefix(" ")


@lru_cache(maxsize=1)
def encoder(model: bytes) -> Encoder:
    """One for each worker process, which keeps the words it has met from one batch to the next."""
    return Encoder(model)


@lru_cache(maxsize=1)
def decoder(model: bytes) -> Decoder:
    return Decoder(model)


def encode_texts(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, ids)``: the vocabulary ids of every whole text, as SentencePiece gives them.

    Null and empty texts have no ids. Rows are encoded one by one, so repeated rows
    give repeated results. ``model_path`` is read where the job is started; the
    model, a fixed file of about a megabyte, is sent to the tasks.
    """
    model = docs.sparkSession.sparkContext.broadcast(_read(model_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = np.cumsum(pc.fill_null(pc.utf8_length(batch.column(1)), 0).to_numpy()) // SPLIT_CHARS
            cuts = [0, *(np.flatnonzero(np.diff(size)) + 1), batch.num_rows]
            for part in (batch.slice(a, b - a) for a, b in zip(cuts[:-1], cuts[1:]) if a < b):
                ids, starts = encoder(model.value).encode(part.column(1).to_pylist())
                lists = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(ids, pa.int32()))
                yield pa.RecordBatch.from_arrays([part.column(0), lists], ["id", "ids"])

    plain = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return plain.mapInArrow(run, "id long, ids array<int>")


def decode_ids(encoded: DataFrame, model_path: str) -> DataFrame:
    """``(id, ids, text)``: the text that each row's ids stand for; null ids give an empty text.

    It equals the encoded text, but for the character ``▁``, which reads back as a space.
    """
    model = encoded.sparkSession.sparkContext.broadcast(_read(model_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column(1)
            texts = [decoder(model.value).decode(r.values.to_numpy()) if r.is_valid else "" for r in rows]
            yield pa.RecordBatch.from_arrays([batch.column(0), rows, pa.array(texts, pa.string())], ["id", "ids", "text"])

    return encoded.select("id", "ids").mapInArrow(run, "id long, ids array<int>, text string")


def _read(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()
