"""Byte-level byte-pair encoding and decoding with a public vocabulary.

A piece of text starts as single bytes in a doubly linked list. Every neighbouring pair that
has a merge enters a priority queue by its rank; the lowest rank is merged first, its new
neighbours enter the queue, and entries whose pair no longer stands there are skipped. A
piece of n bytes takes O(n log n) steps. Decoding concatenates the vocabulary's strings.

Some megabytes of text are split into pieces at once, by the kinds of their characters. The
different pieces among them are merged side by side as arrays: each step does the next merge of
every piece of one length, which then joins the pieces that are one symbol shorter.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from heatwise.llm.text import text_slices, with_id

# How byte-level vocabularies of this kind split a text before merging.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PAIR_BITS, PLACE_BITS = 20, 32
PLACES = (1 << PLACE_BITS) - 1
KEPT_PIECES = 1 << 17  # encoded pieces a worker remembers, of about 250 bytes each
LONG_TEXT = 1 << 20
SLICE_BYTES = 4 << 20
SHORT_PIECE = 64  # bytes; longer ones are merged one by one
NO_RANK = np.iinfo(np.int32).max
LETTER, NUMBER, SPACE, OTHER = range(4)


def character_kinds() -> np.ndarray:
    """For every code point what ``PIECES`` takes it for."""
    points = "".join(map(chr, range(0x110000)))
    kinds = np.full(len(points), OTHER, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\s+")):
        for found in regex.finditer(pattern, points):
            kinds[found.start() : found.end()] = kind
    return kinds


def split_pieces(texts: pa.Array, kinds: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """All that ``PIECES`` finds in the texts, none of them null, as one array, and the bounds of
    each text in it."""
    texts = pa.concat_arrays([texts.cast(pa.large_string())])
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data and offsets[-1] else np.empty(0, np.uint8)
    offsets = offsets - offsets[0]
    points, places = data, None
    if len(data) and data.max() > 127:
        places = np.flatnonzero((data & 0xC0) != 0x80)  # the first byte of each character
        points, offsets = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32), np.searchsorted(places, offsets)
    n, kind = len(points), kinds[points]
    opens = np.zeros(n + 3, bool)  # where a text starts; no text goes on after the last character
    opens[offsets] = opens[n:] = True
    cut = opens.copy()
    change = kind[1:] != kind[:-1]
    cut[1:n] |= change & (points[:-1] != 32)  # a blank belongs to the word after it
    cut[: max(n - 1, 0)] |= change & (kind[:-1] == SPACE) & ~opens[1:n]  # and to no white space before it
    at = np.flatnonzero((points == 39) & cut[:n])  # 's 't 'm 'd 're 've 'll, where no piece holds the apostrophe yet
    at = at[~opens[at + 1]]
    after = points[at + 1]
    short = at[np.isin(after, list(b"stmd"))]
    pairs = at[np.isin(after, list(b"rvl")) & ~opens[at + 2]]
    pairs = pairs[points[pairs + 2] == np.where(points[pairs + 1] == ord("l"), ord("l"), ord("e"))]
    cut[short + 1] = cut[pairs + 1] = False
    cut[short + 2] = cut[pairs + 3] = True
    starts = np.flatnonzero(cut[:n])
    ends = np.append(starts if places is None else places[starts], len(data)).astype(np.int64)
    pieces = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(data))])
    return pieces, np.searchsorted(starts, offsets)


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the vocabulary file: printable Latin-1
    characters stand for themselves, the other bytes follow from code point 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class BytePairs(dict):
    """A vocabulary read from its JSON text. As a dict it holds the ids of pieces seen."""

    def __init__(self, spec: str):
        super().__init__()
        spec = json.loads(spec)
        model, letters = spec["model"], byte_letters()
        added = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        strings = {i: bytes(letters[c] for c in s) for s, i in model["vocab"].items()}
        strings |= {i: s.encode() for s, i in added.items()}
        self.strings = [strings.get(i, b"") for i in range(max(strings) + 1)]
        ids = {s: i for i, s in strings.items() if i not in added.values()}
        self.byte_ids = [ids.get(bytes([b])) for b in range(256)]
        self.ranks, self.merged = {}, []
        for rank, pair in enumerate(model["merges"]):
            a, b = pair if isinstance(pair, list) else pair.split(" ")
            a, b = model["vocab"][a], model["vocab"][b]
            self.ranks[a << PAIR_BITS | b] = rank
            self.merged.append(ids[strings[a] + strings[b]])
        self.added = added
        self.split_added = regex.compile("(" + "|".join(map(regex.escape, sorted(added, key=len, reverse=True))) + ")") if added else None
        self.pieces = regex.compile(PIECES)
        self.kinds = character_kinds()
        pairs = np.fromiter(self.ranks, np.int64, len(self.ranks))
        order = np.argsort(pairs)
        self.pair_keys, self.pair_ranks = pairs[order], np.fromiter(self.ranks.values(), np.int32, len(pairs))[order]
        self.merged_ids = np.array(self.merged, np.int32)

    def __missing__(self, piece: str) -> list[int]:
        found = self.merge(piece.encode())
        if len(piece) <= 64:
            self[piece] = found
        return found

    def merge(self, piece: bytes) -> list[int]:
        """The ids of one piece. A queue entry is a merge rank with the place of its left symbol;
        it is stale once the pair at that place has another rank or none."""
        symbols = [self.byte_ids[b] for b in piece]
        n, rank_of = len(symbols), self.ranks.get
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        ranks = [rank_of(a << PAIR_BITS | b) for a, b in zip(symbols, symbols[1:])]
        queue = [r << PLACE_BITS | i for i, r in enumerate(ranks) if r is not None]
        ranks.append(None)
        heapify(queue)
        while queue:
            entry = heappop(queue)
            i, rank = entry & PLACES, entry >> PLACE_BITS
            if ranks[i] != rank:
                continue
            symbols[i] = merged = self.merged[rank]
            j = after[i]
            ranks[j] = symbols[j] = None
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                ranks[i] = r = rank_of(merged << PAIR_BITS | symbols[k])
                if r is not None:
                    heappush(queue, r << PLACE_BITS | i)
            else:
                ranks[i] = None
            h = before[i]
            if h >= 0:
                ranks[h] = r = rank_of(symbols[h] << PAIR_BITS | merged)
                if r is not None:
                    heappush(queue, r << PLACE_BITS | h)
        return [s for s in symbols if s is not None]

    def encode(self, text: str) -> Iterable[int]:
        if self.split_added and any(t in text for t in self.added):
            parts = self.split_added.split(text)
            return chain.from_iterable([self.added[p]] if p in self.added else self.encode_plain(p) for p in parts)
        return self.encode_plain(text)

    def encode_plain(self, text: str) -> Iterable[int]:
        if len(self) > KEPT_PIECES:
            self.clear()
        found = self.pieces.findall(text) if len(text) < LONG_TEXT else (m[0] for m in self.pieces.finditer(text))
        return chain.from_iterable(map(self.__getitem__, found))

    def encode_all(self, texts: pa.Array) -> pa.ListArray:
        """The ids of every text, for texts of some megabytes in all; none of them is null."""
        special = any(pc.any(pc.match_substring(texts, t)).as_py() for t in self.added)
        if special or texts.nbytes > 2 * SLICE_BYTES or None in self.byte_ids or not self.merged:
            ids = [np.fromiter(self.encode(text), np.int32) for text in texts.to_pylist()]
            bounds = np.cumsum([0, *map(len, ids)])
            return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(np.concatenate([np.empty(0, np.int32), *ids])))
        pieces, bounds = split_pieces(texts, self.kinds)
        pieces = pieces.dictionary_encode()
        lists = self.merge_all(pieces.dictionary)
        ends = np.append(0, np.cumsum(lists.value_lengths().to_numpy()[pieces.indices.to_numpy()], dtype=np.int64))
        return pa.ListArray.from_arrays(pa.array(ends[bounds], pa.int32()), lists.take(pieces.indices).flatten())

    def ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << PAIR_BITS | right
        at = np.minimum(np.searchsorted(self.pair_keys, pairs), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == pairs, self.pair_ranks[at], NO_RANK)

    def merge_all(self, pieces: pa.Array) -> pa.ListArray:
        """The ids of each of many pieces."""
        _, offsets, data = pieces.buffers()
        starts = np.frombuffer(offsets, np.int64, len(pieces) + 1, pieces.offset * 8)
        starts, sizes = starts[:-1], np.diff(starts)
        letters = np.array(self.byte_ids, np.int32)[np.frombuffer(data or b"", np.uint8)]
        long = np.flatnonzero(sizes > SHORT_PIECE)
        done = [(long[i : i + 1], np.array([self.merge(pieces[int(k)].as_py().encode())], np.int32)) for i, k in enumerate(long)]
        order = np.argsort(sizes, kind="stable")
        bounds = np.searchsorted(sizes[order], np.arange(SHORT_PIECE + 2))
        own, symbols, ranks = np.empty(0, np.int64), np.empty((0, SHORT_PIECE), np.int32), np.empty((0, SHORT_PIECE - 1), np.int32)
        for size in range(SHORT_PIECE, 0, -1):
            new = order[bounds[size] : bounds[size + 1]]
            spelled = letters[starts[new][:, None] + np.arange(size)]
            own, symbols = np.concatenate([own, new]), np.concatenate([symbols, spelled])
            if size == 1:
                done.append((own, symbols))
                break
            ranks = np.concatenate([ranks, self.ranks_of(spelled[:, :-1], spelled[:, 1:])])
            at = ranks.argmin(axis=1)  # of equal ranks the first
            lowest = ranks[np.arange(len(at)), at]
            ready = lowest == NO_RANK
            done.append((own[ready], symbols[ready]))
            own, symbols, ranks, at, lowest = (a[~ready] for a in (own, symbols, ranks, at, lowest))
            kept, rows = np.arange(size - 1), np.arange(len(at))
            symbols = np.take_along_axis(symbols, kept + (kept > at[:, None]), axis=1)
            symbols[rows, at] = self.merged_ids[lowest]
            ranks = np.take_along_axis(ranks, kept[:-1] + (kept[:-1] >= at[:, None]), axis=1)
            for rows, left in ((rows[at > 0], at[at > 0] - 1), (rows[at < size - 2], at[at < size - 2])):
                ranks[rows, left] = self.ranks_of(symbols[rows, left], symbols[rows, left + 1])
        lengths = np.zeros(len(pieces), np.int64)
        for own, symbols in done:
            lengths[own] = symbols.shape[1]
        ends = np.append(0, np.cumsum(lengths))
        ids = np.empty(ends[-1], np.int32)
        for own, symbols in done:
            ids[ends[own][:, None] + np.arange(symbols.shape[1])] = symbols
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids))


def read_vocabulary(path: str) -> str:
    """The text of a vocabulary file in the JSON layout of the tokenizers library."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode(docs: DataFrame, vocabulary: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: the id and ``ids``, the token ids of the whole text.

    ``vocabulary`` is the text of the vocabulary file. Its special tokens are recognised where
    a text spells them out; none is added. A null text is encoded as an empty one, to no ids.
    """
    shared = docs.sparkSession.sparkContext.broadcast(BytePairs(vocabulary))

    def encoded(batches):
        pairs = shared.value  # one per worker process, with the pieces its earlier tasks saw
        for batch in batches:
            at = 0
            for part in text_slices(batch.column(1), SLICE_BYTES):
                texts = part.fill_null("")
                new = np.ones(len(texts), bool)  # a mix holds repeats side by side
                new[1:] = pc.not_equal(texts[1:], texts[:-1]).to_numpy(zero_copy_only=False)
                tokens = pairs.encode_all(texts.filter(pa.array(new))).take(pa.array(np.cumsum(new) - 1))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(part)), tokens], ["id", "ids"])
                at += len(part)

    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return texts.mapInArrow(encoded, with_id(texts, "ids array<int>")).withColumnRenamed("id", id_column)


def decode(tokens: DataFrame, vocabulary: str, ids_column: str = "ids", text_column: str = "decoded") -> DataFrame:
    """Adds ``text_column``: the vocabulary strings of ``ids_column`` put together. Null ids give
    null, and bytes that are no UTF-8 become the replacement character."""
    shared = tokens.sparkSession.sparkContext.broadcast(BytePairs(vocabulary).strings)

    def joined(strings: pa.Array, ids: pa.ListArray) -> pa.Array:
        bounds = np.concatenate([[0], np.cumsum(ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))]).astype(np.int64)
        bytes_ = strings.take(ids.flatten())
        _, offsets, data = bytes_.buffers()
        ends = np.frombuffer(offsets, np.int64)[bytes_.offset :][bounds] if len(bytes_) else np.zeros(len(bounds), np.int64)
        whole = pa.Array.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(ends.tobytes()), data or pa.py_buffer(b"")])
        try:
            texts = whole.cast(pa.string())
        except pa.ArrowInvalid:
            texts = pa.array([b.decode("utf-8", "replace") for b in whole.to_pylist()], pa.string())
        return pa.compute.if_else(ids.is_valid(), texts, None)

    def decoded(batches):
        strings = pa.array(shared.value, pa.large_binary())
        for batch in batches:
            ids = batch.column(batch.schema.get_field_index(ids_column))
            yield pa.RecordBatch.from_arrays([*batch.columns, joined(strings, ids)], [*batch.schema.names, text_column])

    schema = T.StructType([*tokens.schema, T.StructField(text_column, T.StringType())])
    return tokens.mapInArrow(decoded, schema)
