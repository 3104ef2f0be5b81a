"""Packing tokenized documents into as few fixed-length sequences as possible.

Documents become pieces of at most ``capacity`` tokens.  Shards of pieces are
packed side by side, each by best fit and then by local search: underfull
sequences exchange one piece for one, one for two, or take a piece over, always
so that the fuller one gains, until the emptiest have nothing left.  What is
still underfull in any shard meets in fewer shards on the next level.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .pair_encoding import lower_casing_model
from .tables import keep, read

CAPACITY = 4096
END_OF_TEXT = 1
SHARD_PIECES = 20_000
REMEMBERED_WORDS = 300_000
LONGEST_REMEMBERED = 64
#: Latin letters, then marks other than the apostrophe, which the tokenizer splits there.
#: A lower-case İ ends in a mark of its own, so words with it are encoded as they are.
_PLAIN = re.compile("([A-Za-zÀ-ÖØ-öø-įı-ȳ]+)([.,;:!?]*)")
# Python splits at these four separators, the tokenizer does not.
_SEPARATORS = ("\x1c", "\x1d", "\x1e", "\x1f")


class WordIds(dict):
    """Token ids of each word as little-endian 32-bit bytes.

    The tokenizer drops white space and never joins words across it, so words
    are encoded alone and a bounded number of short ones is remembered.
    """

    def __init__(self, file: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.older: dict[str, bytes] = {}
        self.tokenizer = Tokenizer.from_file(file)
        lower_casing_model(self.tokenizer, file)
        #: How the model writes each letter, byte by byte.
        self.spelling = {code: self.tokenizer.pre_tokenizer.pre_tokenize_str(chr(code))[0][0] for code in range(0xC0, 0x250)}

    def encode(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return b"".join(i.to_bytes(4, "little") for i in ids)

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            # Upper case and the marks behind a word make no new entry for the tokenizer.
            parts = _PLAIN.fullmatch(word)
            lower = parts and parts[1].lower()
            if not parts:
                ids = self.encode(word)
            elif lower == word:
                # Letters alone are one unit of the model, which needs no other step.
                ids = b"".join(token.id.to_bytes(4, "little") for token in self.tokenizer.model.tokenize(word.translate(self.spelling)))
            else:
                ids = self[lower] + (self[parts[2]] if parts[2] else b"")
        if len(word) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED_WORDS:
                # Words in use come back from here; the others go with the next change.
                self.older = dict(self)
                self.clear()
            self[word] = ids
        return ids

    def of(self, text: str | None) -> bytes:
        """The ids of a whole text; none for null and empty texts."""
        if not text:
            return b""
        if any(mark in text for mark in _SEPARATORS):
            return self.encode(text)
        return b"".join(map(self.__getitem__, text.split()))


@lru_cache(maxsize=2)
def word_ids(file: str) -> WordIds:
    """The ids of one tokenizer, made once in each Python worker."""
    return WordIds(file)


PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


def document_pieces(documents: DataFrame, tokenizer: str, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """Tokenize ``doc_id, text`` rows and cut them into pieces of at most ``capacity`` tokens.

    Each document ends with one end-of-text token, so null and empty texts give
    one piece of length 1.  ``with_ids`` adds the token ids of each piece.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_ids(tokenizer)
        end = END_OF_TEXT.to_bytes(4, "little")
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = words.of(text.as_py()) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part), part))
            columns = list(zip(*rows)) or [()] * 6
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            arrays = [pa.array(column, kind) for column, kind in zip(columns, kinds)]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            if with_ids:
                flat = pa.py_buffer(b"".join(columns[5]))
                lengths = [0, *columns[3]]
                offsets = pa.array(pd.Series(lengths).cumsum(), pa.int32())
                values = pa.Array.from_buffers(pa.int32(), len(flat) // 4, [None, flat])
                arrays.append(pa.ListArray.from_arrays(offsets, values))
                names.append("token_ids")
            yield pa.RecordBatch.from_arrays(arrays, names)

    schema = PIECE_SCHEMA + (", token_ids array<int>" if with_ids else "")
    return documents.select("doc_id", "text").mapInArrow(cut, schema)


class _Shelf:
    """Items by size, with the sizes present as the bits of one integer."""

    def __init__(self):
        self.items: dict[int, list[int]] = {}
        self.present = 0

    def put(self, size: int, item: int) -> None:
        self.items.setdefault(size, []).append(item)
        self.present |= 1 << size

    def take(self, size: int) -> int:
        found = self.items[size]
        item = found.pop()
        if not found:
            self.present &= ~(1 << size)
        return item

    def largest(self, limit: int) -> int:
        """The largest size present up to ``limit``, or 0."""
        return max((self.present & ((1 << (limit + 1)) - 1)).bit_length() - 1, 0) if limit > 0 else 0

    def smallest(self, limit: int) -> int:
        """The smallest size present from ``limit`` up, or -1."""
        above = self.present >> limit
        return limit + (above & -above).bit_length() - 1 if above else -1


def best_fit(items: list[int], sizes: list[int], capacity: int) -> list[list[int]]:
    """Pack items, largest first, each into the fullest bin that still has room."""
    bins: list[list[int]] = []
    room = _Shelf()
    for item in sorted(items, key=lambda i: -sizes[i]):
        size = sizes[item]
        free = room.smallest(size)
        if free < 0:
            bins.append([item])
            free, at = capacity, len(bins) - 1
        else:
            at = room.take(free)
            bins[at].append(item)
        if free > size:
            room.put(free - size, at)
    return bins


def _improve(bin_: list[int], gap: int, pool: _Shelf, sizes: list[int]) -> int:
    """Fill one bin from the pool by the exchange that leaves the smallest gap; returns the new gap."""
    # Each option: what leaves the bin, which sizes come in from the pool.
    best_gap, leaving, coming = gap, (), ()
    options = [(), *((i,) for i in bin_), *((a, b) for n, a in enumerate(bin_[:8]) for b in bin_[n + 1 : 8])]
    for out in options:
        space = gap + sum(sizes[i] for i in out)
        first = pool.largest(space)
        if not first:
            continue
        if space - first < best_gap:
            best_gap, leaving, coming = space - first, out, (first,)
        if len(out) == 1 and best_gap:
            # One for two: the second fills what the first leaves.
            half = pool.largest(space // 2)
            second = pool.largest(space - half) if half else 0
            twice = second and second == half and len(pool.items[half]) < 2
            if second and not twice and space - half - second < best_gap:
                best_gap, leaving, coming = space - half - second, out, (half, second)
        if not best_gap:
            break
    if best_gap < gap:
        taken = [pool.take(size) for size in coming]
        for item in leaving:
            bin_.remove(item)
            pool.put(sizes[item], item)
        bin_.extend(taken)
    return best_gap


def pack(sizes: list[int], capacity: int = CAPACITY, rounds: int = 12) -> list[list[int]]:
    """Bins of item numbers, none over ``capacity``: best fit, then exchanges.

    Every exchange moves size from the emptiest bins, whose items form the
    pool, into fuller ones, which raises the sum of squared fills.  The pool is
    then packed again; the search ends at the lower bound or when two rounds in
    a row empty no bin.
    """
    bins = best_fit(list(range(len(sizes))), sizes, capacity)
    least = -(-sum(sizes) // capacity)
    stale, share = 0, 0.05
    for _ in range(rounds):
        if len(bins) <= least or stale == 2:
            break
        bins.sort(key=lambda b: -sum(sizes[i] for i in b))
        fill = [sum(sizes[i] for i in b) for b in bins]
        open_from = next((n for n, f in enumerate(fill) if f < capacity), len(bins))
        donors = max(2, int(share * (len(bins) - open_from)), 2 * (len(bins) - least))
        split = max(open_from, len(bins) - donors)
        pool = _Shelf()
        for bin_ in bins[split:]:
            for item in bin_:
                pool.put(sizes[item], item)
        for n in range(open_from, split):
            gap = capacity - fill[n]
            while gap and (left := _improve(bins[n], gap, pool, sizes)) < gap:
                gap = left
        rest = best_fit([i for found in pool.items.values() for i in found], sizes, capacity)
        stale = 0 if split + len(rest) < len(bins) else stale + 1
        share = share if not stale else 0.3
        bins = bins[:split] + rest
    return bins


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY, shard_pieces: int = SHARD_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` of at most ``capacity``.

    Every sequence is filled from offset 0 without gaps.  Pieces are dealt to
    shards of about ``shard_pieces`` by hash, whatever document they are from,
    so no shard grows with the table or with one long document.  An empty table
    gives an empty result.
    """
    names = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    pieces = pieces.select(*names)
    schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in pieces.schema)}, sequence_id long, offset long, fill long"

    def level_packer(level: int):
        def pack_shard(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
            sizes = rows["length"].tolist()
            sequence, offset, fills = [0] * len(sizes), [0] * len(sizes), [0] * len(sizes)
            first = (level << 56) | (int(key[0]) << 24)
            for number, bin_ in enumerate(pack(sizes, capacity)):
                at = 0
                for item in bin_:
                    sequence[item], offset[item] = first | number, at
                    at += sizes[item]
                for item in bin_:
                    fills[item] = at
            return rows[names].assign(sequence_id=sequence, offset=offset, fill=fills)

        return pack_shard

    packed, level, count = None, 0, pieces.count()
    while True:
        shards = -(-count // shard_pieces) or 1
        shard = F.pmod(F.xxhash64("doc_id", "piece", F.lit(level)), F.lit(shards))
        done = keep(
            pieces.withColumn("_shard", shard).groupBy("_shard").applyInPandas(level_packer(level), schema), "packing"
        )
        open_ = F.col("fill") < capacity
        left = done.where(open_).count() if shards > 1 else 0
        if not left or left > count // 2:
            return (done if packed is None else packed.unionByName(done)).drop("fill")
        full = done.where(~open_)
        packed = full if packed is None else packed.unionByName(full)
        pieces, count, level = done.where(open_).select(*names), left, level + 1


def packed_sequences(packed: DataFrame) -> DataFrame:
    """The token ids of each sequence, from packed pieces that carry ``token_ids``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "token_ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["token_ids"])).alias("token_ids"))


def pack_documents(documents: DataFrame, tokenizer: str, capacity: int = CAPACITY, with_ids: bool = True) -> DataFrame:
    """Tokenize, cut and pack documents; one row per piece with its place and ``token_ids``.

    ``packed_sequences`` makes the training sequences from it.  Without
    ``with_ids`` the rows tell only where each piece goes.
    """
    pieces = document_pieces(documents, tokenizer, capacity, with_ids)
    if not with_ids:
        return pack_pieces(keep(pieces, "pieces"), capacity)
    # The ids stay behind while lengths are packed.  Documents may repeat, so each piece has a number.
    pieces = keep(pieces.withColumn("_number", F.monotonically_increasing_id()), "pieces")
    packed = pack_pieces(pieces.drop("token_ids"), capacity)
    return packed.join(pieces.select("_number", "token_ids"), "_number").drop("_number")


def packed_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Pack every row of ``documents`` into sequences of at most 4096 tokens.

    One row per piece: ``doc_id, piece, start, length, ids_crc32, sequence_id,
    offset``.  Repeated rows are packed each.
    """
    file = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read(spark, folder, "documents"), file, with_ids=False)
