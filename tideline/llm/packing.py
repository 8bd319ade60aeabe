"""Packing tokenised documents into as few training sequences as possible.

Documents longer than a sequence are cut; nothing else is. The number of
pieces of each length, at most one row per length, is all that planning
needs. Long pieces are sorted into groups of equal size and rounded up to the
longest of their group, so few lengths remain. Combinations of these that
fill a sequence best are chosen until all groups are used up, real pieces
take the places of rounded ones, and short pieces go where they leave the
least room. The plan stays a small table however many documents there are:
it says which ranks of each length go to which sequences.
"""

from __future__ import annotations

import math
import os
import sys
import zlib
from bisect import bisect_left, insort
from collections import Counter, defaultdict, deque
from collections.abc import Iterator
from types import ModuleType

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .tables import saved
from .texts import Hasher, slices, words

SEQUENCE = 2048
#: Longest piece that counts as short, and number of groups that long ones are rounded into.
SHORT, GROUPS = 512, 2048
#: Token that ends a document.
END = 0
#: Words whose tokens a Python worker keeps.
KEPT_WORDS = 1 << 20
#: New words tokenised at once; the tokenizer's answers are much larger than the ids in them.
NEW_WORDS = 1 << 12


class WordTokens:
    """Token ids of texts, from the ids of their words.

    For tokenizers that never join characters across ASCII white space, and
    drop it. Each word is tokenised when first met.
    """

    def __init__(self, definition: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.hasher = Hasher()
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.place = np.zeros(0, np.uint32)
        self.count = np.zeros(0, np.uint32)
        self.ids = np.zeros(0, np.uint32)

    def read(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of a slice of documents, each closed by END, and where each begins (and the last ends)."""
        starts, ends, first = words(data, bounds)
        hashes = self.hasher.spans(self.hasher.running(data), starts, ends)
        distinct, example, which = np.unique(hashes, return_index=True, return_inverse=True)
        at = np.searchsorted(self.known, distinct)
        new = at == len(self.known)
        new[~new] = self.known[at[~new]] != distinct[~new]
        if new.any():
            if len(self.known) + new.sum() > KEPT_WORDS:
                self._forget()
                new[:] = True
            raw = data.tobytes()
            found, counts = [self.ids], []
            for some in np.split(example[new], range(NEW_WORDS, new.sum(), NEW_WORDS)):
                texts = [raw[starts[i]:ends[i]].decode() for i in some]
                ids = [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
                counts.append(np.array([len(x) for x in ids], np.int64))
                found.append(np.fromiter((i for x in ids for i in x), np.uint32, counts[-1].sum()))
            count = np.concatenate(counts)
            place = len(self.ids) + np.cumsum(count) - count
            self.ids = np.concatenate(found)
            at = np.searchsorted(self.known, distinct[new])
            self.place, self.count = np.insert(self.place, at, place), np.insert(self.count, at, count)
            self.known = np.insert(self.known, at, distinct[new])
        at = np.searchsorted(self.known, distinct)[which]
        count = self.count[at].astype(np.int64)
        after = np.concatenate([[0], np.cumsum(count)])
        doc = np.repeat(np.arange(len(first) - 1), np.diff(first))
        into = after[:-1] + doc
        out = np.full(after[-1] + len(first) - 1, END, np.uint32)
        step = np.arange(after[-1]) - np.repeat(after[:-1], count)
        out[np.repeat(into, count) + step] = self.ids[np.repeat(self.place[at].astype(np.int64), count) + step]
        return out, after[first] + np.arange(len(first))


def known_tokens(definition: str) -> WordTokens:
    """What this Python worker already knows of a tokenizer's words.

    A worker runs many tasks, each of which gets this module anew, so the
    words are held by a module of their own that stays loaded.
    """
    held = sys.modules.setdefault("tideline_known_tokens", ModuleType("tideline_known_tokens"))
    if getattr(held, "definition", None) != definition:
        held.definition, held.tokens = definition, WordTokens(definition)
    return held.tokens


def token_pieces(docs: DataFrame, tokenizer_file: str, sequence: int = SEQUENCE, with_ids: bool = False) -> DataFrame:
    """Cut each document's tokens into pieces of at most ``sequence``.

    Returns doc_id, piece, start, length, ids_crc32 (of the ids as
    little-endian 32-bit integers) and, if asked for, ids. A null text counts as empty and has
    the closing token alone. Repeated rows are kept; other columns are not read.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokens = known_tokens(definition.value)
        for batch in batches:
            for row, data, bounds in slices(batch.column(1)):
                ids, first = tokens.read(data, bounds)
                total = np.diff(first)
                pieces = -(-total // sequence)
                doc = np.repeat(np.arange(len(total)), pieces)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * sequence
                length = np.minimum(total[doc] - start, sequence)
                begin = first[doc] + start
                raw = memoryview(np.ascontiguousarray(ids.astype("<u4")).view(np.uint8))
                out = {"doc_id": batch.column(0).slice(row, len(total)).take(pa.array(doc)),
                       "piece": pa.array(piece, pa.int32()), "start": pa.array(start, pa.int64()),
                       "length": pa.array(length, pa.int64()),
                       "ids_crc32": pa.array([zlib.crc32(raw[4 * b:4 * (b + n)]) for b, n in zip(begin.tolist(), length.tolist())], pa.int64())}
                if with_ids:
                    out["ids"] = pa.ListArray.from_arrays(pa.array(np.append(begin, first[-1]), pa.int32()), pa.array(ids, pa.int32()))
                yield pa.RecordBatch.from_pydict(out)

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, schema)


def combinations(sizes: dict[int, int], room: int) -> Iterator[tuple[list[int], int]]:
    """Use up ``sizes`` (length: pieces) in sequences of ``room``: (lengths, how many such sequences).

    Each time the longest length left gets the others that fill its sequence
    best, long ones before short ones, for as many sequences as there are pieces.
    """
    left = dict(sizes)
    while left:
        longest = max(left)
        chosen, space = [longest], room - longest
        others = sorted((s for s in left if s <= space), reverse=True)
        # Bit i of reach[j] says whether the j shortest of the others can sum to i.
        reach, mask = [1], (1 << (space + 1)) - 1
        for size in reversed(others):
            bits = reach[-1]
            for _ in range(min(left[size] - (size == longest), space // size)):
                more = bits | (bits << size) & mask
                if more == bits:
                    break
                bits = more
            reach.append(bits)
        total = reach[-1].bit_length() - 1
        for j, size in enumerate(others):
            without = reach[len(others) - j - 1]
            while total and not without >> total & 1:
                chosen.append(size)
                total -= size
        uses = Counter(chosen)
        times = min(left[s] // n for s, n in uses.items())
        yield chosen, times
        for size, n in uses.items():
            left[size] -= n * times
            if not left[size]:
                del left[size]


def plan(counts: dict[int, int], room: int = SEQUENCE, short: int = SHORT, groups: int = GROUPS) -> list[tuple[int, list[int]]]:
    """Sequences for ``counts`` pieces of each length: (number of equal sequences, their lengths in order)."""
    long = [(length, counts[length]) for length in sorted(counts, reverse=True) if length > short]
    # Groups of equal cardinality, longest first; each is known by its longest piece.
    each = max(1, math.ceil(sum(n for _, n in long) / groups))
    members: dict[int, deque] = {}
    sizes: dict[int, int] = {}
    current, space = 0, 0
    for length, n in long:
        while n:
            if not space:
                current, space = length, each
            took = min(n, space)
            members.setdefault(current, deque()).append([length, took])
            sizes[current] = sizes.get(current, 0) + took
            n, space = n - took, space - took
    runs: dict[int, list] = defaultdict(list)  # by room left
    for chosen, times in combinations(sizes, room):
        while times:
            need = Counter(chosen)
            # Equal sequences as long as the first pieces of each group last.
            many = min([times, *[max(1, members[s][0][1] // n) for s, n in need.items()]])
            lengths = []
            for size, n in need.items():
                for _ in range(n):
                    head = members[size][0]
                    lengths.append(head[0])
                    head[1] -= many
                    if not head[1]:
                        members[size].popleft()
            runs[room - sum(lengths)].append((many, lengths))
            times -= many
    rooms = sorted(runs)
    for length in sorted((x for x in counts if x <= short), reverse=True):
        n = counts[length]
        while n:
            i = bisect_left(rooms, length)
            if i == len(rooms):
                fit = room // length
                many = max(1, n // fit)
                lengths = [length] * min(fit, n)
            else:
                many, lengths = runs[rooms[i]].pop()
                if many > n:
                    runs[rooms[i]].append((many - n, lengths))
                    many = n
                if not runs[rooms[i]]:
                    del runs[rooms[i]]
                    rooms.pop(i)
                lengths = [*lengths, length]
            n -= many * (len(lengths) if i == len(rooms) and set(lengths) == {length} and many * len(lengths) <= n else 1)
            free = room - sum(lengths)
            if free not in runs:
                insort(rooms, free)
            runs[free].append((many, lengths))
    return [run for some in runs.values() for run in some]


def pack(docs: DataFrame, tokenizer_file: str, sequence: int = SEQUENCE) -> DataFrame:
    """Where each piece of each document goes: the columns of ``token_pieces``, sequence_id and offset.

    Pieces of one sequence follow each other without gaps from offset 0.
    """
    pieces = saved(token_pieces(docs, tokenizer_file, sequence), "pack-pieces")
    # At most one row for each length up to ``sequence``.
    counts = dict(pieces.groupBy("length").count().collect())
    spots = []
    number, ranks = 0, Counter()
    for many, lengths in plan(counts, sequence):
        offset = 0
        for length in lengths:
            spots.append((length, ranks[length], number, offset))
            ranks[length] += many
            offset += length
        number += many
    spots = np.array(sorted(spots), np.int64).reshape(-1, 4)
    most = max(ranks.values(), default=0) + 1
    keys = spots[:, 0] * most + spots[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def spot(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(keys, length.to_numpy() * most + rank.to_numpy(), "right") - 1
        return pd.DataFrame({"sequence_id": spots[at, 2] + rank.to_numpy() - spots[at, 1], "offset": spots[at, 3]})

    # Ranks within a length: by part, after the parts before it, so that no length meets in one task.
    parts = 1 + sum(counts.values()) // 200_000
    pieces = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(parts)))
    before = F.sum("count").over(Window.partitionBy("length").orderBy("part")) - F.col("count")
    sums = pieces.groupBy("length", "part").count().select("length", "part", before.alias("before"))
    within = Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32")
    ranked = pieces.withColumn("rank", F.row_number().over(within) - 1).join(sums, ["length", "part"])
    return ranked.withColumn("spot", spot("length", (F.col("before") + F.col("rank")).cast("long"))).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "spot.sequence_id", "spot.offset")


def packed_sequences(docs: DataFrame, tokenizer_file: str, sequence: int = SEQUENCE) -> DataFrame:
    """The sequences themselves: sequence_id, doc_ids and ids, the tokens of its pieces in order."""
    layout = pack(docs, tokenizer_file, sequence)
    tokens = token_pieces(docs, tokenizer_file, sequence, with_ids=True).select("doc_id", "piece", "ids_crc32", "length", "ids")
    keys = ["doc_id", "piece", "ids_crc32", "length"]
    same = F.lit(True)
    for key in keys:
        same = same & F.col(f"a.{key}").eqNullSafe(F.col(f"b.{key}"))
    together = layout.alias("a").join(tokens.dropDuplicates(keys).alias("b"), same).groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct("offset", "a.doc_id", "ids"))).alias("pieces"))
    return together.select("sequence_id", F.col("pieces.doc_id").alias("doc_ids"), F.flatten("pieces.ids").alias("ids"))
