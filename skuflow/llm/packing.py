"""Packing of tokenised documents into sequences of one length, by minimum bin slack.

Documents longer than a sequence are cut into whole sequences and a rest. Only
the lengths of the pieces matter to the packing, and there are at most
``capacity`` different ones, so their counts are a small summary of any corpus.
For each kind of sequence, a subset-sum search over bit sets finds the fullest
combination of lengths still at hand; it is used as often as the counts allow
and taken out of them. Each kind uses up a length, so there are no more kinds
than lengths, however many documents there are.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from skuflow.llm.words import SPACE, encoded, groups_by_size
from skuflow.session import Workspace

CAPACITY = 4096
END_ID = 1
#: Words whose ids a task remembers before it starts anew.
REMEMBERED_WORDS = 1_000_000
BLOCK_BYTES = 1 << 22
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32
IS_LETTER, IS_MARK = np.zeros((2, 256), bool)
IS_LETTER[ord("a") : ord("z") + 1] = True
IS_MARK[[ord("."), ord(",")]] = True


def _byte_letters() -> dict[int, int]:
    """The letter that byte-level vocabularies write for each byte: printable ones stand for themselves."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {b: b for b in plain} | {b: 256 + i for i, b in enumerate(rest)}


BYTE_LETTERS = _byte_letters()


class WordTokens:
    """Token ids of texts, word by word, for a lower-case byte-level tokenizer.

    The tokenizer drops white space and never joins what it separates, nor
    letters and a sentence mark, so each distinct word is tokenised once and
    looked up from then on. Words that the tokenizer's normalising and
    splitting rules leave as they are go to its merge model directly.
    """

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.merges = Tokenizer(self.tokenizer.model)
        self._forget()

    def _forget(self) -> None:
        self.place: dict[bytes, int] = {}
        self.ids = np.zeros(0, "<u4")
        self.ends = np.zeros(1, np.int64)

    def _learn(self, words: list[bytes]) -> None:
        texts = [w.decode("utf-8", "replace") for w in words]
        whole = [t.isalpha() and t == t.lower() and is_normalized("NFC", t) for t in texts]
        plain = [w.decode("latin-1").translate(BYTE_LETTERS) for w, own in zip(words, whole) if own]
        direct = iter(self.merges.encode_batch_fast(plain, add_special_tokens=False))
        others = [t for t, own in zip(texts, whole) if not own]
        ruled = iter(self.tokenizer.encode_batch_fast(others, add_special_tokens=False))
        ids = [next(direct if own else ruled).ids for own in whole]
        ends = np.cumsum([len(x) for x in ids]) + self.ends[-1]
        self.place.update(zip(words, range(len(self.place), len(self.place) + len(words))))
        self.ids = np.concatenate([self.ids, np.array([i for x in ids for i in x], "<u4")])
        self.ends = np.concatenate([self.ends, ends])

    @staticmethod
    def split(texts: list[bytes]) -> tuple[list[bytes], np.ndarray]:
        """Words of all texts in a row, and how many each text has.

        Letters become lower-case, and a sentence mark after a word is a word of
        its own. Texts that may hold special tokens stay as they are.
        """
        ends = np.cumsum([len(t) + 1 for t in texts])
        data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
        special = np.repeat([b"<|" in t for t in texts], np.diff(ends, prepend=0))
        data = np.where(special, data, LOWER[data]) if special.any() else LOWER[data]
        marks = np.flatnonzero(IS_MARK[data[1:-1]] & IS_LETTER[data[:-2]] & SPACE[data[2:]] & ~special[1:-1]) + 1
        data = np.insert(data, marks, ord(" "))
        space = np.concatenate(([True], SPACE[data]))
        starts = np.flatnonzero(space[:-1] & ~space[1:])
        before = np.searchsorted(starts, ends + np.searchsorted(marks, ends))
        return data.tobytes().split(), np.diff(before, prepend=0)

    def encode(self, texts: list[bytes], end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, each followed by ``end_id``, and the length of each."""
        words, counts = self.split(texts)
        if len(self.place) > REMEMBERED_WORDS:
            self._forget()
        new = list(set(words).difference(self.place))
        if new:
            self._learn(new)
        at = np.fromiter(map(self.place.__getitem__, words), np.int64, len(words))
        sizes = self.ends[at + 1] - self.ends[at]
        running = np.concatenate(([0], np.cumsum(sizes)))
        lengths = np.diff(running[np.cumsum(counts)], prepend=0) + 1
        out = np.full(lengths.sum(), end_id, "<u4")
        text_of_word = np.repeat(np.arange(len(texts)), counts)
        step = np.arange(running[-1]) - np.repeat(running[:-1], sizes)
        out[np.arange(running[-1]) + np.repeat(text_of_word, sizes)] = self.ids[np.repeat(self.ends[at], sizes) + step]
        return out, lengths


@lru_cache(1)
def word_tokens(tokenizer_file: str) -> WordTokens:
    """The tokenizer of a Python worker, which remembers words from task to task."""
    return WordTokens(tokenizer_file)


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Cut each document's ids, ``end_id`` included, into pieces of at most ``capacity``.

    Returns ``doc_id``, ``piece``, ``start``, ``length``, ``ids`` (unsigned
    little-endian 32-bit numbers), ``ids_crc32`` of those bytes for readers to
    verify, and the piece's task and its number among the task's pieces of the
    same length. A missing text counts as empty and gives ``end_id`` alone.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens, task = word_tokens(tokenizer_file), TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            texts = encoded(batch["text"])
            for part in groups_by_size([len(t) for t in texts], BLOCK_BYTES):
                ids, lengths = tokens.encode(texts[part], end_id)
                count = -(-lengths // capacity)
                doc = np.repeat(np.arange(len(lengths)), count)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count)
                start = piece * capacity
                length = np.minimum(lengths[doc] - start, capacity)
                first = (np.cumsum(lengths) - lengths)[doc] + start
                order = np.argsort(length, kind="stable")
                same = length[order]
                among = np.empty(len(doc), np.int64)
                among[order] = np.arange(len(doc)) - np.searchsorted(same, same, "left")
                among += seen[length]
                seen += np.bincount(length, minlength=capacity + 1)
                yield pd.DataFrame(
                    {
                        "doc_id": batch["doc_id"].iloc[part].to_numpy()[doc],
                        "piece": piece,
                        "start": start,
                        "length": length,
                        "ids": [ids[a : a + n].tobytes() for a, n in zip(first.tolist(), length.tolist())],
                        "task": task,
                        "among": among,
                    }
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, piece int, start long, length long, ids binary, task int, among long"
    return docs.select("doc_id", "text").mapInPandas(cut, schema).withColumn("ids_crc32", F.crc32("ids"))


def fullest(counts: dict[int, int], room: int) -> dict[int, int]:
    """The lengths, with how often each, that fill most of ``room``; longer ones are tried first."""
    reached, used = [1], []
    for length in sorted(counts, reverse=True):
        sums = reached[-1]
        for _ in range(min(counts[length], room // length)):
            more = sums | sums << length & (1 << room + 1) - 1
            if more == sums:
                break
            sums = more
        if sums != reached[-1]:
            reached.append(sums)
            used.append(length)
        if sums >> room & 1:
            break
    total, chosen = reached[-1].bit_length() - 1, {}
    while used:
        length, before = used.pop(), reached[len(used)]
        while not before >> total & 1:
            total -= length
            chosen[length] = chosen.get(length, 0) + 1
    return chosen


def sequence_kinds(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[dict[int, int], int]]:
    """All kinds of sequences and how many of each, so that every length is used as often as it is there.

    Each kind is built around the longest length left, which has to go somewhere.
    """
    left, kinds = {n: c for n, c in counts.items() if c}, []
    while left:
        longest = max(left)
        rest = left | {longest: left[longest] - 1}
        kind = fullest({n: c for n, c in rest.items() if c and n <= capacity - longest}, capacity - longest)
        kind[longest] = kind.get(longest, 0) + 1
        times = min(left[n] // k for n, k in kind.items())
        kinds.append((kind, times))
        left = {n: c for n, c in ((n, c - times * kind.get(n, 0)) for n, c in left.items()) if c}
    return kinds


def _places(kinds: list[tuple[dict[int, int], int]]) -> dict[int, np.ndarray]:
    """Per length, rows (first rank, first sequence, pieces per sequence, offset) in order of rank."""
    places, rank, sequence = {}, {}, 0
    for kind, times in kinds:
        offset = 0
        for length, each in sorted(kind.items(), reverse=True):
            places.setdefault(length, []).append((rank.get(length, 0), sequence, each, offset))
            rank[length] = rank.get(length, 0) + each * times
            offset += each * length
        sequence += times
    return {length: np.array(rows) for length, rows in places.items()}


def pack_sequences(
    docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end_id: int = END_ID
) -> tuple[DataFrame, DataFrame]:
    """Pack all documents into sequences of at most ``capacity`` tokens.

    Returns the pieces with their ids (see ``token_pieces``) and the packing:
    ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``,
    ``sequence_id`` and ``offset``, one row per piece, with ``task`` and
    ``among`` to find the piece again where ids repeat.
    ``assemble`` joins both to token sequences. No documents give no pieces.
    """
    work = Workspace(docs.sparkSession, "packing")
    pieces = work.table(token_pieces(docs, tokenizer_file, capacity, end_id), "pieces")
    per_task = work.table(pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n")), "lengths")
    counts = {r["length"]: r["n"] for r in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = _places(sequence_kinds(counts, capacity))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = per_task.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("rank"))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            length, rank = batch["length"].to_numpy(), batch.pop("rank").to_numpy()
            sequence, offset = np.empty(len(batch), np.int64), np.empty(len(batch), np.int64)
            for n in np.unique(length):
                own = np.flatnonzero(length == n)
                rows = places[n]
                rows = rows[np.searchsorted(rows[:, 0], rank[own], "right") - 1]
                turn, among = np.divmod(rank[own] - rows[:, 0], rows[:, 2])
                sequence[own], offset[own] = rows[:, 1] + turn, rows[:, 3] + among * n
            yield batch.assign(sequence_id=sequence, offset=offset)

    narrow = pieces.drop("ids").join(before, ["length", "task"]).withColumn("rank", F.col("rank") + F.col("among"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    packing = narrow.select("doc_id", "piece", "start", "length", "ids_crc32", "task", "among", "rank").mapInPandas(
        place,
        f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, task int, among long, "
        "sequence_id long, offset long",
    )
    return pieces, packing


def assemble(pieces: DataFrame, packing: DataFrame) -> DataFrame:
    """Token sequences for training: ``sequence_id`` and ``ids``, pieces in order of their offsets."""
    placed = pieces.select("length", "task", "among", "ids").join(
        packing.select("length", "task", "among", "sequence_id", "offset"), ["length", "task", "among"]
    )
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b"").cast("binary"), lambda all_ids, part: F.concat(all_ids, part["ids"]))
    return placed.groupBy("sequence_id").agg(joined.alias("ids"))
