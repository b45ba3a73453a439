"""Removal of long passages that occur more than once, found by recompression.

Every text is rewritten in rounds. The first names runs of one word; each later
round names pairs of neighbouring symbols. A name is a hash of what it stands
for, and a coin drawn from each symbol's name decides which neighbours form a
pair, so all tasks agree on names and pairs without talking to each other, and
equal passages are rewritten alike except near their ends. For each symbol the
rewriting also notes the stretch of words that decided it.

If a symbol's name occurs only once in the corpus, no window of words around
its stretch can occur twice. Counting names therefore rules out most text that
is not repeated, at a fraction of the rows that counting windows would take.
What remains is verified window by window with 128-bit hashes.

Documents are read in chunks of limited size. A chunk sends each name at most
twice, one row each, and gets back those that occurred at least twice anywhere;
so a passage shared by a third of all documents is a few rows per chunk, never a
list of pairs, and the rows grow in proportion to the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skuflow.llm.words import BASE, encoded, groups_by_size, mix, powers, word_hashes
from skuflow.session import Workspace

WINDOW_WORDS = 35
PAIR_ROUNDS = 6
#: Bytes of a chunk's rows; a longer document is a chunk of its own.
CHUNK_BYTES = 1 << 21
#: What a row of a document weighs besides its text.
ROW_BYTES = 256
SECOND_BASE = np.uint64(0xD6E8FEB86659FD93)
NAME_A, NAME_B = np.uint64(0x8CB92BA72F3D8DD7), np.uint64(0xABC98388FB8FAC03)


class ChunkWords:
    """The words of several documents in one row of symbols, with a wall before, between and after documents."""

    def __init__(self, texts: list[bytes]):
        joined = b" ".join(texts)
        sizes = np.array([len(t) for t in texts]) + 1
        self.text_starts = np.cumsum(sizes) - sizes
        hashes, self.starts, self.ends = word_hashes(joined)
        self.doc = np.searchsorted(self.text_starts, self.starts, "right") - 1
        self.place = np.arange(len(hashes)) + self.doc + 1
        self.wall = np.ones(len(hashes) + len(texts) + 1, bool)
        self.wall[self.place] = False
        self.symbols = np.arange(len(self.wall), dtype=np.uint64)
        self.symbols[self.place] = hashes

    def window_starts(self, words: int) -> np.ndarray:
        """Places where a window begins that lies within one document."""
        walls = np.concatenate(([0], np.cumsum(self.wall)))
        return np.flatnonzero(walls[words:] == walls[:-words]) if len(self.wall) >= words else np.zeros(0, np.int64)

    def window_names(self, starts: np.ndarray, words: int) -> np.ndarray:
        """A 128-bit hash of the words of each window, as two columns."""
        columns = []
        for symbols, base in ((self.symbols, BASE), (mix(self.symbols ^ SECOND_BASE), SECOND_BASE)):
            inverse = np.uint64(pow(int(base), -1, 1 << 64))
            up = symbols * _powers_of(base, len(symbols))
            running = np.concatenate((np.zeros(1, np.uint64), np.cumsum(up, dtype=np.uint64)))
            down = _powers_of(inverse, len(symbols))
            columns.append(mix((running[starts + words] - running[starts]) * down[starts]))
        return np.column_stack(columns)


def _powers_of(base: np.uint64, n: int) -> np.ndarray:
    if base == BASE:
        return powers(n)
    out = np.full(max(n, 1), base)
    out[0] = 1
    return np.multiply.accumulate(out)


def rewrite(symbols: np.ndarray, wall: np.ndarray, rounds: int = PAIR_ROUNDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Names after one round of runs and ``rounds`` of pairs, with the stretch [from, to) that decided each."""
    n = len(symbols)
    first = np.flatnonzero(np.r_[True, symbols[1:] != symbols[:-1]][:n])
    length = np.diff(np.r_[first, n])
    names = np.where(length > 1, mix(symbols[first] * NAME_A + length.astype(np.uint64)), symbols[first])
    low, high, wall = np.maximum(first - 1, 0), np.minimum(first + length + 1, n), wall[first]
    for number in range(rounds):
        tails = (mix(names ^ np.uint64(number + 1) << np.uint64(8)) & np.uint64(1)).astype(bool)
        pair = np.r_[~tails[:-1] & tails[1:] & ~wall[:-1] & ~wall[1:], False]
        second = np.r_[False, pair[:-1]]
        # A symbol that found no partner was decided by the neighbour on the
        # side where a partner could have stood.
        other = np.clip(np.arange(len(names)) + np.where(tails, -1, 1), 0, len(names) - 1)
        low, high = np.minimum(low, low[other]), np.maximum(high, high[other])
        names = np.where(pair, mix(names * NAME_A + np.roll(names, -1) * NAME_B), names)[~second]
        low, high, wall = low[~second], high[~second], wall[~second]
    return names, low, high


def telling_names(words: ChunkWords, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The names whose stretch fits into one window of a document."""
    names, low, high = rewrite(words.symbols, words.wall)
    walls = np.concatenate(([0], np.cumsum(words.wall)))
    fits = (high - low <= window) & (walls[high] == walls[low])
    return names[fits, None], low[fits], high[fits]


def _at_most_twice(names: np.ndarray) -> np.ndarray:
    """The names in order, each as often as it occurs but no more than twice."""
    names = names[np.lexsort(names.T[::-1])]
    if len(names) > 2:
        names = names[np.r_[True, True, (names[2:] != names[:-2]).any(1)]]
    return names


def _sent(chunk: int, names: np.ndarray) -> pa.Table:
    """Rows (chunk, name) for counting; a name is one or two numbers."""
    names = _at_most_twice(names).view(np.int64)
    columns = {f"name_{i}": names[:, i] for i in range(names.shape[1])}
    return pa.table({"chunk": np.full(len(names), chunk, np.int64)} | columns)


NAMES_SCHEMA = "chunk long, name_0 long"
WINDOWS_SCHEMA = "chunk long, name_0 long, name_1 long"


def _repeated(sent: DataFrame) -> DataFrame:
    """The rows whose name was sent at least twice in all."""
    same = Window.partitionBy(*sent.columns[1:])
    return sent.withColumn("times", F.count(F.lit(1)).over(same)).where("times > 1").drop("times")


def _received(table: pa.Table) -> np.ndarray:
    names = np.column_stack([column.to_numpy() for column in table.columns[1:]]).view(np.uint64)
    return names[np.lexsort(names.T[::-1])]


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents as chunks: all columns of some rows as one compressed Arrow stream."""
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False) + ROW_BYTES
        for rows in groups_by_size(sizes.tolist(), CHUNK_BYTES):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema, options=options) as stream:
                stream.write_batch(batch[rows])
            yield pa.record_batch({"documents": pa.array([sink.getvalue().to_pybytes()], pa.binary())})


def _documents(blob: pa.Scalar) -> pa.Table:
    return pa.ipc.open_stream(blob.as_buffer()).read_all()


def _is_among(names: np.ndarray, known: np.ndarray) -> np.ndarray:
    if not len(known):
        return np.zeros(len(names), bool)
    at = np.minimum(np.searchsorted(known[:, 0], names[:, 0]), len(known) - 1)
    return (known[at] == names).all(1)


def _candidates(words: ChunkWords, repeated: np.ndarray, window: int) -> np.ndarray:
    """Starts of the windows that no name which occurs only once rules out."""
    names, low, high = telling_names(words, window)
    single = ~_is_among(names, repeated)
    change = np.zeros(len(words.wall) + 1, np.int64)
    np.add.at(change, np.maximum(high[single] - window, 0), 1)
    np.add.at(change, low[single] + 1, -1)
    starts = words.window_starts(window)
    return starts[np.cumsum(change)[starts] == 0]


def _without(text: bytes, starts: np.ndarray, ends: np.ndarray, removed: np.ndarray) -> str:
    """The text without the removed words; what stands between kept neighbours stays as it is."""
    cuts = np.flatnonzero(np.diff(np.r_[True, removed, True].astype(np.int8)))
    runs = [text[starts[a] : ends[b - 1]] for a, b in zip(cuts[0::2], cuts[1::2])]
    return b" ".join(runs).decode("utf-8", "surrogatepass")


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Cut every word covered by a window of ``window`` words that occurs more than once.

    Words are what ASCII white space separates, and are compared as they are.
    Both occurrences of a window may lie in one document and overlap. All
    occurrences go, and windows are judged on the texts as given, not on what
    is left of them. Returns every row with its other columns, ``text`` without
    those words (texts that lose nothing are untouched; a missing text stays
    missing), ``n_words`` and ``n_removed``; columns of these names are replaced.
    """
    work = Workspace(docs.sparkSession, "repeated_passages")
    docs = docs.drop("n_words", "n_removed")
    chunks = docs.mapInArrow(_chunks, "documents binary").withColumn("chunk", F.monotonically_increasing_id())
    chunks = work.table(chunks, "chunks")

    def send_names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, documents in zip(batch["chunk"].to_pylist(), batch["documents"]):
                words = ChunkWords(encoded(_documents(documents)["text"].to_pylist()))
                yield from _sent(chunk, telling_names(words, window)[0]).to_batches()

    def send_windows(own: pa.Table, names: pa.Table) -> pa.Table:
        words = ChunkWords(encoded(_documents(own["documents"][0])["text"].to_pylist()))
        starts = _candidates(words, _received(names), window)
        return _sent(own["chunk"][0].as_py(), words.window_names(starts, window))

    def cut(own: pa.Table, names: pa.Table) -> pa.Table:
        own = _documents(own["documents"][0])
        texts = own["text"].to_pylist()
        data = encoded(texts)
        words, known = ChunkWords(data), _received(names)
        counts = np.bincount(words.doc, minlength=len(data))
        removed = np.zeros(len(words.doc), bool)
        if len(known):
            starts = words.window_starts(window)
            hit = starts[_is_among(words.window_names(starts, window), known)]
            change = np.bincount(hit, minlength=len(words.wall) + window)
            change[window:] -= np.bincount(hit, minlength=len(words.wall))[: len(words.wall)]
            removed = np.cumsum(change)[words.place] > 0
        lost = np.bincount(words.doc, removed, len(data)).astype(np.int64)
        last = np.cumsum(counts)
        for i in np.flatnonzero(lost):
            of = slice(last[i] - counts[i], last[i])
            at = words.text_starts[i]
            texts[i] = _without(data[i], words.starts[of] - at, words.ends[of] - at, removed[of])
        text = own.schema.get_field_index("text")
        out = own.set_column(text, own.schema.field(text), pa.array(texts, own.schema.field(text).type))
        return out.append_column("n_words", pa.array(counts, pa.int64())).append_column("n_removed", pa.array(lost, pa.int64()))

    by_chunk = chunks.groupBy("chunk")
    names = work.table(_repeated(chunks.mapInArrow(send_names, NAMES_SCHEMA)), "names")
    windows = by_chunk.cogroup(names.groupBy("chunk")).applyInArrow(send_windows, WINDOWS_SCHEMA)
    repeated = work.table(_repeated(windows), "windows")
    work.drop(names)
    schema = docs.withColumn("n_words", F.lit(0).cast("long")).withColumn("n_removed", F.lit(0).cast("long")).schema
    return by_chunk.cogroup(repeated.groupBy("chunk")).applyInArrow(cut, schema)
