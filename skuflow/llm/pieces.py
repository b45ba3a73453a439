"""Encoding into SentencePiece vocabularies, and decoding, for texts of any length.

The encoding is the sequence of pieces with the largest sum of scores. Texts of
ordinary length are encoded in one go by the SentencePiece library. A giant text is cut into chunks, and a
piece may reach from one chunk into the next, by less than the longest piece.
So a chunk is described by a small matrix: for every reach into it and every
reach out of it, the best sum of scores in between. Such matrices combine
associatively (sums of scores instead of products, the maximum instead of the
sum). Blocks of chunks are combined first, then the blocks of a text; going
back down gives every chunk its two reaches, and each chunk then finds its own
pieces, all chunks at once.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from skuflow.llm.words import groups_by_size
from skuflow.session import Workspace

SPACE = "▁"
#: No piece has a space after another character, so these parts of a text are independent.
WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
MARKS = ".,;:!?"
#: Characters that no piece covers cost so much more than the rarest piece.
UNKNOWN_PENALTY = 10.0
CHUNK_CHARS = 1 << 16
BLOCK_CHUNKS = 1024
REMEMBERED_WORDS = 500_000
#: Characters of text, or ids, that are handled at once.
SLICE = 1 << 20


@lru_cache(1)
def best_sum_processor(model_file: str) -> SentencePieceProcessor:
    """The library's search for the largest sum of scores over a model's pieces.

    Models made by merging carry scores too, but would be searched merge by merge.
    """
    model = sentencepiece_model_pb2.ModelProto()
    with open(model_file, "rb") as file:
        model.ParseFromString(file.read())
    model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
    return SentencePieceProcessor(model_proto=model.SerializeToString())


def normalised(text: str | None) -> str:
    """The text as pieces spell it: a space in front, and spaces visible. An empty or missing text stays empty."""
    return SPACE + text.replace(" ", SPACE) if text else ""


class Pieces:
    """A vocabulary with byte fallback, read from a SentencePiece model file."""

    def __init__(self, model_file: str):
        model = SentencePieceProcessor(model_file=model_file)
        self.spelling = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        plain = [
            i
            for i in range(len(self.spelling))
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))
        ]
        self.known = {self.spelling[i]: (model.get_score(i), i) for i in plain}
        self.longest = max(map(len, self.known))
        self.beginnings = {piece[:i] for piece in self.known for i in range(1, len(piece) + 1)}
        # Where no piece joins a letter to a mark, what stands before and
        # after is independent as well.
        marks = "".join(m for m in MARKS if not any(re.search(rf"\w{re.escape(m)}", x) for x in self.known))
        self.border = re.compile(rf"(?<=\w)(?=[{re.escape(marks)}])" if marks else "(?!)")
        self.unknown_score = min(score for score, _ in self.known.values()) - UNKNOWN_PENALTY
        self.byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.as_bytes = [s.replace(SPACE, " ").encode("utf-8", "surrogatepass") for s in self.spelling]
        for byte, i in enumerate(self.byte_ids):
            self.as_bytes[i] = bytes([byte])
        for i in range(len(self.spelling)):
            if model.is_control(i):
                self.as_bytes[i] = b""
        self.words: dict[str, tuple[float, list[int]]] = {}

    def forward(self, text: str, start: int, stop: int) -> tuple[list[float], list[int]]:
        """Best score to reach each place from ``start`` with pieces that begin before ``stop``, and the last step's origin."""
        best, origin = [-np.inf] * (len(text) + 1), [0] * (len(text) + 1)
        best[start] = 0.0
        for i in range(start, stop):
            if best[i] == -np.inf:
                continue
            for end in range(i + 1, min(i + self.longest, len(text)) + 1):
                piece = text[i:end]
                found = self.known.get(piece)
                if found or end == i + 1:
                    score = best[i] + (found[0] if found else self.unknown_score)
                    if score > best[end]:
                        best[end], origin[end] = score, i
                if piece not in self.beginnings:
                    break
        return best, origin

    def back(self, text: str, origin: list[int], start: int, end: int) -> list[int]:
        """Ids on the best path; a character without a piece becomes its bytes."""
        steps = []
        while end > start:
            piece = text[origin[end] : end]
            found = self.known.get(piece)
            steps.append([found[1]] if found else [self.byte_ids[b] for b in piece.encode("utf-8", "surrogatepass")])
            end = origin[end]
        return list(chain.from_iterable(reversed(steps)))

    def word(self, word: str) -> tuple[float, list[int]]:
        """Score and ids of one part of a text, remembered."""
        found = self.words.get(word)
        if found is None:
            if len(self.words) >= REMEMBERED_WORDS:
                self.words.clear()
            border = self.border.search(word)
            if border:
                (a, left), (b, right) = self.word(word[: border.start()]), self.word(word[border.start() :])
                found = a + b, left + right
            else:
                best, origin = self.forward(word, 0, len(word))
                found = best[-1], self.back(word, origin, 0, len(word))
            self.words[word] = found
        return found

    def encode(self, text: str) -> list[int]:
        """Ids of a normalised text."""
        return list(chain.from_iterable([self.word(w)[1] for w in WORD.findall(text)]))

    def _inner_words(self, text: str, size: int) -> tuple[int, list[str], int]:
        """First and last place between words in a chunk of ``size`` characters, and the words between them."""
        bounds = [m.start() for m in WORD.finditer(text) if self.longest <= m.start() + 1 <= size + 1]
        if size == len(text):
            bounds.append(size)
        if not bounds:
            return -1, [], -1
        return bounds[0], WORD.findall(text[bounds[0] : bounds[-1]]), bounds[-1]

    def transfer(self, text: str, size: int) -> np.ndarray:
        """Best scores from each reach into the chunk to each reach out of it.

        ``text`` holds the chunk's ``size`` characters and those after it that a piece may reach.
        """
        out = np.full((self.longest, self.longest), -np.inf)
        first, words, last = self._inner_words(text, size)
        if first >= 0:
            middle = sum(self.word(w)[0] for w in words)
            tail = np.array(self.forward(text[last:], 0, size - last)[0][size - last :])
        for reach in range(min(self.longest, len(text) + 1)):
            if first < 0 or reach > first:
                ends = np.array(self.forward(text, reach, size)[0][size:])
            else:
                ends = self.forward(text[:first], reach, first)[0][first] + middle + tail
            out[reach, : len(ends)] = ends[: self.longest]
        return out

    def between(self, text: str, size: int, reach_in: int, reach_out: int) -> list[int]:
        """Ids of the pieces that begin in the chunk, given both reaches."""
        first, words, last = self._inner_words(text, size)
        end = size + reach_out
        if first < 0 or reach_in > first:
            return self.back(text, self.forward(text, reach_in, size)[1], reach_in, end)
        head = self.back(text, self.forward(text[:first], reach_in, first)[1], reach_in, first)
        tail = self.back(text[last:], self.forward(text[last:], 0, size - last)[1], 0, end - last)
        return head + [i for w in words for i in self.word(w)[1]] + tail

    def decode(self, ids: Iterable[int], first: bool = True) -> bytes:
        """Text of ids in UTF-8; the first ids of a text lose the space put in front."""
        data = b"".join(map(self.as_bytes.__getitem__, ids))
        return data[1:] if first and data[:1] == b" " else data


@lru_cache(1)
def worker_pieces(model_file: str) -> Pieces:
    """The vocabulary of a Python worker, kept from task to task."""
    return Pieces(model_file)


def combined(matrices: list[np.ndarray]) -> np.ndarray:
    """Best scores across several chunks in a row."""
    total = matrices[0]
    for matrix in matrices[1:]:
        total = (total[:, :, None] + matrix[None]).max(1)
    return total


def reaches(matrices: list[np.ndarray], first: int, last: int) -> list[int]:
    """The reach at each border on the best path from ``first`` to ``last``, both included."""
    scores = [np.where(np.arange(len(matrices[0])) == first, 0.0, -np.inf)]
    for matrix in matrices:
        scores.append((scores[-1][:, None] + matrix).max(0))
    path = [last]
    for matrix, before in zip(reversed(matrices), reversed(scores[:-1])):
        path.append(int(np.argmax(before + matrix[:, path[-1]])))
    return path[::-1]


def _matrices(data: pd.Series) -> list[np.ndarray]:
    return [np.frombuffer(m).reshape(int((len(m) // 8) ** 0.5), -1) for m in data]


def _giant(docs: DataFrame, model_file: str, chunk_chars: int) -> DataFrame:
    """Encode texts of more than one chunk."""
    work = Workspace(docs.sparkSession, "pieces")
    kind = docs.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ahead = worker_pieces(model_file).longest - 1
        for batch in batches:
            for doc_id, text, row in zip(batch["doc_id"], batch["text"], batch["row"]):
                text = normalised(text)
                for chunk, at in enumerate(range(0, len(text), chunk_chars)):
                    size = min(chunk_chars, len(text) - at)
                    part = text[at : at + size + ahead]
                    yield pd.DataFrame({"doc_id": [doc_id], "row": row, "chunk": chunk, "size": size, "part": part})

    numbered = docs.withColumn("row", F.monotonically_increasing_id())
    chunks = work.table(numbered.mapInPandas(cut, f"doc_id {kind}, row long, chunk long, size int, part string"), "chunks")
    chunks = chunks.repartition("row", "chunk")

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = worker_pieces(model_file)
        for batch in batches:
            found = [pieces.transfer(t, n).tobytes() for t, n in zip(batch["part"], batch["size"])]
            yield batch[["row", "chunk"]].assign(block=batch["chunk"] // BLOCK_CHUNKS, matrix=found)

    described = work.table(
        chunks.select("row", "chunk", "part", "size").mapInPandas(describe, "row long, chunk long, block long, matrix binary"),
        "matrices",
    )

    def combine(block: pd.DataFrame) -> pd.DataFrame:
        whole = combined(_matrices(block.sort_values("chunk")["matrix"]))
        return block[["row", "block"]].head(1).assign(matrix=[whole.tobytes()])

    def choose_blocks(text: pd.DataFrame) -> pd.DataFrame:
        text = text.sort_values("block")
        path = reaches(_matrices(text["matrix"]), 0, 0)
        return text[["row", "block"]].assign(first=path[:-1], last=path[1:])

    def choose_chunks(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("chunk")
        path = reaches(_matrices(block["matrix"]), int(block["first"].iloc[0]), int(block["last"].iloc[0]))
        return block[["row", "chunk"]].assign(reach_in=path[:-1], reach_out=path[1:])

    blocks = described.groupBy("row", "block").applyInPandas(combine, "row long, block long, matrix binary")
    borders = blocks.groupBy("row").applyInPandas(choose_blocks, "row long, block long, first int, last int")
    chosen = (
        described.join(borders, ["row", "block"])
        .groupBy("row", "block")
        .applyInPandas(choose_chunks, "row long, chunk long, reach_in int, reach_out int")
    )

    def trace(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = worker_pieces(model_file)
        for batch in batches:
            given = zip(batch["part"], batch["size"], batch["reach_in"], batch["reach_out"])
            yield batch[["doc_id", "chunk"]].assign(ids=[pieces.between(*g) for g in given])

    return chunks.join(chosen, ["row", "chunk"]).mapInPandas(trace, f"doc_id {kind}, chunk long, ids array<int>")


def encode_pieces(docs: DataFrame, model_file: str, chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """Encode the whole ``text`` of every row: ``doc_id``, ``chunk`` (0 on) and ``ids``.

    A text of up to ``chunk_chars`` characters gives one row, a longer one a row
    for each of its chunks. Their ids in a row have the largest sum of scores for
    the whole text; where several encodings have it, a whole text and a chunked
    one may get different ones. An empty or missing text gives one row without ids. ``chunk_chars`` must
    exceed the longest piece.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = best_sum_processor(model_file)
        for batch in batches:
            sizes = pc.binary_length(batch["text"]).to_pylist()
            for part in groups_by_size(sizes, SLICE):
                rows = batch.slice(part.start, part.stop - part.start)
                found = processor.encode(rows["text"].to_pylist(), num_threads=1)
                lengths = np.fromiter(map(len, found), np.int64, len(found))
                ids = np.fromiter(chain.from_iterable(found), np.int32, lengths.sum())
                lists = pa.ListArray.from_arrays(pa.array(np.r_[0, lengths.cumsum()], pa.int32()), pa.array(ids))
                chunk = pa.array(np.zeros(len(found), np.int64))
                yield pa.RecordBatch.from_arrays([rows["doc_id"], chunk, lists], ["doc_id", "chunk", "ids"])

    is_short = F.char_length("text") < chunk_chars
    short = docs.where(is_short).mapInArrow(encode, f"doc_id {kind}, chunk long, ids array<int>")
    return short.unionByName(_giant(docs.where(~is_short), model_file, chunk_chars))


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """Add ``text``, the chunk's text, to rows with ``chunk`` and ``ids``; chunks in order give the whole text."""

    def decode(chunks: pa.Array, ids: pa.Array) -> pa.Array:
        pieces, texts = worker_pieces(model_file), []
        for part in groups_by_size(ids.value_lengths().to_pylist(), SLICE):
            own = zip(chunks[part].to_pylist(), ids[part])
            texts.append(pa.array([pieces.decode(i.values.to_pylist(), c == 0).decode("utf-8", "replace") for c, i in own]))
        return pa.concat_arrays(texts) if texts else pa.array([], pa.string())

    return encoded.withColumn("text", F.arrow_udf(decode, "string")("chunk", "ids"))
