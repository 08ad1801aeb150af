"""SentencePiece encoding with sampled segmentations, and lossless decoding.

Every way to cut a text into vocabulary pieces is a path through a lattice. Forward filtering adds up the
weights of all paths to each place; backward sampling then draws one path from the end, piece by piece, in
proportion to those weights. Each draw comes from a hash of the row's key, the seed and the place in the
text, so a row gets the same pieces in every run, whatever task or batch it is in.

No piece goes on past the start of a run of blanks, so the lattice falls apart into words: filtering is
done once per distinct word of a chunk of text, for all of them side by side, and so is sampling. Characters without a piece
are spelled in bytes, which keeps decoding lossless; a model without byte pieces is refused.

Rows are independent; nothing is shuffled and only the model file (under a megabyte) is broadcast. Null
texts get null pieces, empty ones none; repeated rows with one key get the same pieces.
"""

from __future__ import annotations

import math
import os
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlake.llm.common import free_kept, kept, mixed, read
from tenderlake.session import ship_package

WORD = re.compile(r" +[^ ]*|[^ ]+")
#: How strongly likely pieces are preferred: 0 draws all segmentations alike, large values the best one.
SHARPNESS = 0.5
#: Characters segmented together.
CHUNK_CHARS = 1 << 20
#: Bytes of characters without a piece are places of their own, numbered from here.
BYTE = 0x110000


class Pieces:
    """The vocabulary of a model: hashes, ids and weights of its pieces, and the bytes each id stands for."""

    def __init__(self, model: bytes, sharpness: float = SHARPNESS) -> None:
        import sentencepiece

        loaded = sentencepiece.SentencePieceProcessor(model_proto=model)
        scores = [loaded.get_score(k) for k in range(len(loaded))]
        if all(s == int(s) for s in scores):  # merge ranks, not log probabilities; frequency falls about as one over the rank
            scores = [-math.log(2 - s) for s in scores]
        self.bytes = [b""] * len(scores)
        entries: list[tuple[list[int], int, float]] = []
        for k, score in enumerate(scores):
            name = loaded.id_to_piece(k)
            if loaded.is_byte(k):
                self.bytes[k] = bytes([int(name[1:-1], 16)])
                entries.append(([BYTE + self.bytes[k][0]], k, 1.0))
            elif not (loaded.is_control(k) or loaded.is_unknown(k) or loaded.is_unused(k)):
                text = name.replace("▁", " ")
                self.bytes[k] = text.encode()
                if " " not in text.lstrip(" "):
                    entries.append((list(map(ord, text)), k, math.exp(sharpness * score)))
        if sum(codes[0] >= BYTE for codes, _, _ in entries) < 256:
            raise ValueError("the model has no byte pieces; decoding could lose characters")
        self.longest = max(len(codes) for codes, _, _ in entries)
        self.alone = np.array(sorted(codes[0] for codes, _, _ in entries if len(codes) == 1), np.int64)
        hashes = np.array([self.hashed(np.array(codes))[len(codes) - 1][-1] for codes, _, _ in entries], np.uint64)
        order = np.argsort(hashes)
        self.hashes, self.ids, self.weights = hashes[order], np.array([k for _, k, _ in entries], np.int32)[order], np.array([w for _, _, w in entries])[order]
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.hashes >> np.uint64(44)] = True

    def hashed(self, codes: np.ndarray) -> list[np.ndarray]:
        """For 1, 2, ... places: a hash of those that end at each place."""
        own = mixed(codes.astype(np.uint64) + np.uint64(1))
        out = [own]
        for _ in range(min(getattr(self, "longest", len(codes)), len(codes)) - 1):
            longer = own.copy()
            longer[1:] += out[-1][:-1] * np.uint64(0x9E3779B97F4A7C15)
            out.append(longer)
        return out

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.bytes.__getitem__, ids)).decode()[1:]


@dataclass
class Lattices:
    """Forward-filtered lattices of words. A state is a place of a word; its candidates are the pieces that end there.

    States go by place, then by word, long words first.
    """

    size: np.ndarray  # places of each word
    rank: np.ndarray  # each word's number among the states of one place
    first: np.ndarray  # first state of each place
    up_to: np.ndarray  # by candidate: its state, and the share of the state's candidates up to this one
    token: np.ndarray
    length: np.ndarray


def places(words: list[str], pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """The words' characters one after another, those without a piece as bytes; and the number of places of each word."""
    size = np.fromiter(map(len, words), np.int64, len(words))
    codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
    spelled = np.flatnonzero(~np.isin(codes, pieces.alone))
    if len(spelled):
        spelling = [chr(c).encode() for c in codes[spelled].tolist()]
        each = np.ones(len(codes), np.int64)
        each[spelled] = list(map(len, spelling))
        size = np.add.reduceat(each, np.cumsum(size) - size)
        is_byte = np.zeros(len(codes), bool)
        is_byte[spelled] = True
        codes, is_byte = np.repeat(codes, each), np.repeat(is_byte, each)
        codes[is_byte] = BYTE + np.frombuffer(b"".join(spelling), np.uint8).astype(np.int64)
    return codes, size


def filtered(words: list[str], pieces: Pieces) -> Lattices:
    """Lattices of distinct ``words``, all filtered side by side, one place at a time."""
    codes, size = places(words, pieces)
    rank = np.empty(len(size), np.int64)
    rank[np.argsort(-size, kind="stable")] = np.arange(len(size))
    longer = len(size) - np.searchsorted(np.sort(size), np.arange(size.max(initial=0)), side="right")
    first = np.cumsum(longer) - longer
    place = np.arange(len(codes)) - np.repeat(np.cumsum(size) - size, size)
    state = first[place] + np.repeat(rank, size)
    piece = np.zeros((len(codes), pieces.longest), np.int32)  # by state and length: one more than its number, or 0
    for k, hashes in enumerate(pieces.hashed(codes)):
        at = np.flatnonzero(pieces.maybe[hashes >> np.uint64(44)] & (place >= k))
        found = np.minimum(np.searchsorted(pieces.hashes, hashes[at]), len(pieces.hashes) - 1)
        is_piece = pieces.hashes[found] == hashes[at]
        piece[state[at[is_piece]], k] = found[is_piece] + 1
    weights = np.concatenate([[0.0], pieces.weights])
    before = np.ones((len(size), 1))  # weight of all paths to the places before, nearest first
    candidates: list[tuple[np.ndarray, ...]] = [(np.empty(0), np.empty(0, np.int32), np.empty(0, np.int64))]
    for start, n in zip(first.tolist(), longer.tolist(), strict=True):
        own = piece[start:start + n, :before.shape[1]]
        share = np.cumsum(before[:n] * weights[own], 1)
        total = share[:, -1:].copy()
        share /= total
        row, length = np.nonzero(own)
        candidates.append((start + row + share[row, length], pieces.ids[own[row, length] - 1], length + 1))
        # Only the ratios matter, so the newest is always 1.
        before = np.concatenate([np.ones((n, 1)), before[:n, :pieces.longest - 1] / total], 1)
    return Lattices(size, rank, first, *(np.concatenate(x) for x in zip(*candidates, strict=True)))


def sample(words: list[str], keys: np.ndarray, before: np.ndarray, pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """Draw pieces for ``words``, given each word's row key and how many characters of the row precede it.

    Returns the piece ids of all words in order, and how many each word has.
    """
    index: dict[str, int] = {}
    which = np.array([index.setdefault(w, len(index)) for w in words], np.int64)
    lattices = filtered(list(index), pieces)
    left = lattices.size[which]
    first = np.cumsum(left) - left
    starts = np.flatnonzero(lattices.length == 1)  # every place has a piece of its own, which comes first
    out = np.full(int(left.sum()), -1, np.int32)
    word, rank, keys = np.arange(len(words)), lattices.rank[which], mixed(keys ^ before.astype(np.uint64))
    while len(word):
        draw = mixed(keys[word] + left.astype(np.uint64)) >> np.uint64(12)
        state = lattices.first[left - 1] + rank[word]
        wanted, chosen = state + draw * 2.0 ** -52 * (1 - 1e-9), starts[state]
        short = np.flatnonzero(lattices.up_to[chosen] <= wanted)
        while len(short):
            chosen[short] += 1
            short = short[lattices.up_to[chosen[short]] <= wanted[short]]
        out[first[word] + left - 1] = lattices.token[chosen]
        left = left - lattices.length[chosen]
        word, left = word[left > 0], left[left > 0]
    return out[out >= 0], np.add.reduceat(out >= 0, first, dtype=np.int64)


def encode(texts: list[str | None], keys: list[str], pieces: Pieces, seed: int) -> list[np.ndarray | None]:
    """Sampled piece ids of each text, worked on in chunks of bounded size."""
    parts: list[list[np.ndarray]] = [[] for _ in texts]
    words: list[str] = []
    rows: list[tuple[int, int, int]] = []  # text, number of its words in the chunk, places before them
    held = 0

    def flush() -> None:
        nonlocal held
        if words:
            row, n, done = (np.array(x) for x in zip(*rows, strict=True))
            key = np.array([xxhash.xxh3_64_intdigest(keys[k], seed) for k in row.tolist()], np.uint64)
            chars = np.fromiter(map(len, words), np.int64, len(words))
            start = np.cumsum(n) - n
            before = np.cumsum(chars) - chars
            before += np.repeat(done - before[start], n)
            ids, counts = sample(words, np.repeat(key, n), before, pieces)
            for k, own in zip(row.tolist(), np.split(ids, np.cumsum(np.add.reduceat(counts, start))[:-1]), strict=True):
                parts[k].append(own)
        words.clear()
        rows.clear()
        held = 0

    for k, text in enumerate(texts):
        if not text:
            continue
        at = n = 0
        for m in WORD.finditer(f" {text}") if len(text) > CHUNK_CHARS else ():
            words.append(m[0])
            n += 1
            held += len(m[0])
            if held >= CHUNK_CHARS:
                rows.append((k, n, at))
                at, n = m.end(), 0
                flush()
        if len(text) <= CHUNK_CHARS:
            own = WORD.findall(f" {text}")
            words += own
            n = len(own)
            held += len(text)
        if n:
            rows.append((k, n, at))
        if held >= CHUNK_CHARS:
            flush()
    flush()
    return [None if t is None else np.concatenate(p) if p else np.empty(0, np.int32) for t, p in zip(texts, parts, strict=True)]


def sample_pieces(docs: DataFrame, model_file: str | None = None, seed: int = 0, sharpness: float = SHARPNESS) -> DataFrame:
    """Per document of ``docs`` (doc_id, text): sampled piece ids, and whether they decode to the text.

    ``model_file`` defaults to ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names.
    """
    ship_package(docs.sparkSession)
    with open(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())
    job = uuid.uuid4().hex

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_kept(job)
        pieces = kept(lambda: Pieces(model.value, sharpness))
        for whole in batches:
            for at in range(0, len(whole), 1000):
                batch = whole.slice(at, 1000)
                texts = batch.column("text").to_pylist()
                ids = encode(texts, [str(k) for k in batch.column("doc_id").to_pylist()], pieces, seed)
                lossless = [t is None or not t and not len(p) or pieces.decode(p.tolist()) == t for t, p in zip(texts, ids, strict=True)]
                lengths = np.array([0, *(0 if p is None else len(p) for p in ids)], np.int32)
                offsets = pa.array(np.cumsum(lengths, dtype=np.int32), mask=np.array([*(p is None for p in ids), False]))
                values = np.concatenate([np.empty(0, np.int32), *(p for p in ids if p is not None)])
                yield pa.record_batch({"doc_id": batch.column("doc_id"), "n_pieces": pa.array(lengths[1:], pa.int64()), "lossless": pa.array(lossless),
                                       "pieces": pa.ListArray.from_arrays(offsets, pa.array(values, pa.int32()))})

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, n_pieces long, lossless boolean, pieces array<int>")


def sampled_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document in sampled pieces."""
    return sample_pieces(read(spark, folder, "documents"))
