"""SentencePiece encoding and decoding with a BPE model, over a lattice of pieces.

Spaces and line breaks cut a text into segments that no piece crosses, and each segment
is encoded once per task.  All substrings of bounded length are joined to the piece table
by hash, which gives the lattice's edges.  The fold over a segment then joins the two
neighbours whose common edge ranks best, until none is left: the rule that BPE models
are trained by.  (The shortest path over summed scores fits unigram models only.)

Memory is bounded: texts are taken in slices, and the table of known segments is emptied
when it grows too large.  Nothing is shuffled.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from keyflow.llm.tables import read_table
from keyflow.llm.wordhash import mix

SPACE = "▁"
SEGMENT = re.compile(rf"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")

SLICE_CHARS = 1 << 20
BLOCK_SEGMENTS = 5_000
KNOWN_SEGMENTS = 400_000

_BASE = np.uint64(0x9E3779B97F4A7C15)
MAYBE_BITS = 20
MAYBE = np.uint64((1 << MAYBE_BITS) - 1)
_NONE = np.iinfo(np.int32).max


class Pieces(NamedTuple):
    """The piece table: for each length the sorted hashes with ranks and ids; bytes by id.

    ``maybe`` tells by the low bits of a hash whether any piece could have it.
    """

    maybe: np.ndarray
    hashes: list[np.ndarray]
    ranks: list[np.ndarray]
    ids: list[np.ndarray]
    byte_ids: np.ndarray
    data: list[bytes]


def _characters(texts: list[str]) -> np.ndarray:
    return np.frombuffer("".join(texts).encode("utf-32-le"), "<u4").astype(np.uint64)


def read_pieces(model_file: str) -> Pieces:
    """The piece table of a BPE model file with byte fallback."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    by_length: dict[int, list[tuple[int, float, int]]] = {}
    byte_ids, data = np.zeros(256, np.int32), []
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        special = model.is_control(i) or model.is_unknown(i) or model.is_unused(i)
        if model.is_byte(i):
            byte_ids[int(piece[1:-1], 16)] = i
            data.append(bytes([int(piece[1:-1], 16)]))
        elif special:
            data.append(b"")
        else:
            places = np.arange(len(piece), dtype=np.uint64) * _BASE
            code = mix(_characters([piece]) + places).sum(dtype=np.uint64)
            by_length.setdefault(len(piece), []).append((int(code), -model.get_score(i), i))
            data.append(piece.replace(SPACE, " ").encode())
            if len(piece) > 1 and "\n" in piece or SPACE in piece.lstrip(SPACE):
                raise ValueError(f"piece {i} crosses a space or line break")
    tables = [sorted(by_length.get(n, [])) for n in range(1, max(by_length) + 1)]
    hashes = [np.array([t[0] for t in rows], np.uint64) for rows in tables]
    maybe = np.zeros(1 << MAYBE_BITS, bool)
    maybe[np.concatenate(hashes) & MAYBE] = True
    return Pieces(maybe, hashes,
                  [np.array([t[1] for t in rows], np.int32) for rows in tables],
                  [np.array([t[2] for t in rows], np.int32) for rows in tables], byte_ids, data)


def _edges(chars: np.ndarray, left: np.ndarray, pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """Rank and id of the piece of each length at each character (``left``: characters to the end)."""
    longest = min(len(pieces.hashes), int(left.max()))
    ranks = np.full((longest, len(chars)), _NONE, np.int32)
    ids = np.full((longest, len(chars)), -1, np.int32)
    at, code = np.arange(len(chars)), np.zeros(len(chars), np.uint64)
    for n in range(longest):
        inside = left[at] > n
        at, code = at[inside], code[inside]
        code = code + mix(chars[at + n] + np.uint64(n * int(_BASE) & 0xFFFFFFFFFFFFFFFF))
        table = pieces.hashes[n]
        if len(table):
            likely = np.flatnonzero(pieces.maybe[code & MAYBE])
            place = np.minimum(np.searchsorted(table, code[likely]), len(table) - 1)
            known = table[place] == code[likely]
            place, found = place[known], at[likely[known]]
            ranks[n, found] = pieces.ranks[n][place]
            ids[n, found] = pieces.ids[n][place]
    return ranks, ids


def encode_segments(segments: list[str], pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """The piece ids of all the (non-empty) segments, and how many each has."""
    chars = _characters(segments)
    sizes = np.array([len(s) for s in segments])
    ends = np.repeat(np.cumsum(sizes), sizes)
    ranks, ids = _edges(chars, ends - np.arange(len(chars)), pieces)
    start, stop, end = np.arange(len(chars)), np.arange(1, len(chars) + 1), ends
    done = []
    while len(start):
        # The rank of joining each token with the next one of its segment.
        size = np.append(stop[1:], 0) - start
        joins = (stop < end) & (size <= len(ranks))
        rank = np.full(len(start), _NONE, np.int32)
        rank[joins] = ranks[size[joins] - 1, start[joins]]
        first = np.flatnonzero(np.diff(end, prepend=-1))
        best = np.repeat(np.minimum.reduceat(rank, first), np.diff(first, append=len(start)))
        finished = best == _NONE
        done.append(np.stack([start[finished], stop[finished]]))
        # In a row of equal joins (a a a a) every other one is made, from the left.
        chosen = (rank == best) & ~finished
        begins = chosen & ~np.append(False, chosen[:-1])
        index = np.arange(len(start))
        chosen &= (index - np.maximum.accumulate(np.where(begins, index, 0))) % 2 == 0
        absorbed = np.append(False, chosen[:-1])
        stop = np.where(chosen, np.append(stop[1:], 0), stop)
        keep = ~finished & ~absorbed
        start, stop, end = start[keep], stop[keep], end[keep]
    start, stop = np.concatenate(done, axis=1)
    order = np.argsort(start)
    start, stop = start[order], stop[order]
    found = ids[stop - start - 1, start]
    if (found < 0).any():  # characters without a piece become their UTF-8 bytes
        parts = [pieces.byte_ids[list(chr(chars[s]).encode())] if f < 0 else [f] for s, f in zip(start, found)]
        start, found = np.repeat(start, [len(p) for p in parts]), np.concatenate(parts).astype(np.int32)
    return found, np.diff(np.searchsorted(start, np.cumsum(sizes)), prepend=0)


def _gather(flat: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``flat[s:s + n]`` for every start and size, one after another."""
    ends = np.cumsum(sizes)
    return flat[np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]


def _slices(sizes: list[int]) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``SLICE_CHARS`` characters; a longer text is alone."""
    begin = total = 0
    for i, n in enumerate(sizes):
        if i > begin and total + n > SLICE_CHARS:
            yield begin, i
            begin, total = i, 0
        total += n
    if begin < len(sizes):
        yield begin, len(sizes)


def encode(texts: DataFrame, model_file: str) -> DataFrame:
    """Adds ``token_ids`` to a DataFrame with ``text``, as the model's own encoder gives them.

    A null text has null ids and an empty one none.  The model is read where the job
    starts; its piece table (32,000 rows, say) goes to every task.
    """
    pieces = read_pieces(model_file)
    schema = texts.drop("token_ids").schema.add("token_ids", ArrayType(IntegerType()))
    columns = [f.name for f in schema][:-1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, int] = {}
        flat, sizes = np.zeros(0, np.int32), np.zeros(0, np.int64)
        for batch in batches:
            column = batch.column("text")
            for begin, end in _slices([len(t.as_buffer() or b"") if t.is_valid else 0 for t in column]):
                rows = [SEGMENT.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in column[begin:end].to_pylist()]
                segments = [s for r in rows for s in r]
                if len(known) > KNOWN_SEGMENTS:
                    known.clear()
                    flat, sizes = flat[:0], sizes[:0]
                new = [s for s in dict.fromkeys(segments) if s not in known]
                known.update(zip(new, range(len(known), len(known) + len(new))))
                encoded = [encode_segments(new[i:i + BLOCK_SEGMENTS], pieces) for i in range(0, len(new), BLOCK_SEGMENTS)]
                flat, sizes = (np.concatenate([old, *more]) for old, more in zip((flat, sizes), zip(*encoded) if encoded else ((), ())))
                starts = np.cumsum(sizes) - sizes
                codes = np.array([known[s] for s in segments], np.int64)
                ends = np.concatenate([[0], np.cumsum(sizes[codes])])[np.cumsum([0, *map(len, rows)])]
                ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(_gather(flat, starts[codes], sizes[codes])),
                                               mask=column[begin:end].is_null())
                yield pa.record_batch([*batch.select(columns).slice(begin, end - begin).columns, ids], [*columns, "token_ids"])

    return texts.select(*columns).mapInArrow(run, schema)


def decode(tokens: DataFrame, model_file: str) -> DataFrame:
    """Adds ``decoded``, the text of ``token_ids``.

    Null ids give null.  Bytes that form no UTF-8 text become replacement characters, and
    ids outside the model fail the job.
    """
    data = read_pieces(model_file).data
    schema = tokens.drop("decoded").schema.add("decoded", "string")
    columns = [f.name for f in schema][:-1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flat, sizes = np.frombuffer(b"".join(data), np.uint8), np.array([len(d) for d in data])
        starts = np.cumsum(sizes) - sizes
        for batch in batches:
            lists = batch.column("token_ids")
            for begin, end in _slices([4 * n for n in lists.value_lengths().fill_null(0).to_pylist()]):
                part = lists.slice(begin, end - begin)
                ids = part.flatten().to_numpy()
                ends = np.cumsum(part.value_lengths().fill_null(0).to_numpy())
                places = np.concatenate([[0], np.cumsum(sizes[ids])])[np.concatenate([[0], ends])].tolist()
                text = _gather(flat, starts[ids], sizes[ids]).tobytes()
                # The encoder puts a space before the text.
                out = [text[a:b].decode(errors="replace").removeprefix(" ") for a, b in zip(places, places[1:])]
                out = [t if valid else None for t, valid in zip(out, part.is_valid().to_pylist())]
                yield pa.record_batch([*batch.select(columns).slice(begin, end - begin).columns, pa.array(out, pa.string())],
                                      [*columns, "decoded"])

    return tokens.select(*columns).mapInArrow(run, schema)


def default_model() -> str:
    """The model file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_tokens(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Token ids of every one of ``documents``, and whether decoding them gives the text back."""
    model_file = model_file or default_model()
    docs = read_table(spark, data_dir, "documents").select("doc_id", F.col("text").cast("string"))
    return decode(encode(docs, model_file), model_file).select(
        "doc_id", F.coalesce(F.size("token_ids"), F.lit(0)).alias("n_tokens"), "token_ids",
        F.col("decoded").eqNullSafe(F.col("text")).alias("round_trip"))
