"""Near-duplicate documents: HyperMinHash bands propose, full shingle sets decide.

Each document's distinct word shingles are hashed into 512 buckets.  A bucket keeps its
least value in 16 bits: the count of leading zeros and the 10 bits after them.  Eight
registers form a band, and documents that agree in a band belong to one family.  Links
are then decided exactly inside the families:

* documents with equal shingle sets are one class, so copies are compared once;
* a crowded family is split first, by its documents' less common shingles, so that pages
  that only share a template part ways without being compared;
* a family is cut into chunks of bounded size, and each task compares two chunks;
  registers first (with the agreement expected by chance taken out), then full sets;
* a task returns only the links that join something new, never all pairs.

At a similarity of 0.8 two documents miss every band with a probability below 1e-5, at 0.85 below 1e-8.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.tables import broadcast_narrow, read_table, store
from keyflow.llm.wordhash import hashed_words, mix, window_hashes
from keyflow.operators import connected_components

REGISTERS = 512
BUCKET_BITS = 9
BAND = 8
MANTISSA_BITS = 10

# Chance that two unequal buckets hold the same register: equal zeros (1/3), equal mantissa.
CHANCE = 1 / 3 / (1 << MANTISSA_BITS)

# The most documents and shingles in one chunk of a family, bounding a task's memory.
CHUNK_DOCS = 512
CHUNK_SHINGLES = 1_000_000

# Documents of a crowded family that tell its common shingles, and how many of them hold one.
# These only order the shingles: which documents are linked does not depend on them.
ORDER_SAMPLE = 64
COMMON_IN = 4


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``size`` words; a shorter text is one run."""
    return np.unique(window_hashes(words, min(size, len(words)))) if len(words) else words


def least_values(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The least value in each bucket of each set, and whether the bucket has one."""
    edges = np.arange(REGISTERS, dtype=np.uint64) << np.uint64(64 - BUCKET_BITS)
    least = np.zeros((len(sets), REGISTERS), np.uint64)
    filled = np.zeros((len(sets), REGISTERS), bool)
    for i, s in enumerate(sets):
        at = np.searchsorted(s, edges)
        filled[i] = at < np.append(at[1:], len(s))
        least[i, filled[i]] = s[at[filled[i]]]
    return least, filled


def registers(least: np.ndarray) -> np.ndarray:
    """Each value in 16 bits: its leading zeros after the bucket bits, and the bits that follow."""
    value = (least << np.uint64(BUCKET_BITS)) >> np.uint64(11)  # 53 bits: exact as a float
    length = np.frexp(value.astype(np.float64))[1]
    mantissa = (value << (53 - length).astype(np.uint64)) >> np.uint64(52 - MANTISSA_BITS)
    return (((53 - length) << MANTISSA_BITS) | (mantissa.astype(np.int64) & ((1 << MANTISSA_BITS) - 1))).astype("<u2")


def band_keys(sets: list[np.ndarray]) -> np.ndarray:
    """A 64-bit key for each band of each set.

    An empty bucket borrows the register of a filled one, chosen by an order of its own that
    all documents share.  So a band of a short document says as much as one of a long one.
    """
    least, filled = least_values(sets)
    packed = registers(least)
    order = mix(np.arange(REGISTERS * REGISTERS, dtype=np.uint64) + np.uint64(1)).astype(np.uint32).reshape(REGISTERS, -1)
    for row, full in zip(packed, filled):
        if full.any() and not full.all():
            there = np.flatnonzero(full)
            row[~full] = row[there[order[~full][:, there].argmin(axis=1)]]
    halves = packed.reshape(len(sets), -1, BAND).view("<u8")
    number = np.arange(halves.shape[1], dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return mix(mix(halves[..., 0] + number) ^ halves[..., 1])


def signatures(docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Each document's shingle count, a 128-bit key of its set, and its band keys.

    A set too small to be similar to any other but an equal one gets no band keys.
    """
    least_size = -(-percent // (100 - percent))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column(0), batch.column(1)
            for words in hashed_words(texts):
                sets = [shingle_set(words.hashes[a:b], shingle_words) for _, a, b in words.rows()]
                keys = band_keys(sets)
                large = np.array([len(s) >= least_size for s in sets])
                digest = np.array([(s.sum(dtype=np.uint64), mix(s).sum(dtype=np.uint64)) for s in sets],
                                  np.uint64).view(np.int64)
                yield pa.record_batch({
                    "doc_id": ids.slice(words.first, len(sets)),
                    "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                    "set_a": digest[:, 0], "set_b": digest[:, 1],
                    "bands": pa.ListArray.from_arrays(
                        pa.array(np.cumsum([0, *large * keys.shape[1]]), pa.int32()),
                        pa.array(keys[large].reshape(-1).view(np.int64)))})

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>")


def _pairs_to_check(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray, percent: int) -> np.ndarray:
    """Which pairs may reach the similarity, by their registers (within five deviations)."""
    least, filled = least_values(sets)
    packed = np.where(filled, registers(least), 0xFFFF)  # no value has 63 leading zeros
    out, wanted = np.zeros((len(left), len(right)), bool), percent / 100
    for i, row in enumerate(left):
        used = np.maximum((filled[row] | filled[right]).sum(axis=1), 1)
        same = ((packed[row] == packed[right]) & filled[right]).sum(axis=1) / used
        estimate = (same - CHANCE) / (1 - CHANCE)
        out[i] = estimate >= wanted - 5 * np.sqrt(wanted * (1 - wanted) / used) - 1 / used
    return out


def _common(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    """The size of the intersection of every set of ``a`` with every set of ``b``."""
    flat_a, flat_b = np.concatenate(a), np.concatenate(b)
    shared = np.intersect1d(flat_a, flat_b)
    out = np.zeros((len(a), len(b)), np.float32)

    def places(flat: np.ndarray, sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        column = np.minimum(np.searchsorted(shared, flat), max(len(shared) - 1, 0))
        known = shared[column] == flat if len(shared) else np.zeros(len(flat), bool)
        return np.repeat(np.arange(len(sets)), [len(s) for s in sets])[known], column[known]

    (row_a, col_a), (row_b, col_b) = places(flat_a, a), places(flat_b, b)
    for low in range(0, len(shared), 4096):
        blocks = []
        for rows, cols, n in ((row_a, col_a, len(a)), (row_b, col_b, len(b))):
            here = (cols >= low) & (cols < low + 4096)
            block = np.zeros((n, min(4096, len(shared) - low)), np.float32)
            block[rows[here], cols[here] - low] = 1
            blocks.append(block)
        out += blocks[0] @ blocks[1].T
    return out


def new_links(ids: np.ndarray, sets: list[np.ndarray], left: np.ndarray, right: np.ndarray,
              percent: int) -> list[tuple[int, int]]:
    """Links between the sets at ``left`` and ``right`` that join separate components."""
    check = _pairs_to_check(sets, left, right, percent)
    left, right = left[check.any(axis=1)], right[check.any(axis=0)]
    if not len(left):
        return []
    common = _common([sets[i] for i in left], [sets[j] for j in right])
    sizes = np.array([len(s) for s in sets])
    union = sizes[left][:, None] + sizes[right][None, :] - common
    parent = {}

    def root(x: int) -> int:
        while parent.setdefault(x, x) != x:
            parent[x] = x = parent[parent[x]]
        return x

    links = []
    for i, j in np.argwhere(100.0 * common.astype(np.float64) >= percent * union.astype(np.float64)):
        a, b = root(left[i]), root(right[j])
        if a != b:
            parent[a] = b
            links.append((int(ids[left[i]]), int(ids[right[j]])))
    return links


def _shingles(rows: DataFrame, keep: str, shingle_words: int,
              choose: Callable[[np.ndarray, bytes | None], np.ndarray] | None = None) -> DataFrame:
    """The columns ``keep`` (a schema) and ``shingles`` of rows with a text.

    ``choose`` takes some of a row's shingles, given its column ``common``.
    """
    names = [column.split()[0] for column in keep.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            others = batch.select(names)
            for words in hashed_words(batch.column("text")):
                found = [shingle_set(words.hashes[a:b], shingle_words) for _, a, b in words.rows()]
                if choose is not None:
                    common = batch.column("common").slice(words.first, len(found))
                    found = [choose(s, c.as_py()) for s, c in zip(found, common)]
                lists = pa.ListArray.from_arrays(
                    pa.array(np.cumsum([0, *map(len, found)]), pa.int32()),
                    pa.array(np.concatenate(found).view(np.int64)))
                yield pa.record_batch([*others.slice(words.first, len(found)).columns, lists], [*names, "shingles"])

    return rows.select(*names, "text", *(["common"] if choose else [])).mapInArrow(run, f"{keep}, shingles array<long>")


def leading_shingles(shingles: np.ndarray, common: bytes | None, percent: int) -> np.ndarray:
    """So many of the first shingles that two similar sets must share one of them.

    The order is by hash, with the shingles marked in the bitmap ``common`` last.
    """
    if common is not None:
        marks = np.unpackbits(np.frombuffer(common, np.uint8), bitorder="little")
        late = marks[shingles & np.uint64(len(marks) - 1)]
        shingles = shingles[np.argsort(late, kind="stable")]
    return shingles[:len(shingles) - -(-percent * len(shingles) // 100) + 1]


def _joined_by_key(keys: DataFrame) -> DataFrame:
    """(node, component) of the documents of ``keys`` (doc_id, key) that share keys, directly or in a chain."""
    leaders = keys.groupBy("key").agg(F.min("doc_id").alias("leader"), F.count("*").alias("n")).filter("n > 1")
    return store(connected_components(
        keys.join(leaders, "key").select(F.col("doc_id").alias("a"), F.col("leader").alias("b"))), "families")


def _split_families(texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """(node, component) for the documents of crowded families that may have a link.

    ``texts`` has doc_id, text, family and docs (the family's number of documents).
    """
    sample = texts.filter(F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("docs") / ORDER_SAMPLE)) == 0)
    common = (_shingles(sample, "family long", shingle_words).select("family", F.explode("shingles").alias("shingle"))
              .groupBy("family", "shingle").count().filter(F.col("count") >= COMMON_IN)
              .groupBy("family").agg(F.bitmap_construct_agg(F.col("shingle").bitwiseAND(32767)).alias("common")))
    leading = _shingles(texts.join(store(common, "families"), "family", "left"), "family long, doc_id long", shingle_words,
                        lambda shingles, marks: leading_shingles(shingles, marks, percent))
    return _joined_by_key(store(leading.select("family", "doc_id", F.explode("shingles").alias("shingle"))
                                .select("doc_id", F.xxhash64("family", "shingle").alias("key")), "families"))


def _links_in_families(members: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Exact links (a, b) between the documents of each family.

    ``members`` has family, chunks (their number in the family), doc_id and text.  Chunk i
    meets chunk j in the task group (family, i, j), so a document is sent once for each
    chunk of its family, and a family of ordinary size is one group.
    """
    def compare(table: pa.Table) -> pa.Table:
        ids, first = table["doc_id"].to_numpy(), table["first"].to_numpy()
        lists = table["shingles"].combine_chunks()
        flat, ends = lists.flatten().to_numpy().view(np.uint64), np.cumsum(
            lists.value_lengths().to_numpy(zero_copy_only=False))
        found = np.split(flat, ends[:-1])
        low, high = np.flatnonzero(first), np.flatnonzero(~first)
        links = new_links(ids, found, low, high if len(high) else low, percent)
        return pa.table({"a": pa.array([x for x, _ in links], pa.int64()),
                         "b": pa.array([x for _, x in links], pa.int64())})

    hashed = _shingles(members, "family long, chunks int, doc_id long", shingle_words)
    chunk = F.pmod(F.xxhash64("doc_id"), F.col("chunks")).cast("int")
    meets = (hashed.withColumn("chunk", chunk)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
             .withColumn("i", F.least("chunk", "other")).withColumn("j", F.greatest("chunk", "other"))
             .withColumn("first", F.col("chunk") == F.col("i")))
    return meets.select("family", "i", "j", "first", "doc_id", "shingles").groupBy(
        "family", "i", "j").applyInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id and kept.

    Words are runs of characters other than white space, with A-Z lower-cased.  Documents
    are linked when their sets of distinct ``shingle_words``-word shingles have a Jaccard
    similarity of at least ``percent`` / 100.  ``component_id`` is the least doc_id reachable
    over links; only the document with that id is kept.

    A text of fewer words is one shingle.  A null or empty text, or one of white space, has
    none and links with nothing.  Rows that repeat a doc_id are one document to the links;
    rows without a doc_id get the component of equal texts, if any, and are not ``kept``.
    Other columns are ignored.
    """
    rows = store(signatures(docs, shingle_words, percent), "near-duplicates")
    keys = ["set_a", "set_b", "n_shingles"]
    classes = store(rows.filter("n_shingles > 0 and doc_id is not null").groupBy(*keys)
                    .agg(F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands")), "near-duplicates")
    found = _joined_by_key(classes.select("doc_id", F.explode("bands").alias("key")))
    crowded = found.groupBy("component").agg(F.count("*").alias("docs")).filter(F.col("docs") > CHUNK_DOCS)
    crowded = store(found.join(crowded, "component").select(
        F.col("node").alias("doc_id"), F.col("component").alias("family"), "docs"), "families")
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    split = _split_families(texts.join(broadcast_narrow(crowded), "doc_id"), shingle_words, percent)
    families = found.join(crowded, F.col("node") == F.col("doc_id"), "left_anti").unionByName(split)
    sized = classes.select("doc_id", "n_shingles").join(families, F.col("doc_id") == F.col("node"))
    size = sized.groupBy("component").agg(
        F.ceil(F.greatest(F.count("*") / CHUNK_DOCS, F.sum("n_shingles") / CHUNK_SHINGLES))
        .cast("int").alias("chunks"))
    members = store(sized.join(size, "component").select(
        "doc_id", F.col("component").alias("family"), "chunks"), "families")
    texts = texts.join(broadcast_narrow(members), "doc_id")
    components = connected_components(_links_in_families(texts, shingle_words, percent))
    class_ids = (classes.join(components, F.col("doc_id") == F.col("node"), "left")
                 .select(*keys, F.coalesce("component", "doc_id").alias("component_id")))
    component = F.coalesce("component_id", "doc_id")
    return rows.drop("bands").join(class_ids, keys, "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        component.eqNullSafe(F.col("doc_id")).alias("kept"))


def distinct_documents(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of near-duplicates, with its own columns.

    Rows repeated with the same doc_id stay or go together; rows without one stay.
    """
    found = near_duplicates(docs, shingle_words, percent)
    copies = found.filter("not kept and doc_id is not null").select("doc_id").distinct()
    return docs.join(broadcast_narrow(copies), "doc_id", "left_anti").select(*docs.columns)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicates of ``documents`` by three-word shingles at a similarity of 0.85."""
    return near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=3, percent=85)
