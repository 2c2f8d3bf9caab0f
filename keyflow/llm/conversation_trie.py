"""A prefix tree of conversations: where they branch, and what shared openings save.

Conversations that begin with the same turns share the nodes of those turns, so a trainer or
a server can compute a shared opening once.  The tree is never held in one place: a node is
named by a digest of the turns that lead to it, and nodes are rows.

Totals over subtrees are rolled up in bands of :data:`BAND` levels.  A node adds its value to
its ancestors inside its band only.  The totals of the band roots then form a smaller tree,
which is rolled up the same way, and come back down as the share of everything below the
band.  A node is thus copied at most ``BAND`` times, and a tree of depth n takes log n rounds.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyflow.llm.tables import store
from keyflow.operators.ordered import add_range_bucket, running_aggregate
from keyflow.session import job_dir

# Levels of one band.
BAND = 16

# Turns whose digests one task combines for one conversation.
BLOCK = 4096

# Conversation numbers that are joined to one text before they are hashed.
IDS_PER_TEXT = 1024

_WORD = r"[^\x20\x09-\x0D]+"
_ROOT = bytes(16)


def number_turns(conversations: DataFrame) -> DataFrame:
    """(conv_id, depth, role, text): every turn with its place in its conversation, from 1.

    Turns are ordered by ``turn``, null first; those with the same number by role, then by
    text.  A repeated row is a turn of its own.  A null role or text is empty, rows without a
    conv_id are left out, and other columns are ignored.  A conversation of any length is
    numbered in ranges, so no task sorts it whole.
    """
    content = F.concat("role", F.lit("\0"), "text")
    turns = (conversations.filter("conv_id is not null")
             .select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
             .withColumn("begins", F.substring(content, 1, 64)).withColumn("one", F.lit(1).cast("long")))
    ranged = add_range_bucket(turns, ["conv_id", "turn", "begins"], job_dir(turns.sparkSession, "conversation-turns"))
    numbered = running_aggregate(ranged, ["conv_id"], [F.col("turn"), content], "_bucket", "one", "depth")
    return numbered.select("conv_id", "depth", "role", "text")


def _named_steps(turns: DataFrame) -> DataFrame:
    """(conv_id, i, name, up, words): every turn with the names of its node and of the one above.

    A name joins the digests of all turns so far by exclusive or.  A digest covers the
    turn's place too, so the same turns in another order have another name.
    """
    digest = F.md5(F.concat(F.col("depth").cast("string"), F.lit(":"), F.length("role").cast("string"), F.lit(":"), "role", "text"))
    halves = [F.conv(F.substring(digest, at, 16), 16, -10).cast("long") for at in (1, 17)]
    steps = turns.select("conv_id", "depth", F.floor((F.col("depth") - 1) / BLOCK).alias("block"),
                         *[h.alias(c) for h, c in zip(halves, "ab")],
                         F.regexp_count("text", F.lit(_WORD)).cast("long").alias("words"))
    so_far = Window.partitionBy("conv_id", "block").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = steps.groupBy("conv_id", "block").agg(*[F.bit_xor(c).alias(c) for c in "ab"])
    before = (blocks.select("conv_id", "block", *[F.bit_xor(c).over(earlier).alias(f"{c}_before") for c in "ab"])
              .filter("block > 0"))
    here = (steps.select("*", *[F.bit_xor(c).over(so_far).alias(f"{c}_here") for c in "ab"])
            .join(before, ["conv_id", "block"], "left"))
    whole = [F.col(f"{c}_here").bitwiseXOR(F.coalesce(f"{c}_before", F.lit(0))) for c in "ab"]

    def name(*longs: Column) -> Column:
        return F.unhex(F.concat(*[F.lpad(F.hex(x), 16, "0") for x in longs]))

    return here.select("conv_id", F.col("depth").alias("i"), name(*whole).alias("name"),
                       name(*[w.bitwiseXOR(F.col(c)) for w, c in zip(whole, "ab")]).alias("up"), "words")


def _with_band(steps: DataFrame) -> DataFrame:
    """``steps`` plus ``above``: the names from the root of the step's band down to its parent."""
    band = (Window.partitionBy("conv_id", F.floor((F.col("i") - 1) / BAND)).orderBy("i")
            .rowsBetween(Window.unboundedPreceding, 0))
    return steps.withColumn("above", F.collect_list("up").over(band))


def _band_levels(steps: DataFrame) -> list[DataFrame]:
    """(name, above) of the nodes, then of the band roots among them, then of their band roots, ..."""
    levels, deepest = [], steps.agg(F.max("i")).first()[0] or 0
    while True:
        levels.append(steps.groupBy("name").agg(F.min("above").alias("above")))
        if deepest <= BAND:
            return levels
        deepest //= BAND
        steps = _with_band(steps.filter(F.col("i") % BAND == 0).select(
            "conv_id", (F.col("i") / BAND).cast("long").alias("i"), "name", F.get("above", F.lit(0)).alias("up")))


def _subtree_sums(levels: list[DataFrame], own: DataFrame) -> DataFrame:
    """``own`` (name and numbers) summed over each node's subtree, itself included."""
    numbers = [c for c in own.columns if c != "name"]
    sums = [F.sum(c).alias(c) for c in numbers]
    placed = levels[0].join(own, "name")
    if len(levels) > 1:
        bands = placed.groupBy(F.get("above", F.lit(0)).alias("name")).agg(*sums)
        completed = store(_subtree_sums(levels[1:], bands), "conversation-bands")
        placed = placed.unionByName(levels[0].join(completed, "name"))
    return own.unionByName(placed.select(F.explode("above").alias("name"), *numbers)).groupBy("name").agg(*sums)


def _hash_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest for each run of rows with the same name; reads a row at a time."""
    name, digest, n = None, None, 0
    done = []

    def rows() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in done], t) for i, t in
                                           enumerate((pa.binary(), pa.int64(), pa.string()))], ["name", "n_ends", "ends_sha256"])

    for batch in batches:
        for key, ids, size in zip(*[c.to_pylist() for c in batch.columns]):
            if digest is None or key != name:
                if digest is not None:
                    done.append((name, n, digest.hexdigest()))
                name, digest, n = key, hashlib.sha256(ids.encode()), size
            else:
                digest.update(b"," + ids.encode())
                n += size
        yield rows()
        done = []
    if digest is not None:
        done.append((name, n, digest.hexdigest()))
        yield rows()


def _ends(steps: DataFrame) -> DataFrame:
    """(name, n_ends, ends_sha256) of the nodes at which conversations end.

    Numbers are joined to texts first, by ranges, so the task that hashes the list of a
    common ending reads one row for up to :data:`IDS_PER_TEXT` conversations.
    """
    last = steps.groupBy("conv_id").agg(F.max_by("name", "i").alias("name"))
    texts = last.groupBy("name", F.floor(F.col("conv_id") / IDS_PER_TEXT).alias("part")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"),
        F.count("*").alias("n"))
    return (texts.repartition("name").sortWithinPartitions("name", "part").select("name", "ids", "n")
            .mapInArrow(_hash_lists, "name binary, n_ends long, ends_sha256 string"))


def prefix_trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per node of the prefix tree of ``turns``, as :func:`number_turns` gives them.

    ``conversations`` lists every conv_id, so those without turns count at the root.  A node
    at ``depth`` d stands for one sequence of d turns (role and text); the root stands for
    none.  Columns:

    * ``conv_id``: the smallest conversation that begins so; with ``depth`` it names the node;
    * ``parent_conv_id``: the same of the node above (null for the root);
    * ``n_convs``: conversations that begin so; ``n_children``: nodes right below;
    * ``n_leaves``: nodes without children in the subtree, the node itself included;
    * ``saved_tokens``: words that need not be computed again if each node of the subtree is
      computed once: those of its last text, times its conversations but one;
    * ``ends_sha256``: digest of the conversations that end here, in ascending order.

    Repeated conv_ids in ``conversations`` count once, null ones not at all.  Without
    conversations there are no nodes.
    """
    named = _with_band(_named_steps(turns))
    at_root = conversations.filter("conv_id is not null").select(
        "conv_id", F.lit(0).cast("long").alias("i"), F.lit(bytearray(_ROOT)).alias("name"), F.lit(None).cast("binary").alias("up"),
        F.lit(0).cast("long").alias("words"), F.array().cast("array<binary>").alias("above")).distinct()
    steps = store(named.unionByName(at_root), "conversation-steps")
    nodes = steps.groupBy("name").agg(
        F.min("i").alias("depth"), F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
        F.max("words").alias("words"), F.max("up").alias("up"))
    no_ends = F.lit(hashlib.sha256(b"").hexdigest())
    nodes = store(nodes.join(_ends(steps), "name", "left").select(
        "name", "up", "depth", "conv_id", "n_convs", F.coalesce("ends_sha256", no_ends).alias("ends_sha256"),
        # Where every conversation ends, none goes on to a child.
        (F.coalesce("n_ends", F.lit(0)) == F.col("n_convs")).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens")), "conversation-nodes")
    totals = store(_subtree_sums(_band_levels(steps.filter("i > 0")), nodes.select("name", "n_leaves", "saved_tokens")),
                   "conversation-totals")
    children = nodes.filter("up is not null").groupBy(F.col("up").alias("name")).agg(F.count("*").alias("n_children"))
    parents = nodes.select(F.col("name").alias("up"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.drop("n_leaves", "saved_tokens").join(totals, "name").join(children, "name", "left")
            .join(parents, "up", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
                    "n_leaves", "saved_tokens", "ends_sha256"))
