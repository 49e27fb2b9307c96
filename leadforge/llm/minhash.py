"""Near-duplicate documents: circulant MinHash, banding, exact Jaccard on full shingle sets.

Two permutations give every signature coordinate.  The first scatters a
shingle over the universe; coordinate k is the least value that the second,
shifted by k places, gives to any shingle of the set.  The values of one shingle
under all shifts lie side by side, so a signature is one gather and one minimum.

Documents that agree on a whole band are candidates.  Copies of one shingle set
share one node from the start.  A bucket is first checked as a star around its
smallest member.  Where that leaves a bucket in several components, documents with
too many shingles of their own to be near any other are ruled out.  Every pair
between the components of the others is checked in blocks of bounded size, so a
group of copies costs neither all its pairs nor any of its links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadforge.functions._shipping import ship_by_value
from leadforge.llm.tables import stored, texts
from leadforge.llm.worker import WordHasher, mixed, non_space_bytes, row_blocks, text_buffer, worker_state
from leadforge.operators.components import connected_components
from leadforge.operators.sizing import broadcast_if_small

ship_by_value(__name__)

UNIVERSE_BITS = 22
BANDS, BAND_ROWS = 32, 5  # a pair at 0.8 shares a band with probability 1 - 3e-6
BLOCK_SHINGLES = 1 << 18  # shingles of one side of a block of comparisons

SKETCH = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"


class Signer:
    """Circulant MinHash signatures over the two permutations."""

    def __init__(self, coordinates: int = BANDS * BAND_ROWS, seed: int = 7):
        rng = np.random.default_rng(seed)
        size = 1 << UNIVERSE_BITS
        self.scatter = rng.permutation(size).astype(np.int32)
        ranks = rng.permutation(size).astype(np.int32)
        self.shifted = np.lib.stride_tricks.sliding_window_view(
            np.concatenate([ranks, ranks[:coordinates]]), coordinates
        )

    def __call__(self, shingles: np.ndarray) -> np.ndarray:
        at = self.scatter[(shingles >> np.uint64(64 - UNIVERSE_BITS)).astype(np.int64)]
        least = self.shifted[at[:1024]].min(0)
        for k in range(1024, len(at), 1024):
            np.minimum(least, self.shifted[at[k : k + 1024]].min(0), out=least)
        return least


def _shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text: ``size`` words in a row, or all if fewer."""
    hasher = worker_state("non_space_words", lambda: WordHasher(non_space_bytes()))
    raw, offsets = text_buffer(column)
    for first, last in row_blocks(offsets):
        words, _, _, row = hasher(raw[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        runs = words
        for k in range(1, size):
            runs = mixed(runs[: max(0, len(words) - k)] * np.uint64(0x9E3779B97F4A7C15) + words[k:])
        for k in range(last - first):
            a, b = row[k], row[k + 1]
            if b - a >= size:
                yield np.unique(runs[a : b - size + 1])
            elif b > a:
                whole = int(b - a)
                for word in words[a:b].tolist():
                    whole = (whole * 1_000_003 ^ word) & (1 << 64) - 1
                yield mixed(np.array([whole], np.uint64))
            else:
                yield np.zeros(0, np.uint64)


def _sketch(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sign = worker_state("minhash_signer", Signer)
        mix = np.random.default_rng(11).integers(1, 1 << 63, BAND_ROWS, dtype=np.uint64) | np.uint64(1)
        for batch in batches:
            ids, sizes, keys, bands = batch.column(0), [], [], []
            for found in _shingle_sets(batch.column(1), size):
                sizes.append(len(found))
                keys.append((np.bitwise_xor.reduce(mixed(found)), mixed(found + np.uint64(1)).sum(dtype=np.uint64)))
                if len(found):
                    bands.append(mixed((sign(found).astype(np.uint64).reshape(BANDS, BAND_ROWS) * mix).sum(1)))
            at = np.concatenate([[0], np.cumsum(np.array(sizes, np.int64) > 0)]) * BANDS
            keys = np.array(keys, np.uint64).reshape(-1, 2).view(np.int64)
            flat = np.concatenate(bands).view(np.int64) if bands else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(sizes, pa.int64()), pa.array(keys[:, 0]), pa.array(keys[:, 1]),
                 pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(flat))],
                names=["doc_id", "n_shingles", "set_a", "set_b", "bands"],
            )

    return run


def _sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [x.view(np.int64) for x in _shingle_sets(batch.column(1), size)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int64()))], names=["doc_id", "shingles"])

    return run


def _cross_links(percent: int):
    """Links of a block's rows with its columns, where their components differ: one per row and component."""

    def run(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        across, against = block[block["column_block"] == key[3]], block[block["row_block"] == key[2]]
        if across.empty or against.empty:
            return pd.DataFrame({"a": [], "b": []}, dtype="int64")
        codes, flat = np.unique(np.concatenate(across["shingles"].to_numpy()), return_inverse=True)
        sizes = across["shingles"].map(len).to_numpy()
        starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
        ids, theirs = across["doc_id"].to_numpy(), across["component"].to_numpy()
        present, links = np.zeros(len(codes), bool), []
        for x in against.itertuples():
            own = np.asarray(x.shingles)
            at = np.minimum(np.searchsorted(codes, own), len(codes) - 1)
            at = at[codes[at] == own]
            if 100 * len(at) < percent * len(own):
                continue  # too little of it occurs in the whole block
            present[at] = True
            common = np.add.reduceat(present[flat], starts, dtype=np.int64)
            present[at] = False
            near = np.flatnonzero((100 * common >= percent * (len(own) + sizes - common)) & (theirs != x.component))
            for k in near[np.unique(theirs[near], return_index=True)[1]]:
                links.append((x.doc_id, ids[k]))
        return pd.DataFrame(links, columns=["a", "b"]).astype("int64")

    return run


def _open_buckets(members: DataFrame, found: DataFrame) -> DataFrame:
    """``members`` of the buckets that still hold several components, with their component."""
    placed = members.join(found, F.col("doc_id") == F.col("node"), "left").select(
        "band", "value", "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component")
    )
    ends = placed.groupBy("band", "value").agg(F.min("component").alias("least"), F.max("component").alias("most"))
    return placed.join(ends.where("least <> most").select("band", "value"), ["band", "value"], "left_semi")


def with_possible_partners(sets: DataFrame, percent: int) -> DataFrame:
    """doc_id of the ``sets(doc_id, set_id, shingles)`` that may overlap with another by ``percent`` of the union.

    Shingles that no other set holds are in no overlap.  Texts filled into one template
    share many bands, but the words that differ rule most of them out here, at the cost
    of one count over their shingles instead of a comparison with each other.
    """
    held = sets.select("set_id", F.explode("shingles").alias("shingle"))
    own = held.groupBy("shingle").agg(F.count("*").alias("n"), F.min("set_id").alias("set_id")).where("n = 1")
    counted = own.groupBy("set_id").agg(F.count("*").alias("own"))
    sizes = sets.select("set_id", "doc_id", F.size("shingles").alias("size"))  # the join needs no shingles
    shared = F.col("size") - F.coalesce("own", F.lit(0))
    return sizes.join(counted, "set_id", "left").where(100 * shared >= percent * F.col("size")).select("doc_id").distinct()


def _blocks(placed: DataFrame) -> DataFrame:
    """Blocks of comparisons for the buckets in which ``placed`` has several components.

    Per bucket, each document outside the largest component is a row and every
    document a column; both are dealt to blocks of bounded size.  Buckets with the
    same documents are compared once.
    """
    parts = placed.groupBy("band", "value", "component").agg(
        F.count("*").alias("n"), F.sum("n_shingles").alias("size"), F.bit_xor(F.xxhash64("doc_id")).alias("print")
    )
    buckets = (
        parts.groupBy("band", "value")
        .agg(
            F.max(F.struct("n", "component", "size")).alias("top"), F.count("*").alias("parts"),
            F.sum("n").alias("n"), F.sum("size").alias("size"), F.bit_xor("print").alias("print"),
        )
        .where("parts > 1")
        .groupBy("print", "n")
        .agg(F.min(F.struct("band", "value", F.col("top.component").alias("home"), "size", (F.col("size") - F.col("top.size")).alias("outside"))).alias("b"))
        .select("b.*")
    )
    blocks = lambda size: F.ceil(F.col(size) / BLOCK_SHINGLES).cast("int")
    dealt = placed.join(stored(buckets, "buckets"), ["band", "value"]).select(
        "band", "value", "doc_id", "component", blocks("outside").alias("rows"), blocks("size").alias("columns"),
        F.when(F.col("component") != F.col("home"), F.pmod(F.xxhash64("doc_id"), blocks("outside"))).otherwise(-1).cast("int").alias("row_block"),
        F.pmod(F.hash("doc_id"), blocks("size")).cast("int").alias("column_block"),
    )
    at = F.expr("""array_distinct(concat(
        transform(sequence(0, rows - 1), r -> struct(r AS in_row, column_block AS in_column)),
        if(row_block < 0, array(), transform(sequence(0, columns - 1), c -> struct(row_block AS in_row, c AS in_column)))))""")
    return dealt.withColumn("at", F.explode(at)).select(
        "band", "value", "at.in_row", "at.in_column", "doc_id", "component", "row_block", "column_block"
    )


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_shingles, component_id, kept.

    Texts are lower-cased (A-Z) and cut into words at white space.  Two documents
    are linked when their sets of ``shingle_words``-word runs overlap by at least
    ``percent`` of the union.  ``component_id`` is the smallest doc_id reachable by
    links and ``kept`` marks the document that bears it.

    A text with fewer words is one shingle.  A null, empty or blank text has no
    shingle and no link.  Rows that repeat a doc_id are one document and share
    their links.  A row without a doc_id has a null component and is kept.
    """
    texts_of = texts(docs)
    sketch = stored(texts_of.mapInArrow(_sketch(shingle_words), SKETCH), "sketches")
    named = sketch.where("n_shingles > 0 AND doc_id IS NOT NULL")
    copies = stored(named.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("node")), "copies")
    banded = named.join(copies.withColumnRenamed("node", "doc_id"), ["doc_id", "set_a", "set_b"], "left_semi").select(
        "doc_id", "n_shingles", F.posexplode("bands").alias("band", "value")
    )
    hubs = (
        banded.groupBy("band", "value").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("last"))
        .where("hub <> last").drop("last")
    )
    members = stored(banded.join(stored(hubs, "hubs"), ["band", "value"]), "members")

    involved = broadcast_if_small(members.select("doc_id").distinct())
    sets = stored(
        texts_of.join(involved, "doc_id", "left_semi").mapInArrow(_sets(shingle_words), "doc_id long, shingles array<long>")
        .withColumn("set_id", F.monotonically_increasing_id()),
        "sets",
    )
    leading = broadcast_if_small(members.select(F.col("hub").alias("doc_id")).distinct())
    hub_sets = sets.join(leading, "doc_id", "left_semi").select(F.col("doc_id").alias("hub"), F.col("shingles").alias("hub_shingles"))
    common = F.size(F.array_intersect("shingles", "hub_shingles"))
    stars = (
        members.where("doc_id <> hub").select("doc_id", "hub").distinct()
        .join(sets, "doc_id")
        .join(hub_sets, "hub")
        .where(100 * common >= percent * (F.size("shingles") + F.size("hub_shingles") - common))
        .select(F.col("doc_id").alias("a"), F.col("hub").alias("b"))
    )

    rows = stored(
        sketch.join(copies, ["set_a", "set_b"], "left")
        .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("node")).alias("node")),
        "rows",
    )
    several = rows.groupBy("doc_id").agg(F.min("node").alias("b"), F.max("node").alias("last")).where("b <> last")
    same = rows.join(stored(several, "repeated"), "doc_id").select(F.col("node").alias("a"), "b")

    links = stored(stars.union(same.where("a IS NOT NULL")), "links")
    found = connected_components(links)
    placed = stored(_open_buckets(members, found), "open")
    unsettled = stored(sets.join(placed.select("doc_id").distinct(), "doc_id", "left_semi"), "unsettled")
    near = stored(with_possible_partners(unsettled, percent), "near")
    blocks = _blocks(placed.join(near, "doc_id", "left_semi")).join(unsettled.drop("set_id"), "doc_id").groupBy("band", "value", "in_row", "in_column")
    more = stored(blocks.applyInPandas(_cross_links(percent), "a long, b long"), "links")
    if not more.isEmpty():
        found = connected_components(links.union(more))
    return (
        rows.join(found, "node", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "node", "doc_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )
