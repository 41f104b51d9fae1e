"""Groups of near-duplicate documents from MinHash signatures.

1. A document is the set of its distinct word shingles. Documents with equal
   sets are one node from here on, so exact copies cost nothing further.
2. Every set gets ``bands * rows`` universal hash minima. Sets that agree on
   all minima of a band share a bucket.
3. In each bucket all members are paired with one leader, which differs from
   bucket to bucket. Pairs whose signatures agree well enough are confirmed on the
   full sets, and the confirmed links give components.
4. Buckets whose members still lie in several components are searched in full,
   block against block, for links between components: signatures first, then
   the full sets. No partner is capped, so no link between buckets' members is
   lost; at similarity 0.75 the default signature misses a pair with
   probability (1 - 0.75**5)**40, about two in 100,000.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetally.llm.components import components
from pagetally.llm.hashbits import hash_bits, in_table
from pagetally.llm.shingles import shingle_hashes, shingle_sets
from pagetally.llm.tables import documents, join_counted, kept

BANDS = 40
ROWS = 5
#: Sets that are searched at a time, and shingles in them: about so many of either.
BLOCK = 400
BLOCK_SHINGLES = 250_000
#: Orders of the documents by which buckets choose their leaders.
LEADERS = 3


def signature(shingles: np.ndarray, factors: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Minima of multiply-and-add hash functions over a set, 32 bits each."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)[:, None]
    least = np.full(len(factors), 0xFFFFFFFF, dtype=np.uint32)
    # As many values at a time as stay in a processor's cache.
    for i in range(0, len(values), 256):
        hashed = factors * values[i : i + 256]
        hashed += offsets
        np.minimum(least, hashed.min(axis=0), out=least)
    return least


def sketch(docs: DataFrame, shingle: int, bands: int, rows: int) -> DataFrame:
    """Per row: doc_id, n_shingles, a 128-bit key of the set, its band keys and signature bytes."""

    draws = np.random.default_rng(7).integers(0, 1 << 32, size=(2, bands * rows), dtype=np.uint32)
    factors, offsets = draws[0] | np.uint32(1), draws[1]
    # The band's number is part of its key.
    numbers = np.arange(bands, dtype=np.uint64)[:, None]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = {name: [] for name in ("n", "key_a", "key_b", "bands", "bytes")}
            for found in shingle_sets(batch["text"], shingle):
                out["n"].append(len(found))
                out["key_a"].append(int(found.sum(dtype=np.uint64).view(np.int64)))
                out["key_b"].append(int((found * (found | np.uint64(1))).sum(dtype=np.uint64).view(np.int64)))
                if len(found):
                    least = signature(found, factors, offsets)
                    minima = np.hstack([numbers, least.reshape(bands, rows).astype(np.uint64)])
                    out["bands"].append(shingle_hashes(minima.ravel(), rows + 1)[:: rows + 1].view(np.int64))
                    out["bytes"].append((least >> np.uint32(8)).astype(np.uint8).tobytes())
                else:
                    out["bands"].append(None)
                    out["bytes"].append(None)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(out["n"], pa.int64()), pa.array(out["key_a"], pa.int64()), pa.array(out["key_b"], pa.int64()), pa.array(out["bands"], pa.list_(pa.int64())), pa.array(out["bytes"], pa.binary())],
                names=["doc_id", "n_shingles", "key_a", "key_b", "bands", "bytes"],
            )

    columns = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return columns.mapInArrow(run, "doc_id long, n_shingles long, key_a long, key_b long, bands array<long>, bytes binary")


def full_sets(docs: DataFrame, shingle: int, table: np.ndarray) -> DataFrame:
    """doc_id and the hashes of all its distinct shingles, for documents whose id is in a table of hash bits."""
    known = docs.sparkSession.sparkContext.broadcast(table)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(in_table(known.value, batch["hash"].to_numpy())))
            for i, found in enumerate(shingle_sets(batch["text"], shingle)):
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(i, 1), pa.array([found.view(np.int64)], pa.list_(pa.int64()))], names=["doc_id", "found"])

    columns = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null")
    return columns.withColumn("hash", F.xxhash64("doc_id")).mapInArrow(run, "doc_id long, found array<long>")


def sets_of(ids: DataFrame, docs: DataFrame, shingle: int) -> DataFrame:
    """The full shingle sets of the documents in ``ids`` (doc_id, distinct)."""
    # Nearly all other documents are left out where they are read; the join takes out the rest.
    sets = full_sets(docs, shingle, hash_bits(ids.select(F.xxhash64("doc_id").alias("hash"))))
    return kept(sets.join(ids, "doc_id", "left_semi"), "sets")


def confirmed(pairs: DataFrame, docs: DataFrame, shingle: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    sets = sets_of(pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct(), docs, shingle)
    both = pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("found").alias("x")), "a")
    both = both.join(sets.select(F.col("doc_id").alias("b"), F.col("found").alias("y")), "b")
    shared = F.size(F.array_intersect("x", "y"))
    return both.where(100 * shared >= percent * (F.size("x") + F.size("y") - shared)).select("a", "b").distinct()


def alike(least: float, hashes: int):
    """Whether two signatures agree on a share ``least`` of their ``hashes`` minima."""

    @F.pandas_udf("boolean")
    def agree(x, y):
        import pandas as pd

        x, y = (np.frombuffer(b"".join(signs), np.uint8).reshape(-1, hashes) for signs in (x, y))
        return pd.Series((x == y).mean(axis=1) >= least)

    return agree


def entries_in(sets: DataFrame, table: np.ndarray) -> DataFrame:
    """node, n_shingles, band and key of the sets' bands whose keys are in a table of hash bits."""
    known = sets.sparkSession.sparkContext.broadcast(table)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch["bands"].flatten().to_numpy()
            found = np.flatnonzero(in_table(known.value, keys))
            bands = len(keys) // max(len(batch), 1)
            rows = found // max(bands, 1)
            columns = [batch["node"].to_numpy()[rows], batch["n_shingles"].to_numpy()[rows], found % max(bands, 1), keys[found]]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["node", "n_shingles", "band", "key"])

    return sets.select("node", "n_shingles", "bands").mapInArrow(run, "node long, n_shingles long, band long, key long")


def between_components(members: DataFrame, least: float, bands: int, rows: int, percent: int) -> DataFrame:
    """Links (a, b) between different components of a bucket.

    ``members`` has band, key, node, component, bytes (the signature), bands (all
    its band keys), found (the full set), whether the node is in the bucket's main
    component, and the number of blocks that its side of that divide is cut into.
    Every two blocks meet in a row of their own, except two of the main component.
    Signatures decide which pairs are compared in full; a pair is compared in the
    first band whose key it shares.
    """
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).alias("block")
    packed = kept(members.groupBy("band", "key", "main", block).agg(F.collect_list(F.struct("node", "component", "bytes", "bands", "found")).alias("m")), "blocks")
    # Which blocks meet is settled by their numbers alone; the sets then come block by block, whatever the bucket's size.
    numbers = packed.select("key", "main", "block")
    meetings = numbers.where("not main").select("key", F.col("block").alias("i")).join(numbers.withColumnRenamed("block", "j"), "key").where("main or i <= j")
    left = packed.where("not main").select("band", "key", F.col("block").alias("i"), F.col("m").alias("left"))
    right = packed.select("key", "main", F.col("block").alias("j"), F.col("m").alias("right"))

    def side(column: pa.Array, i: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]:
        values = column[i].values
        signs = np.frombuffer(b"".join(values.field("bytes").to_pylist()), np.uint8).reshape(len(values), bands * rows)
        keys = values.field("bands").flatten().to_numpy().reshape(len(values), bands)
        return values.field("node").to_numpy(), values.field("component").to_numpy(), signs, keys, [found.values.to_numpy() for found in values.field("found")]

    def linked(x: np.ndarray, y: np.ndarray) -> bool:
        shared = len(np.intersect1d(x, y, assume_unique=True))
        return 100 * shared >= percent * (len(x) + len(y) - shared)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                band, same = batch["band"][i].as_py(), batch["same"][i].as_py()
                others, other_comps, other_signs, other_keys, other_sets = side(batch["right"], i)
                links = []
                for node, comp, sign, keys, found in zip(*side(batch["left"], i)):
                    apart = np.flatnonzero((other_comps != comp) & ((others > node) | (not same)))
                    apart = apart[(other_signs[apart] == sign).mean(axis=1) >= least]
                    first = (other_keys[apart] == keys).argmax(axis=1)
                    links += [(node, others[k]) for k in apart[first == band] if linked(found, other_sets[k])]
                pairs = np.array(links, dtype=np.int64).reshape(-1, 2)
                yield pa.RecordBatch.from_arrays([pa.array(pairs.min(axis=1)), pa.array(pairs.max(axis=1))], names=["a", "b"])

    met = meetings.join(left, ["key", "i"]).join(right, ["key", "main", "j"]).select("band", (~F.col("main") & (F.col("i") == F.col("j"))).alias("same"), "left", "right")
    return met.mapInArrow(run, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 75, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_shingles, component_id, kept.

    Documents are linked when ``100 * shared >= percent * union`` over their
    distinct shingles; ``component_id`` is the smallest doc_id that links lead
    to, and ``kept`` marks the document that has it. A null, empty or blank text
    has no shingles and no links. Rows that repeat a doc_id share its component.
    A null doc_id takes no part: its component is null and it is kept. Other
    columns of ``docs`` are ignored.
    """
    # Unbiased agreement at the limit, less four standard deviations.
    limit, hashes = percent / 100, bands * rows
    least = limit - 4 * (limit * (1 - limit) / hashes) ** 0.5
    rows_of = kept(sketch(docs, shingle, bands, rows), "sketches")
    linked = rows_of.where("doc_id is not null and n_shingles > 0")
    sets = kept(linked.groupBy("key_a", "key_b", "n_shingles").agg(F.min("doc_id").alias("node"), F.first("bands").alias("bands"), F.first("bytes").alias("bytes")), "distinct-sets")

    leader = F.min_by("node", F.xxhash64("node", F.pmod("key", F.lit(LEADERS)))).alias("leader")
    buckets = kept(sets.select("node", F.explode("bands").alias("key")).groupBy("key").agg(F.count("*").alias("n"), leader).where("n > 1"), "buckets")
    entries = kept(entries_in(sets, hash_bits(buckets.select("key"))), "entries")
    shared = kept(join_counted(entries, buckets, ["key"]), "entries")

    signs = sets.select("node", "bytes")
    pairs = shared.where("node <> leader").select(F.least("node", "leader").alias("a"), F.greatest("node", "leader").alias("b")).distinct()
    pairs = pairs.join(signs.select(F.col("node").alias("a"), F.col("bytes").alias("x")), "a").join(signs.select(F.col("node").alias("b"), F.col("bytes").alias("y")), "b")
    links = kept(confirmed(kept(pairs.where(alike(least, hashes)("x", "y")).select("a", "b"), "pairs"), docs, shingle, percent), "links")
    groups = components(links)

    labelled = shared.where("n > 2").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    labelled = kept(labelled.select("band", "key", "node", "n_shingles", "component"), "entries")
    parts = labelled.groupBy("key", "component").agg(F.count("*").alias("size"), F.sum("n_shingles").alias("shingles")).groupBy("key")
    parts = parts.agg(F.max(F.struct("size", "component", "shingles")).alias("most"), F.count("*").alias("parts"), F.sum("size").alias("n"), F.sum("shingles").alias("shingles"))
    parts = kept(parts.where("parts > 1"), "parts")
    main = F.col("component") == F.col("most.component")
    blocks = lambda size, shingles: F.ceil(F.greatest(size / BLOCK, shingles / BLOCK_SHINGLES))
    blocks = F.when(main, blocks(F.col("most.size"), F.col("most.shingles"))).otherwise(blocks(F.col("n") - F.col("most.size"), F.col("shingles") - F.col("most.shingles")))
    members = join_counted(labelled, parts, ["key"]).select("band", "key", "node", "component", main.alias("main"), blocks.alias("blocks"))
    members = kept(members.join(sets.select("node", "bytes", "bands"), "node"), "members")
    full = sets_of(members.select(F.col("node").alias("doc_id")).distinct(), docs, shingle).withColumnRenamed("doc_id", "node")
    more = kept(between_components(members.join(full, "node"), least, bands, rows, percent), "links")
    if not more.isEmpty():
        # The groups found so far stand for their links.
        groups = components(groups.union(more))

    same = sets.select("key_a", "key_b", "n_shingles", "node").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node")).drop("node")
    found = rows_of.select("doc_id", "n_shingles", "key_a", "key_b").join(same, ["key_a", "key_b", "n_shingles"], "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups over all documents: five-word shingles, similarity 0.75 or more."""
    return near_duplicates(documents(spark, data_dir))


def one_per_group(docs: DataFrame) -> DataFrame:
    """``docs`` without the near copies of a kept document."""
    copies = near_duplicates(docs).where("not kept").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)
