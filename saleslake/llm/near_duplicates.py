"""Near-duplicate documents by word shingles: HyperMinHash candidates, exact check, connected groups."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from saleslake.llm import hyperminhash
from saleslake.llm.components import connected_components
from saleslake.llm.scratch import Scratch
from saleslake.llm.text import chunks, shingle_set, word_hashes

COUNTERS = 1 << 18


def _sketcher(shingle_words: int):
    def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches):
            sizes, names, bands = [], [], []
            for text in part.column("text").to_pylist():
                shingles = shingle_set(word_hashes((text or "").encode()), shingle_words)
                sizes.append(len(shingles))
                names.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None)
                bands.append(hyperminhash.bands(hyperminhash.registers(shingles)) if len(shingles) else None)
            new = [pa.array(sizes, pa.int64()), pa.array(names, pa.binary()), pa.array(bands, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("text_hash"), *new], names=["doc_id", "text_hash", "n_shingles", "node", "bands"])

    return sketch


def _shingler(shingle_words: int):
    def shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches):
            sets = [shingle_set(word_hashes(t.encode()), shingle_words).view(np.int64) for t in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("node"), pa.array(sets, pa.list_(pa.int64()))], names=["node", "shingles"])

    return shingles


def _plausible(threshold: float):
    def plausible(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                a, b = (np.stack(batch.column(c).to_numpy(zero_copy_only=False)) for c in ("bands_a", "bands_b"))
                sizes = batch.column("n_shingles").to_numpy()
                enough = hyperminhash.estimated_similarity(a, b) >= hyperminhash.least_estimate(threshold, sizes)
                yield batch.select(["a", "b"]).filter(pa.array(enough))

    return plausible


def _share_rare_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a < b) of ``sets`` (node, component, aside, shingles) in different components that may be similar.

    With all shingles in one order, rare ones first, similar sets have a common
    shingle near the front of both, with enough shingles after it to reach the
    similarity.  The order follows counts in COUNTERS slots, a table of fixed
    size; any order gives all similar pairs, this one few others.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, dtype=np.int64)
        for batch in batches:
            total += np.bincount(batch.column("shingles").flatten().to_numpy() & (COUNTERS - 1), minlength=COUNTERS)
        slots = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(total[slots])], names=["slot", "n"])

    counts = np.zeros(COUNTERS, dtype=np.int64)
    counted = sets.select("shingles").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counts[counted["slot"].to_numpy()] = counted["n"].to_numpy()
    spread = sets.sparkSession.sparkContext.broadcast(counts)

    def front(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fronts, after = [], []
            for shingles in batch.column("shingles"):
                own = shingles.values.to_numpy()
                n = len(own) - -(-percent * len(own) // 100) + 1
                fronts.append(own[np.lexsort((own, spread.value[own & (COUNTERS - 1)]))[:n]])
                after.append(len(own) - np.arange(n))
            owner = pa.array(np.repeat(np.arange(len(fronts)), [len(f) for f in fronts]))
            if len(owner):
                sizes = pa.array([len(s.values) for s in batch.column("shingles")], pa.int64())
                columns = [batch.column(c).take(owner) for c in ("node", "component", "aside")]
                yield pa.RecordBatch.from_arrays([*columns, sizes.take(owner), pa.array(np.concatenate(fronts)), pa.array(np.concatenate(after))], names=["node", "component", "aside", "size", "shingle", "rest"])

    fronts = sets.select("node", "component", "aside", "shingles").mapInArrow(front, "node binary, component binary, aside boolean, size long, shingle long, rest long")
    x, y = fronts.where("aside").alias("x"), fronts.alias("y")
    enough = f"{100 + percent} * least(x.rest, y.rest) >= {percent} * (x.size + y.size)"
    pairs = x.join(y, F.expr(f"x.shingle = y.shingle and x.component <> y.component and {enough}"))
    return pairs.select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct()


def link_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group the rows of ``docs`` (doc_id, text) whose shingle sets are similar.

    Returns doc_id, text_hash (``xxhash64`` of the text), n_shingles,
    component_id (the smallest doc_id that links reach) and ``first`` (whether
    the row comes first in its component, null ids last).  Two texts are linked
    if their intersection has at least ``percent`` % of their union.  Words are
    separated by white space, A-Z taken as a-z; a text with fewer words than a
    shingle is one shingle; null texts and those without a word are linked
    with nothing.  A component of rows that all lack a doc_id has a null id.

    Texts with equal sets are one node.  Nodes that share a band of their
    sketches are candidates.  Comparing each with the most central node of a band
    joins most groups.  What is left are nodes that share a band but not yet a
    group; of these, pairs are compared that have a rare enough shingle in
    common, which every similar pair has.  So no group of copies is expanded
    into all its pairs and no link between groups is lost.  Candidates whose
    estimate is far too low are left out, the others are checked on full sets.
    """
    scratch = Scratch(docs.sparkSession, "near-duplicates")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").withColumn("text_hash", F.xxhash64("text"))
    sketches = scratch.save(texts.mapInArrow(_sketcher(shingle_words), "doc_id long, text_hash long, n_shingles long, node binary, bands array<long>"), "sketches")
    nodes = (
        sketches.where("node is not null")
        .groupBy("node")
        .agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")).alias("sample"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands"))
    )
    nodes = scratch.save(nodes, "nodes")
    members = nodes.select("node", F.posexplode("bands").alias("band", "value"))
    bands = scratch.save(members.groupBy("band", "value").agg(F.count("*").alias("n")).where("n > 1"), "bands")
    shared = scratch.save(members.join(bands, ["band", "value"]), "shared")
    # The text that a group's copies stem from agrees with most of them in most bands: it leads its bands.
    central = scratch.save(shared.groupBy("node").agg(F.sum("n").alias("company")), "central")
    leaders = shared.join(central, "node").groupBy("band", "value").agg(F.max(F.struct("company", "node"))["node"].alias("leader"))
    leaders = scratch.save(leaders, "leaders")

    # Full sets of the nodes that have any candidate.
    candidates = central.join(nodes, "node").select("node", F.col("sample.doc_id").alias("doc_id"), F.col("sample.text_hash").alias("text_hash"))
    same_row = texts["doc_id"].eqNullSafe(candidates["doc_id"]) & (texts["text_hash"] == candidates["text_hash"])
    chosen = texts.join(candidates, same_row).select("node", "text")
    sets = scratch.save(chosen.mapInArrow(_shingler(shingle_words), "node binary, shingles array<long>").dropDuplicates(["node"]), "sets")

    def confirmed(pairs: DataFrame, name: str) -> DataFrame:
        sketched = lambda c: nodes.select(F.col("node").alias(c), F.col("n_shingles").alias(f"n_{c}"), F.col("bands").alias(f"bands_{c}"))
        sized = pairs.join(sketched("a"), "a").join(sketched("b"), "b").where(f"100 * least(n_a, n_b) >= {percent} * greatest(n_a, n_b)")
        likely = sized.select("a", "b", F.least("n_a", "n_b").alias("n_shingles"), "bands_a", "bands_b").mapInArrow(_plausible(percent / 100), "a binary, b binary")
        likely = scratch.save(likely, f"{name}-likely")
        full = lambda c: sets.select(F.col("node").alias(c), F.col("shingles").alias(f"set_{c}"))
        both = F.size(F.array_intersect("set_a", "set_b"))
        union = F.size("set_a") + F.size("set_b") - both
        return scratch.save(likely.join(full("a"), "a").join(full("b"), "b").where(100 * both >= percent * union).select("a", "b"), name)

    led = shared.join(leaders, ["band", "value"]).where("node <> leader")
    to_leader = scratch.save(led.select(F.least("leader", "node").alias("a"), F.greatest("leader", "node").alias("b")).distinct(), "to-leader")
    links = confirmed(to_leader, "links")
    groups = connected_components(links, scratch, "groups")

    # Nodes that share a band with another group: those outside the band's largest group look for links into others.
    grouped = shared.join(groups, "node", "left").select("band", "value", "node", F.coalesce("component", "node").alias("component"))
    grouped = scratch.save(grouped, "grouped")
    parts = grouped.groupBy("band", "value", "component").agg(F.count("*").alias("n")).groupBy("band", "value")
    split = parts.agg(F.max(F.struct("n", "component"))["component"].alias("main"), F.count("*").alias("parts")).where("parts > 1")
    split = scratch.save(split.drop("parts"), "split")
    apart = grouped.join(split, ["band", "value"]).groupBy("node", "component").agg(F.max(F.col("component") != F.col("main")).alias("aside"))
    across = _share_rare_shingles(scratch.save(sets.join(apart, "node"), "apart"), percent)
    more = confirmed(across.join(to_leader, ["a", "b"], "left_anti"), "more-links")
    if not more.isEmpty():
        groups = connected_components(links.union(more), scratch, "all-groups")

    placed = sketches.join(groups, "node", "left").select("doc_id", "text_hash", "n_shingles", "node", F.coalesce("component", "node").alias("component"))
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    smallest = placed.where("node is not null").groupBy("component").agg(F.min(place).alias("smallest"))
    alone = F.col("node").isNull()
    return placed.join(smallest, "component", "left").select(
        "doc_id",
        "text_hash",
        "n_shingles",
        F.when(alone, F.col("doc_id")).otherwise(F.col("smallest.doc_id")).alias("component_id"),
        (alone | (place == F.col("smallest"))).alias("first"),
    )


def keep_one_of_each(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` that come first in their group of near-duplicates, with their own columns.

    Of rows equal in doc_id and text one stays.
    """
    row = {"_id": F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)), "_text_hash": F.xxhash64("text")}
    linked = link_near_duplicates(docs.select("doc_id", "text"), shingle_words, percent)
    first = linked.where("first").select(F.coalesce("doc_id", F.lit(2**63 - 1)).alias("_id"), F.col("text_hash").alias("_text_hash"))
    return docs.withColumns(row).join(first, list(row), "left_semi").dropDuplicates(list(row)).drop(*row)
