"""Near-duplicate documents by compressed MinHash registers, confirmed on full shingle sets.

Each document's shingles are hashed by many functions; of every minimum only
the leading-zero count and the first mantissa bits are kept (16 bits). Bands
of registers name the documents that may be alike. Those documents meet in
tasks of bounded size, where the register estimate, corrected for registers
that agree by chance, picks the pairs whose sets are compared in full.

In a large group each document first meets one that it shares most bands
with. That links nearly all of them, and only documents that stay apart meet
the rest of the group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roastery.llm.components import connected_components
from roastery.llm.textscan import mix, run_positions, space_separated, text_slices, words_of
from roastery.session import cut_lineage, store_rows

#: Two sets at the threshold of 80 % share no band once in 57,000 times.
BANDS, ROWS = 36, 6
MANTISSA_BITS = 10
#: Texts and documents that meet in one task.
BLOCK_TEXT_BYTES = 16 << 20
BLOCK_DOCUMENTS = 1024
#: The estimate may fall this far below the threshold: over five standard deviations at 216 registers.
ESTIMATE_MARGIN = 0.15

_DRAWS = np.random.default_rng(11)
_FACTORS = _DRAWS.integers(0, 2**32, BANDS * ROWS, dtype=np.uint32) | np.uint32(1)
_TERMS = _DRAWS.integers(0, 2**32, BANDS * ROWS, dtype=np.uint32)
_PLACES = _DRAWS.integers(0, 2**64, 64, dtype=np.uint64) | np.uint64(1)
_WORD_BYTES = space_separated()


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Each text's distinct shingles as sorted 64-bit hashes; a shorter text is one shingle, one without words none."""
    words = words_of(texts, _WORD_BYTES)
    bounds, h = words.bounds(), words.hash
    windows = np.zeros(max(0, len(h) - width + 1), dtype=np.uint64)
    for k in range(width):
        windows += h[k : k + len(windows)] * _PLACES[k]
    windows = mix(windows)
    sets = []
    for low, high in zip(bounds[:-1], bounds[1:]):
        if high - low >= width:
            sets.append(np.unique(windows[low : high - width + 1]))
        elif high > low:
            sets.append(mix((h[low:high] * _PLACES[: high - low]).sum(keepdims=True) + np.uint64(high - low)))
        else:
            sets.append(h[:0])
    return sets


def registers(sets: list[np.ndarray]) -> np.ndarray:
    """Per set, its compressed minimum under each hash function: leading zeros, then mantissa bits."""
    least = np.full((len(sets), BANDS * ROWS), 2**32 - 1, dtype=np.uint32)
    for k, shingles in enumerate(sets):
        low = (shingles >> np.uint64(32)).astype(np.uint32)
        for at in range(0, len(low), 4096):
            np.minimum(least[k], (low[at : at + 4096, None] * _FACTORS + _TERMS).min(axis=0), out=least[k])
    mantissa, exponent = np.frexp(least.astype(np.float64) + 1)
    return ((33 - exponent) << MANTISSA_BITS | ((mantissa * 2 - 1) * (1 << MANTISSA_BITS)).astype(np.int64)).astype(np.uint16)


def band_keys(regs: np.ndarray) -> np.ndarray:
    """One 64-bit key per set and band, different for each band."""
    rows = regs.reshape(len(regs), BANDS, ROWS).astype(np.uint64) * _PLACES[:ROWS]
    return mix(rows.sum(axis=2) + np.arange(BANDS, dtype=np.uint64) * _PLACES[-1]).view(np.int64)


def _signatures(width: int):
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in text_slices(batch["text"]):
                part = batch.slice(low, high - low)
                sets = shingle_sets(part["text"], width)
                sums = [np.array([f(s).sum(dtype=np.uint64) for s in sets], dtype=np.uint64).view(np.int64)
                        for f in (lambda s: s, lambda s: mix(s + np.uint64(1)))]
                keys = band_keys(registers(sets)).reshape(-1)
                at = np.arange(0, len(keys) + 1, BANDS, dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], part["text_key"], part["n_bytes"], pa.array([len(s) for s in sets], pa.int64()),
                     pa.array(sums[0]), pa.array(sums[1]), pa.ListArray.from_arrays(pa.array(at), pa.array(keys))],
                    names=["doc_id", "text_key", "n_bytes", "n_shingles", "set_a", "set_b", "bands"])
    return of_batches


def link_sets(sets: list[np.ndarray], regs: np.ndarray, known: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Links (two arrays of positions) that connect all sets of at least ``percent`` Jaccard similarity.

    The register estimate drops hopeless pairs; the rest are counted on full
    sets. Pairs that are connected already need no count; sets of the same
    ``known`` group are from the start.
    """
    n = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), n)
    _, token = np.unique(np.concatenate(sets), return_inverse=True)
    holders = owner[np.argsort(token, kind="stable")]
    many = np.bincount(token)
    first, at = np.cumsum(many) - many, np.cumsum(n) - n
    chance = 2.0 ** -MANTISSA_BITS
    _, heads, group = np.unique(known, return_index=True, return_inverse=True)
    root = heads[group]
    for k in range(len(sets) - 1):
        apart = k + 1 + np.flatnonzero(root[k + 1 :] != root[k])
        alike = ((regs[apart] == regs[k]).mean(axis=1) - chance) / (1 - chance)
        maybe = apart[alike >= percent / 100 - ESTIMATE_MARGIN]
        if len(maybe):
            own = token[at[k] : at[k] + n[k]]
            common = np.bincount(holders[run_positions(first[own], many[own])], minlength=len(sets))[maybe]
            linked = maybe[100 * common >= percent * (n[k] + n[maybe] - common)]
            if len(linked):
                joined = np.unique(root[[k, *linked]])
                root[np.isin(root, joined)] = joined[0]
    moved = heads[root[heads] != heads]
    return moved, root[moved]


def _block_links(width: int, percent: int):
    def of_block(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        texts = pa.array(rows["text"], pa.large_string())
        sets = [s for low, high in text_slices(texts) for s in shingle_sets(texts[low:high], width)]
        regs, nodes, known = registers(sets), rows["node"].to_numpy(), rows["known"].to_numpy()
        for at in rows.groupby("cluster").indices.values():
            a, b = link_sets([sets[k] for k in at], regs[at], known[at], percent)
            found.append(pd.DataFrame({"a": nodes[at[a]], "b": nodes[at[b]]}))
        return pd.concat(found)
    return of_block


def _band_firsts(classes: DataFrame) -> DataFrame:
    """Each document with the smallest ones that it shares register bands with, and the number of those bands."""
    bands = classes.select("node", F.explode("bands").alias("band"))
    first = bands.groupBy("band").agg(F.min("node").alias("first"), F.count("*").alias("n")).where("n > 1")
    return bands.join(first, "band").where("node != first").groupBy("node", "first").agg(F.count("*").alias("shared"))


def _blocks_needed(rows: Column) -> Column:
    """How many blocks the marked rows of a group fill."""
    return F.ceil(F.greatest(F.count_if(rows) / BLOCK_DOCUMENTS, F.sum(F.when(rows, F.col("n_bytes")).otherwise(0)) / BLOCK_TEXT_BYTES)).cast("int")


def _first_meetings(members: DataFrame, firsts: DataFrame) -> DataFrame:
    """For clusters larger than a block: each document meets the one it shares most bands with, which is open to all of its group."""
    large = members.groupBy("cluster").agg(_blocks_needed(F.lit(True)).alias("parts")).where("parts > 1").select("cluster")
    inside = members.join(large, "cluster").drop("cluster")
    best = firsts.groupBy("node").agg(F.max_by("first", F.struct("shared", -F.col("first"))).alias("cluster"))
    guests = inside.join(best, "node")
    hosts = inside.join(guests.select(F.col("cluster").alias("node")).distinct(), "node").withColumn("cluster", F.col("node"))
    return (guests.withColumn("open", F.lit(False)).unionByName(hosts.withColumn("open", F.lit(True)))
            .withColumn("known", F.col("node")))


def _remaining_meetings(members: DataFrame, links: DataFrame) -> DataFrame:
    """Clusters that ``links`` leave in several groups: all documents but those of the largest group are open."""
    grouped = (members.join(connected_components(links), "node", "left")
               .withColumn("known", F.coalesce("component", "node")).drop("component"))
    largest = (grouped.groupBy("cluster", "known").agg(F.count("*").alias("n")).groupBy("cluster")
               .agg(F.max_by("known", F.struct("n", "known")).alias("largest"), F.count("*").alias("groups")).where("groups > 1"))
    return grouped.join(largest, "cluster").withColumn("open", F.col("known") != F.col("largest")).drop("largest", "groups")


def _blocks(meetings: DataFrame) -> DataFrame:
    """Deal clusters to blocks so that open documents meet all others of their cluster; small clusters share a block."""
    total = meetings.agg(F.sum("n_bytes")).first()[0] or 0
    sizes = meetings.groupBy("cluster").agg(
        _blocks_needed(F.lit(True)).alias("parts"), _blocks_needed(~F.col("open")).alias("closed_parts"), _blocks_needed(F.col("open")).alias("open_parts"))
    # Closed parts are numbered before open ones; two parts meet unless both are closed.
    part = F.when(F.col("open"), F.col("closed_parts") + F.pmod(F.xxhash64("node"), "open_parts")).otherwise(F.pmod(F.xxhash64("node"), "closed_parts"))
    others = F.sequence(F.when(F.col("open"), 0).otherwise(F.col("closed_parts")), F.col("closed_parts") + F.col("open_parts") - 1)
    return (meetings.join(sizes, "cluster").withColumn("part", part.cast("int"))
            .withColumn("other", F.explode(F.when(F.col("parts") == 1, F.array(F.lit(0))).otherwise(F.array_except(others, F.array("part")))))
            .withColumn("block", F.when(F.col("parts") == 1, F.pmod(F.xxhash64("cluster"), F.lit(4 * total // BLOCK_TEXT_BYTES + 1)))
                        .otherwise(F.xxhash64("cluster", F.least("part", "other"), F.greatest("part", "other"))))
            .select("node", "text_key", "cluster", "known", "block"))


def near_duplicates(docs: DataFrame, text: Column | str = "text", doc_id: Column | str = "doc_id", *,
                    width: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id (smallest linked doc_id) and kept.

    Words are runs between ASCII white space with A-Z lower-cased, shingles
    ``width`` of them, and documents are linked at a Jaccard similarity of
    ``percent`` or more. A text with fewer words is one shingle. Null, empty
    and blank texts have no shingle, are linked with nothing and are kept.
    Rows that repeat a doc_id count as one document; a row without doc_id
    keeps a null component and is never linked with others.

    Copies are folded first by a shuffle-combined minimum, so a large group of
    copies costs one representative. What can't be folded is compared in
    blocks of bounded size, and only links between groups leave a block.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id") if isinstance(doc_id, str) else doc_id.alias("doc_id"),
                       F.col(text).alias("text") if isinstance(text, str) else text.alias("text"))
    docs = docs.withColumn("text_key", F.xxhash64("text"))
    signed = cut_lineage(docs.withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")).mapInArrow(
        _signatures(width), "doc_id long, text_key long, n_bytes long, n_shingles long, set_a long, set_b long, bands array<long>"))
    one_set = ["n_shingles", "set_a", "set_b"]
    classes = cut_lineage(signed.where("n_shingles > 0 and doc_id is not null").groupBy(*one_set)
                          .agg(F.min(F.struct("doc_id", "text_key", "n_bytes", "bands")).alias("first"))
                          .select(*one_set, F.col("first.doc_id").alias("node"), "first.text_key", "first.n_bytes", "first.bands"))
    firsts = cut_lineage(_band_firsts(classes))
    clusters = connected_components(firsts.select("node", "first")).withColumnRenamed("component", "cluster")
    members = cut_lineage(classes.select("node", "text_key", "n_bytes").join(clusters, "node"))
    # All texts are shuffled once here, whatever their size; both comparisons then read those of cluster members only.
    texts = store_rows(docs.withColumnRenamed("doc_id", "node").join(members.select("node", "text_key"), ["node", "text_key"], "left_semi"), "near-texts")

    def compare(meetings: DataFrame) -> DataFrame:
        met = _blocks(meetings).join(texts, ["node", "text_key"])
        return cut_lineage(met.groupBy("block").applyInPandas(_block_links(width, percent), "a long, b long"))

    links = compare(cut_lineage(_first_meetings(members, firsts)))
    links = links.union(compare(cut_lineage(_remaining_meetings(members, links))))
    named = signed.join(classes.select(*one_set, "node"), one_set, "left")
    component = F.when(F.col("n_shingles") > 0, F.coalesce("component", "node")).otherwise(F.col("doc_id"))
    return (named.join(connected_components(links), "node", "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))
