"""Near-duplicate documents by SuperMinHash, banding, exact verification and union-find.

1. Each text becomes its set of distinct word shingles, a SuperMinHash signature of it and,
   from the signature, band keys. Texts with equal sets are one candidate from then on.
2. Candidates that share a band key are linked to the smallest id with that key, so a
   key held by n candidates costs n links, never all pairs. Union-find turns them into clusters.
3. A cluster's full shingle sets meet in blocks of bounded size, every block with every other
   of its cluster. A block's shared shingles are counted exactly, and of the links
   that reach the threshold a spanning forest leaves the task.
4. Union-find over those forests gives the final groups.

Two texts at the threshold share no band key with a probability below one in 100,000 (20
bands of 5 slots); every pair within a cluster is compared on its full sets.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trilha.llm.staging import staged
from trilha.llm.superminhash import superminhash
from trilha.llm.union_find import Forest, components
from trilha.llm.words import mix, shingle_sets, small_batches

BLOCK_DOCUMENTS = 1000
BLOCK_CHARACTERS = 4_000_000


def _sketcher(shingle_words: int, bands: int, rows: int):
    def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        salts = mix(np.arange(1, rows + 1, dtype=np.uint64)) | np.uint64(1)
        numbers = np.arange(bands, dtype=np.uint64)
        for batch in small_batches(batches):
            sizes, digests, keys = [], [], []
            for elements in shingle_sets(batch["text"], shingle_words):
                sizes.append(len(elements))
                digests.append((elements.sum(dtype=np.uint64), mix(elements).sum(dtype=np.uint64)))
                slots = superminhash(elements, bands * rows).reshape(bands, rows).astype(np.uint64)
                keys.append(mix((mix(slots + np.uint64(1)) * salts).sum(axis=1, dtype=np.uint64) + numbers))
            first, second = np.array(digests, np.uint64).reshape(-1, 2).view(np.int64).T
            flat = np.concatenate(keys or [np.empty(0, np.uint64)]).view(np.int64)
            offsets = np.arange(len(sizes) + 1, dtype=np.int32) * bands
            yield pa.record_batch({
                "id": batch["id"].cast(pa.int64()), "n_shingles": pa.array(sizes, pa.int64()),
                "set_a": pa.array(first.copy()), "set_b": pa.array(second.copy()),
                "bands": pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat)),
            })

    return sketch


def exact_links(sets: list[np.ndarray], percent: int) -> Forest:
    """A spanning forest, over positions in sets, of all pairs whose Jaccard similarity is at least percent/100."""
    forest = Forest()
    sizes = np.array([len(s) for s in sets])
    owners = np.repeat(np.arange(len(sets)), sizes)
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(codes, kind="stable")
    holders, begins = owners[order], np.searchsorted(codes[order], np.arange(codes.max() + 2))
    ends = np.cumsum(sizes)
    for i in range(len(sets) - 1):
        own = codes[ends[i] - sizes[i] : ends[i]]
        starts, counts = begins[own], begins[own + 1] - begins[own]
        steps = np.repeat(starts - np.concatenate(([0], np.cumsum(counts)[:-1])), counts) + np.arange(counts.sum())
        shared = np.bincount(holders[steps], minlength=len(sets))[i + 1 :]
        for j in np.flatnonzero(100 * shared >= percent * (sizes[i] + sizes[i + 1 :] - shared)):
            forest.link(i, i + 1 + int(j))
    return forest


def _block_linker(shingle_words: int, percent: int):
    def link(block: pa.Table) -> pa.Table:
        ids = block["id"].to_pylist()
        sets = [s for batch in small_batches(block.select(["text"]).to_batches(), 100) for s in shingle_sets(batch["text"], shingle_words)]
        links = exact_links(sets, percent).links()
        return pa.table({"a": pa.array([ids[a] for a, _ in links], pa.int64()), "b": pa.array([ids[b] for _, b in links], pa.int64())})

    return link


def near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
    shingle_words: int = 5, percent: int = 85, bands: int = 20, rows: int = 5,
) -> DataFrame:
    """One row per document: id, n_shingles, component_id (smallest id of its group) and kept.

    Documents are linked when their shingle sets have a Jaccard similarity of at least
    percent/100. Texts with fewer words than a shingle count as one shingle; null, empty and
    blank texts have none and are linked with nothing. Rows with a null id are left out. Rows
    that repeat an id and a text are one document each and get equal results.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).where("id IS NOT NULL")
    sketches = staged(
        texts.mapInArrow(_sketcher(shingle_words, bands, rows), "id long, n_shingles long, set_a long, set_b long, bands array<long>"),
        "sketches",
    )
    key = ["n_shingles", "set_a", "set_b"]
    distinct = staged(sketches.where("n_shingles > 0").groupBy(*key).agg(F.min(F.struct("id", "bands")).alias("first")), "distinct")
    banded = distinct.select("first.id", F.explode("first.bands").alias("band"))
    hubs = staged(banded.groupBy("band").agg(F.min("id").alias("hub"), F.count("*").alias("n")).where("n > 1").drop("n"), "hubs")
    candidates = banded.join(hubs, "band").where("id != hub").select(F.col("id").alias("a"), F.col("hub").alias("b")).distinct()

    linked = components(candidates)
    clusters = linked.unionByName(linked.select(F.col("component").alias("id"), "component").distinct())
    members = staged(texts.join(clusters, "id"), "members")
    blocks = members.groupBy("component").agg(
        F.greatest(F.ceil(F.count("*") / BLOCK_DOCUMENTS), F.ceil(F.sum(F.length("text")) / BLOCK_CHARACTERS)).cast("int").alias("blocks")
    )
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    met = (
        members.join(blocks, "component").withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(F.struct("component", F.least("own", "other"), F.greatest("own", "other")).alias("pair"), "id", "text")
    )  # one key for all three: grouped by columns, the pairs of a cluster would stay in the task of its component
    # staged, so that comparing and merging links don't hold Python workers side by side
    links = staged(met.groupBy("pair").applyInArrow(_block_linker(shingle_words, percent), "a long, b long"), "similar")

    groups = components(links)
    of_set = distinct.select(*key, F.col("first.id").alias("id")).join(groups, "id", "left").select(*key, F.coalesce("component", "id").alias("component"))
    return (
        sketches.drop("bands").join(staged(of_set, "components"), key, "left")
        .select(F.col("id").alias(id_column), "n_shingles", F.coalesce("component", "id").alias("component_id"))
        .withColumn("kept", F.col(id_column) == F.col("component_id"))
    )
