"""Join documents whose sets of word n-grams have a high Jaccard similarity.

Features that only one set has can't be in an intersection. They are counted and put aside first,
which uses up part of the difference that a similar pair may have. For the rest, PartEnum
signatures are used: the feature domain is divided into parts, the same ones for all sets of a
size band, and a signature is a subset of parts with the features found there. Two similar sets
differ in few parts. If each set lists one more signature than that, rarest first, they share one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from reelhouse.llm.batches import WHITE_SPACE, joined, mix64, pack, pieces, span_hashes, utf8, words_of
from reelhouse.session import checkpoint_dir, new_run_dir

KEY_BYTES = 5
KEY_BITS = np.uint64(8 * KEY_BYTES)
MAP_WORDS = 16
COARSE = 256  # from this size on a part holds one to two features; below, each feature is a part


def shingle_sets(texts: list[bytes], words: int) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of each text's word n-grams; a text with fewer words is one n-gram."""
    hashes, counts = words_of(texts, WHITE_SPACE)
    sizes = np.where(counts >= words, counts - words + 1, np.minimum(counts, 1))
    first = np.repeat(np.cumsum(counts) - counts, sizes)
    within = np.arange(len(first)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    starts = first + within
    shingles = span_hashes(hashes, starts, starts + np.repeat(np.minimum(counts, words), sizes))
    for own in np.split(shingles, np.cumsum(sizes)[:-1]):
        yield np.unique(own)


def set_id(features: np.ndarray) -> np.uint64:
    """Names a set by its features; equal sets have equal names."""
    return np.bitwise_xor.reduce(mix64(features))


def _sets(docs: DataFrame, words: int) -> DataFrame:
    """Size and name of each document's set; an empty set has no name."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = utf8(batch["text"].to_pylist())
            found = [x for a, b in pieces(texts) for x in shingle_sets(texts[a:b], words)]
            names = [int(set_id(x).astype(np.int64)) if len(x) else None for x in found]
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array([len(x) for x in found], pa.int64()), pa.array(names, pa.int64())], ["id", "size", "set_id"])

    schema = StructType([docs.schema["id"], StructField("size", LongType()), StructField("set_id", LongType())])
    return docs.select("id", "text").mapInArrow(measure, schema)


def _features(docs: DataFrame, words: int, shards: int) -> DataFrame:
    """The features of all sets, packed in one row for each shard and piece of a batch."""
    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = utf8(batch["text"])
            for a, b in pieces(texts):
                found = {set_id(x): x for x in shingle_sets(texts[a:b], words) if len(x)}
                if not found:
                    continue
                names, sizes = np.array(list(found), np.uint64), np.array([len(x) for x in found.values()], np.uint64)
                keys = np.concatenate(list(found.values()))
                owner = np.repeat(np.arange(len(names)), sizes.astype(np.int64))
                yield _packed("shard", ((keys >> KEY_BITS) % np.uint64(shards)).astype(np.int64), names, sizes, owner, keys=(keys, KEY_BYTES))

    return docs.select("text").mapInPandas(spread, "shard int, sets binary, sizes binary, counts binary, keys binary")


def _packed(by: str, group: np.ndarray, names: np.ndarray, sizes: np.ndarray, owner: np.ndarray, **values) -> pd.DataFrame:
    """One row per group: its sets with their sizes and number of entries, and the entries' values."""
    order = np.lexsort((owner, group))
    group, owner = group[order], owner[order]
    values = {k: (v[order], width) for k, (v, width) in values.items()}
    bounds = np.flatnonzero(np.diff(group, prepend=-1, append=-1))
    rows = []
    for a, b in zip(bounds, bounds[1:], strict=False):
        own, counts = np.unique(owner[a:b], return_counts=True)
        rows.append({by: group[a], "sets": pack(names[own], 8), "sizes": pack(sizes[own], 4), "counts": pack(counts, 4)}
                    | {k: pack(v[a:b], width) for k, (v, width) in values.items()})
    return pd.DataFrame(rows)


def _shared(features: DataFrame, shards: int) -> DataFrame:
    """Keep the features that two or more sets have, with how many have them, packed by set."""
    def share(shard: pd.DataFrame) -> pd.DataFrame:
        counts = joined(shard["counts"], 4).astype(np.int64)
        names, at = np.unique(joined(shard["sets"], 8), return_inverse=True)
        sizes = np.zeros(len(names), np.uint64)
        sizes[at] = joined(shard["sizes"], 4)
        # A feature and a set's number fit one value as long as a shard has under 2**24 sets.
        keys, owner = joined(shard["keys"], KEY_BYTES), np.repeat(at, counts)
        order = np.lexsort((owner, keys))
        keys, owner = keys[order], owner[order]
        fresh = np.append(True, (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1]))
        keys, owner = keys[fresh], owner[fresh]
        starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        holders = np.diff(starts, append=len(keys))
        holders = np.repeat(holders, holders)
        kept = holders > 1
        out = _packed("bucket", (names[owner[kept]] % np.uint64(shards)).astype(np.int64), names, sizes, owner[kept],
                      keys=(keys[kept], KEY_BYTES), rarity=((8 * np.log2(holders[kept])).astype(np.uint64), 1))
        out["shard"] = shard["shard"].iloc[0]
        return out.reindex(columns=["bucket", "shard", "sets", "sizes", "counts", "keys", "rarity"])

    return features.groupBy("shard").applyInPandas(
        share, "bucket int, shard int, sets binary, sizes binary, counts binary, keys binary, rarity binary")


def signatures(features: np.ndarray, rarity: np.ndarray, size: int, differences: int) -> np.ndarray:
    """Signatures of a set in its own size band, and in the next one if a similar set can lie there.

    ``differences`` is the most features in which a similar set can differ from these.
    """
    found = []
    band = size.bit_length()
    for level in {band, (size * 5 // 4).bit_length()}:
        parts = mix64(features ^ np.uint64(level))
        if 1 << level > COARSE:
            parts = parts >> np.uint64(65 - level)
        part, at = np.unique(parts, return_inverse=True)
        content = np.zeros(len(part), np.uint64)
        np.add.at(content, at, mix64(features))
        rarest = np.full(len(part), 255, np.uint8)
        np.minimum.at(rarest, at, rarity.astype(np.uint8))
        name = mix64(content + mix64(part + np.uint64(level)))
        found.append(name[np.lexsort((name, rarest))][: differences + 1])
    return np.concatenate(found)


def bit_map(features: np.ndarray) -> np.ndarray:
    """Words with a bit set for each feature's hash; maps differ in no more bits than the sets in features."""
    h = mix64(features)
    out = np.zeros(MAP_WORDS, np.uint64)
    np.bitwise_or.at(out, ((h >> np.uint64(32)) % np.uint64(MAP_WORDS)).astype(np.int64), np.uint64(1) << (h & np.uint64(63)))
    return out


def _candidates(shared: DataFrame, percent: int) -> DataFrame:
    """Sets that can have a similar one, with their shared features and signatures."""
    def gather(bucket: pd.DataFrame) -> pd.DataFrame:
        counts = joined(bucket["counts"], 4).astype(np.int64)
        shard = np.repeat(bucket["shard"].to_numpy(np.uint64), [len(x) // KEY_BYTES for x in bucket["keys"]])
        keys = joined(bucket["keys"], KEY_BYTES) | shard << KEY_BITS
        names, at = np.unique(joined(bucket["sets"], 8), return_inverse=True)
        sizes = np.zeros(len(names), np.int64)
        sizes[at] = joined(bucket["sizes"], 4)
        owner = np.repeat(at, counts)
        held = np.bincount(owner, minlength=len(names))
        enough = 100 * held >= percent * sizes
        own = enough[owner]
        owner, keys, rarity = owner[own], keys[own], joined(bucket["rarity"], 1)[own]
        order = np.lexsort((keys, owner))
        owner, keys, rarity = owner[order], keys[order], rarity[order]
        rows = []
        bounds = np.flatnonzero(np.diff(owner, prepend=-1, append=-1))
        for a, b in zip(bounds, bounds[1:], strict=False):
            size = int(sizes[owner[a]])
            alone = size - (b - a)
            # A partner has at most 100/percent times the size, and then holds the whole set.
            differences = size * (100 - percent) // percent - alone
            if differences >= 0:
                rows.append((names[owner[a]].astype(np.int64), size, alone, bit_map(keys[a:b]).astype(np.int64), keys[a:b].tobytes(),
                             signatures(keys[a:b], rarity[a:b], size, differences).astype(np.int64)))
        return pd.DataFrame(rows, columns=["set_id", "size", "alone", "map", "features", "signatures"])

    return shared.groupBy("bucket").applyInPandas(
        gather, "set_id long, size long, alone long, map array<long>, features binary, signatures array<long>")


def _possible(a: str, b: str, percent: int) -> Column:
    """Whether two sets can be similar, by their sizes and the features that only they have."""
    size, other = F.col(f"{a}.size"), F.col(f"{b}.size")
    most = F.least(size - F.col(f"{a}.alone"), other - F.col(f"{b}.alone"))
    return (100 + percent) * most >= percent * (size + other)


def _alike(a: str, b: str, percent: int) -> Column:
    """Whether two sets can be similar, by their bit maps and the features that only they have."""
    bits = sum((F.bit_count(F.col(f"{a}.map")[i].bitwiseXOR(F.col(f"{b}.map")[i])) for i in range(MAP_WORDS)),
               F.col(f"{a}.alone") + F.col(f"{b}.alone"))
    return (100 + percent) * bits <= (100 - percent) * (F.col(f"{a}.size") + F.col(f"{b}.size"))


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose exact similarity is high enough."""
    @F.pandas_udf("long")
    def common(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for left, right in batches:
            yield pd.Series([len(np.intersect1d(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), assume_unique=True))
                             for x, y in zip(left, right, strict=True)], dtype="int64")

    side = lambda name: sets.select(F.col("set_id").alias(name), F.col("size").alias(f"{name}_size"), F.col("features").alias(f"{name}_features"))
    return (pairs.join(side("a"), "a").join(side("b"), "b")
                 .withColumn("common", common("a_features", "b_features"))
                 .where((100 + percent) * F.col("common") >= percent * (F.col("a_size") + F.col("b_size")))
                 .select("a", "b"))


def components(links: DataFrame) -> DataFrame:
    """Smallest name that each linked set reaches: (set_id, component).

    Every round takes the smallest label next to a set and then that label's own label, so chains
    shrink fast. Labels are cut from their lineage in the shared checkpoint folder.
    """
    checkpoint_dir(links.sparkSession)
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).checkpoint()
    labels = both.groupBy(F.col("a").alias("set_id")).agg(F.min("b").alias("component")) \
                 .withColumn("component", F.least("set_id", "component")).checkpoint()
    while True:
        near = both.join(labels.withColumnRenamed("set_id", "b"), "b").groupBy(F.col("a").alias("set_id")).agg(F.min("component").alias("near"))
        step = labels.join(near, "set_id").select("set_id", F.col("component").alias("old"), F.least("component", "near").alias("component"))
        jump = labels.select(F.col("set_id").alias("component"), F.col("component").alias("further"))
        step = step.join(jump, "component", "left").select("set_id", "old", F.least("component", "further").alias("component")).checkpoint()
        labels = step.drop("old")
        if step.where("component != old").isEmpty():
            return labels


def _linked(sets: DataFrame, percent: int, path: str) -> DataFrame:
    """Group the candidate sets: (set_id, component) for every set with a link.

    First each set is held against the most typical set that it shares a signature with, then against the
    typical sets of signatures that still span several groups, and at last against every set of
    another group under such a signature. Most of a large group of near copies is joined
    by then, so it isn't paired in full.
    """
    spark = sets.sparkSession
    listed = sets.select("set_id", "size", "alone", F.explode("signatures").alias("signature"))
    best = F.min(F.struct("alone", "set_id", "size"))
    pair = [F.col("x.set_id").alias("a"), F.col("y.set_id").alias("b")]

    typical = listed.groupBy("signature").agg(best.alias("t"), F.count("*").alias("n")).where("n > 1").select("signature", "t.*")
    nearest = (listed.alias("x").join(typical.alias("y"), "signature").where(F.col("x.set_id") != F.col("y.set_id"))
                     .where(_possible("x", "y", percent)).groupBy(F.col("x.set_id").alias("a")).agg(F.min(F.struct("y.alone", "y.set_id")).alias("t"))
                     .select("a", F.col("t.set_id").alias("b")))
    _similar(nearest, sets, percent).write.parquet(f"{path}/links/step=0")
    for step in (1, 2):
        labels = components(spark.read.parquet(f"{path}/links").select("a", "b"))
        grouped = listed.join(labels, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
        mixed = grouped.groupBy("signature").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least < most")
        grouped = grouped.join(mixed.select("signature"), "signature", "left_semi").join(sets.select("set_id", "map"), "set_id")
        if step == 1:
            others = grouped.groupBy("signature").agg(F.min(F.struct("alone", "set_id", "size", "map", "component")).alias("t")).select("signature", "t.*")
            apart = F.col("x.component") != F.col("y.component")
        else:
            others, apart = grouped, F.col("x.component") < F.col("y.component")
        pairs = grouped.alias("x").join(others.alias("y"), "signature").where(apart & _possible("x", "y", percent) & _alike("x", "y", percent)).select(*pair).distinct()
        _similar(pairs, sets, percent).write.parquet(f"{path}/links/step={step}")
    return components(spark.read.parquet(f"{path}/links").select("a", "b"))


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                   percent: int = 80, shards: int | None = None) -> DataFrame:
    """Group documents linked by n-gram sets with a Jaccard similarity of ``percent`` or more.

    Returns ``id_col``, ``n_shingles`` (size of the row's set) and ``component_id`` (smallest id reachable over
    links). Words are divided by ASCII white space and compared after lower-casing A-Z. A text
    with fewer than ``words`` words is a single n-gram. Null, empty and blank texts have an empty set and are
    linked with nothing; their component is their own id. Rows with equal texts are linked, so a repeated id stays one
    component. ``shards`` sets how many tasks share the features; by default as many as shuffle partitions.

    Features are compared by 64-bit hashes.
    """
    spark = docs.sparkSession
    shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    path = new_run_dir(spark, "ngram_sets")
    _sets(docs, words).write.parquet(f"{path}/documents")
    _candidates(_shared(_features(docs, words, shards), shards), percent).write.parquet(f"{path}/candidates")
    members, sets = spark.read.parquet(f"{path}/documents"), spark.read.parquet(f"{path}/candidates")

    labels = _linked(sets, percent, path)
    members = members.join(labels, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    smallest = members.where("component is not null").groupBy("component").agg(F.min("id").alias("component_id"))
    return members.join(smallest, "component", "left").select(
        F.col("id").alias(id_col), F.col("size").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))
