"""Near-duplicate groups: an n-gram Jaccard join by T-occurrence search.

Texts link when their sets of five-word shingles have a Jaccard similarity of at
least 75%. Two such sets share several of each other's rarest shingles (the
prefix), so texts that share too few with any other are set aside, and the rest
meet in blocks by prefix shingle. In a block, inverted lists
are searched for the sets that occur often enough (T times) on a query's lists:
the short lists are merged, the few longest are only probed by binary search for
the candidates left (DivideSkip).

Only groups are wanted, so texts known to be connected are not compared again.
That keeps a group of many near copies from costing all of its pairs, and loses
no connection: every pair that shares a prefix shingle is either compared or
already in one group.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from closingbell.llm.components import connected_components
from closingbell.llm.text import expand_texts, lower_words, map_texts
from closingbell.session import work_dir

SHINGLE = 5
PERCENT = 75
#: Share of its shingles that a text must have in common with others within the prefix.
PREFIX_PERCENT = 12
MIX = np.uint64(0x9E3779B97F4A7C15)
#: Most shingles that one search task indexes, unless a single text has more.
PART_SHINGLES = 500_000
#: Slots of the table that marks which texts share a prefix shingle; bounds what is sent to tasks.
SLOTS = 1 << 22


def hashed_shingles(found: list[bytes]) -> np.ndarray:
    """The hashes of all shingles of a text, from its words."""
    if not found:
        return np.empty(0, np.uint64)
    width = min(SHINGLE, len(found))
    hashes = np.fromiter(map(xxh3_64_intdigest, found), np.uint64, len(found))
    count = len(found) - width + 1
    mixed = np.full(count, width, np.uint64)
    for offset in range(width):
        mixed ^= hashes[offset : offset + count]
        mixed *= MIX
        mixed ^= mixed >> np.uint64(29)
    return mixed


def shingle_bytes(found: list[bytes]) -> np.ndarray:
    """The length of each shingle, without spaces."""
    ends = np.zeros(len(found) + 1, np.int64)
    np.cumsum(np.fromiter(map(len, found), np.int64, len(found)), out=ends[1:])
    width = min(SHINGLE, len(found))
    return ends[width:] - ends[:-width]


def shingles(text: str | None) -> np.ndarray:
    """The distinct shingles of a text, hashed and sorted."""
    values = np.sort(hashed_shingles(lower_words(text)))
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


def signature(values: np.ndarray) -> int:
    """A signed 64-bit name of a set of shingles."""
    return int(np.uint64(xxh3_64_intdigest(values.tobytes())).view(np.int64))


def prefix(values: np.ndarray, length: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first shingles in a common order, of which a similar set shares at least 12% of the smaller size.

    They come in two arrays, those outside `common` and those in it. `values`
    and `common` are sorted. With d shingles missing from the other set at most,
    the first d + k hold k common ones.

    Any order common to all texts is exact. Shingles found in many texts come
    last and long ones first, since long words seldom meet by chance.
    """
    size = len(values)
    missing = size - -(-PERCENT * size // 100)
    taken = missing + -(-PREFIX_PERCENT * size // 100)
    last = np.zeros(size, bool)
    if len(common):
        last = common[np.minimum(np.searchsorted(common, values), len(common) - 1)] == values
    # Lengths beyond 16 bits count as equal; sorting is stable, so equal lengths stay in order of value.
    order = np.argsort(np.where(last, 1, -np.minimum(length, 32_767)).astype(np.int16), kind="stable")[:taken]
    return values[order[~last[order]]], values[order[last[order]]]


def common_shingles(documents: DataFrame, sample_rows: int = 10_000, least: int = 8, most: int = 100_000) -> np.ndarray:
    """Shingles that several different texts of a sample have.

    They set the order in which shingles are looked at, and are known to be shared.
    """
    share = sample_rows / max(documents.count(), 1)
    sample = documents.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000) + 1)

    def listed(text: str | None) -> tuple[int, np.ndarray]:
        values = shingles(text)
        return signature(values), values.view(np.int64)

    sets = map_texts(sample, listed, "node long, shingles array<long>").dropDuplicates(["node"])
    frequent = sets.select(F.explode("shingles").alias("shingle")).groupBy("shingle").count().where(F.col("count") >= least)
    table = frequent.orderBy(F.desc("count"), "shingle").limit(most).toArrow()
    return np.sort(table.column("shingle").to_numpy().view(np.uint64))


def link_sets(sets: list[np.ndarray]) -> np.ndarray:
    """For each set, the index of a set that stands for its group of linked sets.

    `sets` are sorted arrays. Sets are queried by ascending size against the
    smaller ones, so a partner must occur on at least 75% of the query's lists.
    """
    rank = np.argsort([len(values) for values in sets], kind="stable")
    sets = [sets[i] for i in rank]
    total = len(sets)
    sizes = np.array([len(values) for values in sets], np.int64)
    owners = np.repeat(np.arange(total), sizes)
    _, lists, lengths = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    order = np.lexsort((owners, lists))
    postings = owners[order]
    keyed = lists[order] * total + postings
    starts = np.cumsum(lengths) - lengths
    ends = np.cumsum(sizes)
    root = np.arange(total)
    for query in range(1, total):
        own = lists[ends[query] - sizes[query] : ends[query]]
        own = own[lengths[own] > 1]
        needed = -(-PERCENT * sizes[query] // 100)
        if len(own) < needed:
            continue
        own = own[np.argsort(lengths[own], kind="stable")]
        probed = int(needed / (0.01 * np.log2(lengths[own[-1]] + 1) + 1))
        probed = min(probed, needed - 1)
        short, long = own[: len(own) - probed], own[len(own) - probed :]
        spans = lengths[short]
        entries = np.repeat(starts[short] - np.cumsum(spans) + spans, spans) + np.arange(spans.sum())
        occurs = np.bincount(postings[entries], minlength=total)
        left = np.flatnonzero(occurs[:query] >= needed - probed)
        left = left[(100 * sizes[left] >= PERCENT * sizes[query]) & (root[left] != root[query])]
        left = left[np.argsort(-occurs[left], kind="stable")]
        while len(left):
            some, left = left[:8], left[8:]
            wanted = (long[:, None] * total + some).ravel()
            place = np.minimum(np.searchsorted(keyed, wanted), len(keyed) - 1)
            shared = occurs[some] + (keyed[place] == wanted).reshape(-1, len(some)).sum(axis=0)
            for partner in some[100 * shared >= PERCENT * (sizes[some] + sizes[query] - shared)]:
                root[root == root[partner]] = root[query]
            left = left[root[left] != root[query]]
    result = np.empty(total, np.int64)
    result[rank] = rank[root]
    return result


def search_blocks(blocks: DataFrame, sets: DataFrame) -> DataFrame:
    """Links (node, other) between the sets that share a block and part."""

    def search(table: pa.Table) -> pa.Table:
        nodes = table.column("node").to_numpy()
        linked = link_sets([value.values.to_numpy() for value in table.column("shingles")])
        moved = linked != np.arange(len(linked))
        return pa.table({"node": nodes[moved], "other": nodes[linked[moved]]})

    return blocks.join(sets, "node").groupBy("block", "part").applyInArrow(search, "node long, other long")


def spread(members: DataFrame) -> DataFrame:
    """Blocks cut into parts of bounded size, from rows (block, node, size, everywhere).

    A block is cut into slices, and a part is a pair of them. Rows marked
    `everywhere` meet all rows of the block in some part; the others need not
    meet each other.
    """

    def slices(rows: Column) -> Column:
        return F.ceil(F.coalesce(F.sum(F.when(rows, F.col("size"))), F.lit(0)) / (PART_SHINGLES // 2)).cast("int")

    everywhere = F.col("everywhere")
    counted = members.groupBy("block").agg(
        slices(everywhere).alias("moving"), slices(~everywhere).alias("fixed"), F.count("*").alias("rows")
    )
    total = F.col("moving") + F.col("fixed")
    place = F.xxhash64("node")
    own = F.when(everywhere, F.pmod(place, F.col("moving"))).otherwise(F.col("moving") + F.pmod(place, F.col("fixed")))
    met = F.sequence(F.lit(0), F.when(everywhere, total).otherwise(F.col("moving")) - 1)
    placed = members.join(counted.where("rows > 1"), "block").withColumn("own", own)
    met = F.filter(met, lambda other: (other != F.col("own")) | (total == 1))
    part = F.concat_ws("-", F.least("own", "other"), F.greatest("own", "other"))
    return placed.withColumn("other", F.explode(met)).select("block", "node", part.alias("part"))


def similar_groups(documents: DataFrame, work: str) -> DataFrame:
    """Per document row: doc_id, n_shingles and component_id.

    component_id is the smallest doc_id that links lead to, the row's own
    included. Texts shorter than five words are one shingle; null and empty texts
    have none and stand alone. Intermediate tables are written under `work`.
    """
    spark = documents.sparkSession

    def keep(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    columns = "n_shingles long, node long, rare array<long>, common array<long>"
    named = keep(map_texts(documents, described(common_shingles(documents)), columns), "named")
    shared = keep(shared_prefixes(named).withColumn("component", F.col("node")), "shared-0")
    for step in (1, 2):
        shared = keep(with_partners(shared, least_in_prefix), f"shared-{step}")

    # First each text meets the others that have the same smallest shared shingle.
    marks = shared.select(F.pmod("node", F.lit(SLOTS)).cast("int").alias("slot")).distinct().toArrow()
    marked = np.zeros(SLOTS, bool)
    marked[marks.column("slot").to_numpy()] = True
    sets = keep(expand_texts(documents, once(marked), "node long, shingles array<long>").drop("doc_id").dropDuplicates(["node"]), "sets")
    sizes = shared.groupBy("node").agg(F.min("key").alias("block"), F.first("size").alias("size"))
    pivots = sizes.groupBy("block").agg(F.min("node").alias("pivot"))
    first = sizes.join(pivots, "block").withColumn("everywhere", F.col("node") == F.col("pivot"))
    links = keep(search_blocks(spread(first), sets), "links-1")
    groups = connected_components(links, f"{work}/groups-1")

    # Then those that share enough shingles with texts they are not yet known to be connected to:
    # first by their prefixes, then by their whole sets. They meet by their rarest shingles.
    rest = shared.drop("component").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    rest = keep(with_partners(rest, least_in_prefix), "rest-1")
    rest = sets.join(rest.select("node", "size", "component").distinct(), "node").select(
        "node", F.explode("shingles").alias("key"), "size", "component"
    )
    for step in (2, 3):
        rest = keep(with_partners(rest, least_in_all), f"rest-{step}")
    rest = keep(with_partners(rarest(rest), lambda size: F.lit(1)), "rarest")
    pivots = rest.groupBy("key").agg(F.min("node").alias("pivot"))
    blocks = connected_components(rest.join(pivots, "key").select("node", "pivot"), f"{work}/blocks")
    members = rest.select("node", "size", "component").distinct().join(blocks.toDF("node", "block"), "node")
    largest = members.groupBy("block", "component").count().groupBy("block").agg(
        F.max_by("component", F.struct("count", "component")).alias("largest")
    )
    second = members.join(largest, "block").withColumn("everywhere", F.col("component") != F.col("largest"))
    more = keep(search_blocks(spread(second), sets), "links-2")
    groups = connected_components(links.union(more), f"{work}/groups-2")

    texts = named.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("first"))
    texts = texts.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    lowest = texts.groupBy("component").agg(F.min("first").alias("component_id"))
    return named.join(texts.join(lowest, "component").select("node", "component_id"), "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def described(common: np.ndarray) -> Callable[[str | None], tuple]:
    """For a text: the size of its set, the set's name, and its prefix shingles outside and in `common`.

    Copies of a text that the task has already seen have no prefix.
    """
    seen: set[int] = set()

    def describe(text: str | None) -> tuple[int, int | None, np.ndarray | None, np.ndarray | None]:
        found = lower_words(text)
        if not found:
            return 0, None, None, None
        hashed = hashed_shingles(found)
        order = np.argsort(hashed)
        values = hashed[order]
        first = np.append(True, values[1:] != values[:-1])
        values = values[first]
        node = signature(values)
        if node in seen:
            return len(values), node, None, None
        if len(seen) > 1_000_000:
            seen.clear()
        seen.add(node)
        rare, shared = prefix(values, shingle_bytes(found)[order[first]], common)
        return len(values), node, rare.view(np.int64), shared.view(np.int64)

    return describe


def shared_prefixes(named: DataFrame) -> DataFrame:
    """(key, node, size): prefix shingles that at least two different sets have.

    Those in the column `common` are known to be shared and are not compared, so
    that no task gets all texts with one phrase.
    """

    def listed(column: str) -> DataFrame:
        return named.select(F.explode(column).alias("key"), "node", F.col("n_shingles").cast("int").alias("size"))

    same = Window.partitionBy("key")
    several = listed("rare").withColumn("several", F.min("node").over(same) != F.max("node").over(same))
    return several.where("several").drop("several").distinct().union(listed("common").distinct())


def least_in_all(size: Column) -> Column:
    """How many shingles of a text with `size` a similar text has at least."""
    return F.ceil(size * PERCENT / 100)


def least_in_prefix(size: Column) -> Column:
    """How many of them lie in both prefixes; the similar text may be the smaller one."""
    return F.ceil(least_in_all(size) * PREFIX_PERCENT / 100)


def with_partners(shared: DataFrame, least: Callable[[Column], Column]) -> DataFrame:
    """The rows (key, node, size, component) that can still lead to a similar text of another component.

    Such a text shares at least `least` of the listed shingles, so texts with
    fewer that other components have too are dropped.
    """
    several = shared.groupBy("key").agg((F.min("component") != F.max("component")).alias("several"))
    left = shared.join(several.where("several").select("key"), "key", "left_semi")
    enough = left.groupBy("node").agg((F.count("*") >= least(F.first("size"))).alias("enough"))
    return left.join(enough.where("enough").select("node"), "node", "left_semi")


def rarest(shared: DataFrame) -> DataFrame:
    """The rows of each text's rarest shingles, as many as needed to hold one of every similar text.

    A similar text has at least `least_in_all` of the shingles listed, so the
    rarest that both have is followed by all but one of these.
    """
    frequency = shared.groupBy("key").agg(F.count("*").alias("texts"))
    own = Window.partitionBy("node")
    return (
        shared.join(frequency, "key")
        .withColumn("place", F.row_number().over(own.orderBy("texts", "key")))
        .withColumn("listed", F.count("*").over(own))
        .where(F.col("place") <= F.col("listed") - least_in_all(F.col("size")) + 1)
        .select(*shared.columns)
    )


def once(marked: np.ndarray) -> Callable[[str | None], list[tuple[int, np.ndarray]]]:
    """The set of a text if its slot is marked, skipping copies already seen by the task."""
    seen: set[int] = set()

    def find(text: str | None) -> list[tuple[int, np.ndarray]]:
        values = shingles(text)
        node = signature(values)
        if not len(values) or not marked[node % SLOTS] or node in seen:
            return []
        if len(seen) > 1_000_000:
            seen.clear()
        seen.add(node)
        return [(node, values.view(np.int64))]

    return find


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate group of every document of the corpus."""
    return similar_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"), work_dir(spark, "near-duplicates"))
