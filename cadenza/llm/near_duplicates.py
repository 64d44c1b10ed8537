"""Near-duplicate documents by an exact Jaccard join on word shingles.

Two documents link when their shingle sets overlap by ``SHARE`` percent of their union.  Shingles are put
in one order for all documents, rare ones first.  Sets that link have to share an element among the first quarter, about, of
either, and two elements if one more is looked at.  The join treats sets by their size:

* small sets are entered under every pair of elements from that first part.  A shared pair is strong evidence,
  but pairs grow with the square of the size;
* large sets are entered under single elements, and the inverted lists are scanned.

The size at which lists become cheaper than pairs is computed from the sizes at hand.

Lists of near copies would yield all pairs of a group many times over.  So each list first links its members
to one of them, the one that is in most lists: a copy with few changes, which the others are likely to link with.
Once these links have formed components, only members of different ones are compared in full, and hardly any two of
them in more than one list; all others are known to be connected.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm.blocks import PACKED, Pile, unpack
from cadenza.llm.components import connected_components
from cadenza.llm.words import distinct, hash_windows, hash_words, mix, split_words, text_slices
from cadenza.session import checkpointed, ship_package

SHINGLE = 5
SHARE = 75
#: What it costs to scan a list entry, compared with writing one.
SCAN_COST = 2.0
#: Postings of one index block, about.
BLOCK_POSTINGS = 1_000_000
#: Elements that a task gathers before it counts or sends them.
PILE = 1_000_000
#: Frequent shingles that are broadcast to order the others before them, at most, and how often a pile of documents must hold one.
MOST_FREQUENT = 1_000_000
OFTEN = 4
#: Bytes of a chunk of list members that are compared in one task, about, and what a member counts besides its bitmap.
CHUNK_BYTES = 1 << 20
MEMBER_BYTES = 128
#: Earlier lists that a member knows of, to leave out pairs which met there; pairs that first met in a later one may come twice.
FIRST_LISTS = 8
#: Document ids that are broadcast, at most, to read only the texts of candidates.
MOST_BROADCAST = 4_000_000


def shingle_sets(texts: pa.Array, size: int = SHINGLE) -> list[np.ndarray]:
    """The distinct hashed shingles of every text: runs of ``size`` words, or all words if there are fewer."""
    words = split_words(texts)
    hashes = hash_words(words, lower=True)
    shingles = hash_windows(hashes, size)
    return [
        distinct(shingles[a : b - size + 1]) if b - a >= size else hash_windows(hashes[a:b], b - a) if b > a else shingles[:0]
        for a, b in words.rows()
    ]


def least_overlap(n: int) -> int:
    """Elements that a set of ``n`` shares with any set it links to, at least."""
    return -(-SHARE * n // 100)


def set_key(shingles: np.ndarray) -> int:
    """A 64-bit name for a set: sets are taken for equal if their names are."""
    return int(mix(np.array([mix(shingles).sum(dtype=np.uint64)]))[0].astype(np.int64))


def parity_bits(shingles: np.ndarray) -> bytes:
    """A bitmap with two to four bits per element, each flipped by the elements that fall on it.

    Elements on which two sets differ flip a bit each, so bitmaps never differ in more bits than sets in elements.
    """
    width = max(64, 2 << len(shingles).bit_length())
    return np.packbits(np.bincount((shingles & np.uint64(width - 1)).astype(np.int64), minlength=width) % 2 == 1).tobytes()


def may_link(n_a: int, bits_a: bytes, n_b: int, bits_b: bytes) -> bool:
    """Whether sizes and bitmaps leave room for a link.  Wider bitmaps are folded to the width of the other."""
    if 100 * min(n_a, n_b) < SHARE * max(n_a, n_b):
        return False
    while len(bits_a) != len(bits_b):
        if len(bits_a) < len(bits_b):
            bits_a, bits_b = bits_b, bits_a
        half = len(bits_a) // 2
        bits_a = (int.from_bytes(bits_a[:half]) ^ int.from_bytes(bits_a[half:])).to_bytes(half)
    differing = (int.from_bytes(bits_a) ^ int.from_bytes(bits_b)).bit_count()
    return (100 + SHARE) * differing <= (100 - SHARE) * (n_a + n_b)


def _describe(batches):
    for batch in text_slices(batches):
        sets = shingle_sets(batch.column("text"))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array([set_key(s) if len(s) else None for s in sets], pa.int64()),
             pa.array([parity_bits(s) for s in sets], pa.binary())],
            ["doc_id", "n_shingles", "set_key", "bits"],
        )


def _count_often(batches):
    """Shingles that many sets of a pile hold; lists of those would be long."""
    seen, pile, held = set(), [], 0

    def often():
        found, counts = np.unique(np.concatenate(pile), return_counts=True)
        many = counts >= OFTEN
        return pa.RecordBatch.from_arrays([pa.array(found[many].view(np.int64)), pa.array(counts[many], pa.int64())], ["shingle", "n"])

    for batch in text_slices(batches):
        for shingles in shingle_sets(batch.column("text")):
            if len(shingles) and (key := set_key(shingles)) not in seen:
                seen.add(key)
                pile.append(shingles)
                held += len(shingles)
        if held > PILE:
            yield often()
            seen, pile, held = set(), [], 0
    if held:
        yield often()


def choose_boundary(sizes: dict[int, int]) -> int:
    """The largest size whose sets are entered by pairs, for the least cost over all sets."""
    single = lambda n: n - least_overlap(n) + 1
    pairs = lambda n: math.comb(single(n) + 1, 2)
    best, cheapest, by_pairs = 0, math.inf, 0
    ordered = sorted(sizes)
    by_lists = {n: sizes[n] * single(n) * (1 + SCAN_COST) for n in ordered}
    total, first, listed = sum(by_lists.values()), 0, 0.0
    for n in [0, *ordered]:
        by_pairs += sizes.get(n, 0) * pairs(n) if n else 0
        while first < len(ordered) and ordered[first] * 100 // SHARE <= n:  # too small to meet a set above the boundary
            listed += by_lists[ordered[first]]
            first += 1
        if by_pairs + total - listed < cheapest:
            best, cheapest = n, by_pairs + total - listed
    return best


def set_postings(shingles: np.ndarray, frequent: np.ndarray, ranks: np.ndarray, boundary: int) -> np.ndarray:
    """The keys under which a set is entered; ``frequent`` is sorted, and ``ranks`` has the place of each by frequency."""
    n = len(shingles)
    if n < 3:
        return shingles[:0]  # links to equal sets alone
    if len(frequent):
        at = np.minimum(np.searchsorted(frequent, shingles), len(frequent) - 1)
        common = frequent[at] == shingles
        shingles = np.concatenate([shingles[~common], shingles[common][np.argsort(ranks[at[common]])]])
    first = n - least_overlap(n) + 1
    keys = [shingles[:first]] if n * 100 // SHARE > boundary else []
    if n <= boundary:
        i, j = np.triu_indices(first + 1, 1)
        keys.append(mix(shingles[i] * np.uint64(0x9E3779B97F4A7C15) + shingles[j]))
    return np.concatenate(keys)


def _enter(shared, blocks: int):
    def enter(batches):
        frequent, ranks, boundary = shared.value
        pile, seen = Pile(blocks, PILE), set()
        for batch in text_slices(batches):
            for shingles in shingle_sets(batch.column("text")):
                if len(shingles) and (key := set_key(shingles)) not in seen:
                    seen.add(key)
                    pile.add(key, set_postings(shingles, frequent, ranks, boundary))
                    for packed in pile.full():
                        seen = set()
                        yield packed
        yield from pile.rest()

    return enter


def _lists(table: pa.Table) -> pa.Table:
    """The distinct inverted lists of a block that have two members or more."""
    sets, keys = unpack(table)
    order = np.lexsort((sets, keys))
    sets, keys = sets[order], keys[order]
    new = np.ones(len(keys), dtype=bool)
    new[1:] = (keys[1:] != keys[:-1]) | (sets[1:] != sets[:-1])
    sets, keys = sets[new], keys[new]
    heads = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    ends = np.append(heads[1:], len(keys))
    several = ends - heads > 1
    members = {sets[i:j].tobytes() for i, j in zip(heads[several].tolist(), ends[several].tolist())}
    return pa.table([pa.array([np.frombuffer(m, np.int64) for m in members], pa.list_(pa.int64()))], ["members"])


def _stars(lists: DataFrame) -> DataFrame:
    """Each list's members as pairs with its centre, the member that most lists have: ``key_a``, the centre, and ``key_b``."""
    pairs, longer = lists.where(F.size("members") == 2), lists.where(F.size("members") > 2).withColumn("list", F.xxhash64("members"))
    members = longer.select("list", F.explode("members").alias("set_key"))
    lists_of = members.groupBy("set_key").agg(F.count("*").alias("lists"))
    centres = members.join(lists_of, "set_key").groupBy("list").agg(F.max(F.struct("lists", "set_key")).alias("centre"))
    # A list has one row here, however long it is.
    stars = longer.join(centres, "list").select(F.col("centre.set_key").alias("key_a"), F.explode("members").alias("key_b")).where("key_a != key_b")
    return pairs.select(F.get("members", F.lit(0)).alias("key_a"), F.get("members", F.lit(1)).alias("key_b")).union(stars).distinct()


def _plausible(batches):
    for batch in batches:
        columns = [batch.column(c).to_pylist() for c in ("n_a", "bits_a", "n_b", "bits_b")]
        yield batch.filter(pa.array([may_link(*row) for row in zip(*columns)], pa.bool_())).select(["a", "b"])


def _overlap_enough(batches):
    for batch in batches:
        for part in text_slices(iter([batch]), "text_a", 2 << 20):
            left, right = shingle_sets(part.column("text_a")), shingle_sets(part.column("text_b"))
            keep = []
            for a, b in zip(left, right):
                shared = len(a) + len(b) - len(distinct(np.concatenate([a, b])))
                keep.append(100 * shared >= SHARE * (len(a) + len(b) - shared))
            yield part.filter(pa.array(keep, pa.bool_())).select(["a", "b"])


def _verified(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs of document ids whose texts link."""
    needed = checkpointed(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct())
    small = needed.count() <= MOST_BROADCAST  # then only the texts in question are shuffled
    texts = docs.join(F.broadcast(needed) if small else needed, "doc_id", "left_semi")
    with_a = pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
    with_b = with_a.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
    return checkpointed(with_b.select("a", "b", "text_a", "text_b").mapInArrow(_overlap_enough, "a long, b long"))


def _bit_table(rows: list[bytes], width: int) -> np.ndarray:
    """Bitmaps as rows of zeros and ones, folded to ``width``."""
    table = np.stack([np.unpackbits(np.frombuffer(bits, np.uint8)).reshape(-1, width).sum(0) % 2 for bits in rows])
    return table.astype(np.float32)


def _compare_across(table: pa.Table) -> pa.Table:
    """Pairs of two chunks' members from different components that may link, unless they met in an earlier list."""
    ids, sizes, component = (table.column(c).to_numpy() for c in ("id", "n", "component"))
    first, second = (np.flatnonzero(table.column(c).to_numpy()) for c in ("in_low", "in_high"))
    bits, earlier = table.column("bits").to_pylist(), [set(lists) for lists in table.column("earlier").to_pylist()]
    widths, found = np.array([8 * len(b) for b in bits]), []
    for width_a in np.unique(widths[first]):
        for width_b in np.unique(widths[second]):
            width = int(min(width_a, width_b))
            if max(width_a, width_b) > 2 * width:
                continue
            left, right = first[widths[first] == width_a], second[widths[second] == width_b]
            folded = _bit_table([bits[i] for i in right], width)
            for at in range(0, len(left), 512):
                part = left[at : at + 512]
                rows = _bit_table([bits[i] for i in part], width)
                differing = rows.sum(1)[:, None] + folded.sum(1) - 2 * (rows @ folded.T)
                total, low = sizes[part][:, None] + sizes[right], np.minimum(sizes[part][:, None], sizes[right])
                fits = ((100 + SHARE) * differing <= (100 - SHARE) * total) & (100 * low >= SHARE * (total - low)) & (component[part][:, None] != component[right])
                i, j = np.nonzero(fits)
                found += [(ids[a], ids[b]) for a, b in zip(part[i], right[j]) if earlier[a].isdisjoint(earlier[b])]
    return pa.table([pa.array([pair[k] for pair in found], pa.int64()) for k in (0, 1)], ["a", "b"])


def _in_chunk_pairs(members: DataFrame) -> DataFrame:
    """Deal the members of each list to pairs of chunks, ``low`` and ``high``, so that any two from different components meet.

    A component that outgrows a chunk has chunks of its own, which need not meet each other; the others share chunks.
    """
    sizes = checkpointed(members.groupBy("list", "component").agg(F.sum(F.octet_length("bits") + MEMBER_BYTES).alias("held")))
    chunks = F.ceil(F.col("held") / CHUNK_BYTES).cast("long")
    large = sizes.where(F.col("held") > CHUNK_BYTES).select("list", "component", chunks.alias("own"))
    pools = sizes.where(F.col("held") <= CHUNK_BYTES).groupBy("list").agg(F.sum("held").alias("held")).select("list", chunks.alias("pools"))
    pools = pools.join(F.broadcast(large.select("list", F.lit(True).alias("beside")).distinct()), "list", "left").where("pools > 1 or beside")

    chunk = lambda is_large, component, part: F.struct(is_large.alias("large"), component.alias("component"), part.alias("part"))
    numbers = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1)).alias("part")
    partners = large.select("list", "component", numbers("own")).select("list", chunk(F.lit(True), F.col("component"), F.col("part")).alias("partner")).union(
        pools.select("list", numbers("pools")).select("list", chunk(F.lit(False), F.lit(0).cast("long"), F.col("part")).alias("partner"))
    )
    is_large = F.col("own").isNotNull()
    part = F.when(is_large, F.pmod(F.xxhash64("id"), "own")).otherwise(F.pmod(F.xxhash64("component"), F.coalesce("pools", F.lit(1).cast("long"))))
    placed = (
        members.join(F.broadcast(large), ["list", "component"], "left").join(F.broadcast(pools.select("list", "pools")), "list", "left")
        .withColumn("chunk", chunk(is_large, F.when(is_large, F.col("component")).otherwise(F.lit(0).cast("long")), part))
    )
    meets = (F.col("m.list") == F.col("p.list")) & ~(F.col("chunk.large") & F.col("partner.large") & (F.col("chunk.component") == F.col("partner.component")))
    met = placed.alias("m").join(F.broadcast(partners).alias("p"), meets, "left").select("m.*", F.coalesce("partner", "chunk").alias("partner"))
    dealt = met.withColumn("low", F.least("chunk", "partner")).withColumn("high", F.greatest("chunk", "partner"))
    return dealt.select("list", "low", "high", (F.col("chunk") == F.col("low")).alias("in_low"), (F.col("chunk") == F.col("high")).alias("in_high"), "id", "n", "bits", "component", "earlier")


def _pairs_across(lists: DataFrame, nodes: DataFrame, known: DataFrame) -> DataFrame:
    """What is left to compare in lists whose members are not all connected yet."""
    labels = nodes.join(known, "id", "left").select("set_key", "id", "n", "bits", F.coalesce("component", "id").alias("component"))
    members = (
        lists.where(F.size("members") > 2).select(F.xxhash64("members").alias("list"), F.explode("members").alias("set_key"))
        .join(labels.select("set_key", "component"), "set_key")
    )
    open_lists = members.groupBy("list").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high").select("list")
    lists_of = members.join(open_lists, "list").groupBy("set_key").agg(F.sort_array(F.collect_list("list")).alias("lists"))
    apart = lists_of.join(labels, "set_key").select("*", F.posexplode("lists").alias("at", "list")).withColumn("earlier", F.slice("lists", F.lit(1), F.least("at", F.lit(FIRST_LISTS))))
    pairs = _in_chunk_pairs(apart.drop("set_key", "lists", "at")).groupBy("list", "low", "high").applyInArrow(_compare_across, "a long, b long")
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Link near-duplicate texts: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id`` it is linked with, directly or through others.

    Words are lower-cased (A to Z).  A text with fewer than ``SHINGLE`` words is one shingle; null texts and those
    without words have none and link with nothing.  Rows that repeat a ``doc_id`` must repeat its
    text; rows without one stand alone, with a null component.  Other columns are not read.

    Equal sets are one node of the graph, so exact copies cost nothing.  Links, lists and components stay in
    tables; the driver sees the number of sets of each size and the most frequent shingles, which only
    order the others: a shingle missing there makes a list longer and changes no result.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    sets = checkpointed(docs.mapInArrow(_describe, "doc_id long, n_shingles long, set_key long, bits binary"))
    first = F.min(F.struct("doc_id", "n_shingles", "bits"))
    nodes = checkpointed(sets.where("set_key is not null and doc_id is not null").groupBy("set_key").agg(first.alias("n")).select("set_key", F.col("n.doc_id").alias("id"), F.col("n.n_shingles").alias("n"), "n.bits"))

    sizes = {row.n: row["count"] for row in nodes.groupBy("n").count().collect()}
    boundary = choose_boundary(sizes)
    often = docs.mapInArrow(_count_often, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "shingle").limit(MOST_FREQUENT)
    often = often.toArrow()
    frequent = often.column("shingle").to_numpy().view(np.uint64)
    order = np.argsort(frequent)
    shared = spark.sparkContext.broadcast((frequent[order], -order, boundary))
    postings = sum(count * (n - least_overlap(n) + 1) for n, count in sizes.items())

    packed = docs.mapInArrow(_enter(shared, max(1, math.ceil(postings / BLOCK_POSTINGS))), PACKED)
    lists = checkpointed(packed.groupBy("block").applyInArrow(_lists, "members array<long>").distinct())
    side = lambda name: nodes.select(F.col("set_key").alias(f"key_{name}"), F.col("id").alias(name), F.col("n").alias(f"n_{name}"), F.col("bits").alias(f"bits_{name}"))
    pairs = _stars(lists).join(side("a"), "key_a").join(side("b"), "key_b").select("a", "n_a", "bits_a", "b", "n_b", "bits_b").mapInArrow(_plausible, "a long, b long")
    tested = checkpointed(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    links = _verified(tested, docs)
    known = connected_components(links)
    more = checkpointed(_pairs_across(lists, nodes, known).join(tested, ["a", "b"], "left_anti"))
    if not more.isEmpty():
        known = connected_components(links.union(_verified(more, docs)))

    of_set = nodes.join(known, "id", "left").select("set_key", F.coalesce("component", "id").alias("component_id"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return sets.join(of_set, "set_key", "left").select("doc_id", "n_shingles", component.alias("component_id"))


def keep_one_each(docs: DataFrame) -> DataFrame:
    """The documents without those that are near duplicates of one with a smaller id.  Rows without an id stay, as do all that repeat a kept one."""
    copies = near_duplicates(docs).where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups over all documents."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
