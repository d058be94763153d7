"""Exact Jaccard self-join on word shingles, using prefix filtering under multiple global orders.

With all sets sorted in any one global order, two sets that meet the similarity threshold share a
shingle among their first `size - ceil(similarity * size) + 1`. A candidate pair must therefore
share a prefix shingle under every order, and only pairs that pass all filters are verified.

1. Identical sets are deduplicated, so any number of copies only costs a count.
2. The initial order ranks shingles known to be unique to one set first. Most prefixes then contain
   only unique shingles, and those sets are pruned before any text is shuffled.
3. The other orders rank shingles by exact frequency, rarest first, with different tie-breakers.
4. Sets are partitioned into bounded-size blocks, with near-duplicates together. A set is replicated
   to the blocks it matches under all orders. Pairs exist only within the task for a block pair.
5. Near-duplicates that span multiple blocks are first verified against a representative. Those
   close to it form a core, whose links follow from the triangle inequality. Core sets are compared
   with all other sets but not with each other, so a dense cluster of any size takes linear work.

Shingles are compared by their 64-bit hashes.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property, partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tillwise.llm.batches import (
    GOLDEN,
    NOT_BLANK,
    Strings,
    map_texts,
    splitmix64,
    lengths_to_offsets,
    concat_ranges,
)
from tillwise.llm.components import find_connected_components
from tillwise.llm.frames import lookup, row_key, document_sort_key, stored
from tillwise.operators.layout import get_shuffle_partitions

# The initial order counts shingles in a fraction of the hash range: the prefix fraction plus this.
OPENING_MARGIN = 0.2

# Number of low bits in a shingle's rank that hold the tie-breaking hash, below its frequency bucket.
TIE_BITS = 56


@dataclass(frozen=True)
class JoinSettings:
    """Join settings. `width` and `similarity` define the result; the rest only tune performance."""

    width: int = 5
    similarity: float = 0.8
    n_orders: int = 3
    block_sets: int = 1024
    block_shingles: int = 500_000

    def __post_init__(self) -> None:
        if self.width < 1 or self.n_orders < 1 or not 0 < self.similarity <= 1:
            raise ValueError(
                "width and n_orders must be positive, and similarity in (0, 1]"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as an integer ratio, so that pairs exactly at the threshold match."""
        return Fraction(self.similarity).limit_denominator(10**6).as_integer_ratio()


class JaccardJoin:
    """Link documents whose shingle sets have a Jaccard similarity of at least `similarity`.

    Text is split into words on ASCII whitespace, with A-Z lowercased. A text's shingle set is its
    distinct n-grams of `width` words; a shorter text is a single shingle. Null, empty or blank text
    has no shingles and never matches. Every row counts as a document, so duplicate rows are linked
    to each other. Null IDs sort last.
    """

    def __init__(self, documents: DataFrame, settings: JoinSettings = JoinSettings()):
        self.documents = documents
        self.settings = settings

    def classes(self) -> DataFrame:
        """Return one row per document: `doc_id`, `n_shingles`, `component_id`, `n_links`, `copy_of`.

        `component_id` is the smallest ID in the connected component, `copy_of` is the smallest ID
        with an identical shingle set, and `n_links` is the number of directly linked documents.
        """

        def doc_id_from(struct_name: str) -> Column:
            return F.coalesce(f"{struct_name}.doc_id", "row.doc_id")

        # Triangle inequality: two sets within half the maximum distance of a third are linked.
        groups = self._groups((1 + Fraction(*self.settings.ratio)) / 2)
        return self._members.join(groups, "fingerprint", "left").select(
            "row.doc_id",
            F.col("size").alias("n_shingles"),
            doc_id_from("leader").alias("component_id"),
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            doc_id_from("first").alias("copy_of"),
        )

    def pairs(self) -> DataFrame:
        """Return `left_id`, `right_id` and `similarity` for each matching pair of distinct sets.

        Each set is identified by its `copy_of` value in `classes`.
        """
        schema = "left_id long, right_id long, similarity double"
        settings = self.settings
        tiles = self._tiles(cores=self._homes.limit(0))
        return tiles.applyInArrow(
            lambda tile: _build_edge_table(tile, settings), schema
        )

    def deduplicated(self) -> DataFrame:
        """Return the first document of each connected component, with all its columns.

        Of rows with the same ID and text, only one is kept.
        """
        # Link counts aren't needed here, so a core only has to be connected.
        groups = self._groups(Fraction(*self.settings.ratio))
        duplicates = self._members.join(groups, "fingerprint").filter("row <> leader")
        keyed = self.documents.select(
            row_key().alias("row_key"), F.struct("*").alias("document")
        )
        duplicate_keys = lookup(duplicates.select("row.row_key").distinct())
        deduped = keyed.join(duplicate_keys, "row_key", "left_anti").dropDuplicates(
            ["row_key"]
        )
        return deduped.select("document.*")

    def _shingled(self, rows: DataFrame, share: float) -> DataFrame:
        summarize = partial(
            _summarize_shingle_sets, width=self.settings.width, share=share
        )
        return map_texts(
            rows, summarize, "fingerprint binary, size long, shingles array<long>"
        )

    def _prefix_length(self) -> Column:
        numerator, denominator = self.settings.ratio
        return F.expr(f"size * {denominator - numerator} div {denominator} + 1")

    @cached_property
    def _members(self) -> DataFrame:
        rows = self.documents.select(document_sort_key().alias("row"), "text")
        return stored(self._shingled(rows, share=0).drop("shingles"))

    @cached_property
    def _sets(self) -> DataFrame:
        grouped = self._members.filter("size > 0").groupBy("fingerprint", "size")
        distinct_sets = grouped.agg(
            F.min("row").alias("first"), F.count("*").alias("copies")
        )
        return stored(
            distinct_sets.withColumn("set_id", F.monotonically_increasing_id())
        )

    @cached_property
    def _contenders(self) -> DataFrame:
        """Candidate sets that pass the initial order's prefix filter, with all their shingles."""
        share = 1 - self.settings.similarity + OPENING_MARGIN
        unique_counts = (
            self._shingled(self.documents.select("text"), share)
            .select(F.xxhash64("fingerprint").alias("owner"), "shingles")
            .select("owner", F.explode("shingles").alias("shingle"))
            .groupBy("shingle")
            .agg(F.min("owner").alias("owner"), F.max("owner").alias("last_owner"))
            .filter("owner = last_owner")
            .groupBy("owner")
            .agg(F.count("*").alias("n_private"))
        )
        candidates = (
            self._sets.join(
                unique_counts, F.xxhash64("fingerprint") == F.col("owner"), "left"
            )
            .filter(F.coalesce("n_private", F.lit(0)) < self._prefix_length())
            .select("first.row_key", "set_id", "copies")
        )
        texts = (
            self.documents.select(row_key().alias("row_key"), "doc_id", "text")
            .join(lookup(candidates), "row_key")
            .dropDuplicates(["set_id"])
            .select("set_id", "doc_id", "copies", "text")
        )
        return stored(self._shingled(texts, share=1).drop("fingerprint"))

    @cached_property
    def _prefixes(self) -> DataFrame:
        """Each set's prefix under every rarest-first order, excluding shingles unique to the set."""
        postings = self._contenders.select(
            "set_id", "size", F.explode("shingles").alias("shingle")
        )
        counts = lookup(postings.groupBy("shingle").count().filter("count > 1"))
        frequency_bucket = F.shiftleft(F.floor(F.log2("count")), TIE_BITS)
        shared_ranks = (
            postings.join(counts, "shingle")
            .select(
                "set_id",
                "size",
                _pack_rank(frequency_bucket, F.col("shingle")).alias("rank"),
            )
            .repartition("set_id")
            .groupBy("set_id", "size")
            .agg(F.collect_list("rank").alias("ranks"))
            .withColumn("n_private", F.col("size") - F.size("ranks"))
            .withColumn("room", self._prefix_length() - F.col("n_private"))
            .filter("room > 0")
        )

        def build_prefix(order: int) -> Column:
            ranks = F.transform(
                "ranks", lambda rank: _pack_rank(rank, F.xxhash64(rank, F.lit(order)))
            )
            return F.slice(F.sort_array(ranks), 1, F.col("room").cast("int"))

        prefixes = F.array(*map(build_prefix, range(self.settings.n_orders)))
        return stored(
            shared_ranks.select(
                "set_id", "size", "n_private", prefixes.alias("prefixes")
            )
        )

    @cached_property
    def _homes(self) -> DataFrame:
        """Each set's representative (`home`), from the sets it matches under one rarest-first order.

        The set with the fewest unique shingles is chosen, as it tends to be central to its cluster.
        """
        rank = F.explode(F.col("prefixes")[0]).alias("rank")
        postings = self._prefixes.select("set_id", "size", "n_private", rank)
        representative = F.min(F.struct("n_private", "set_id")).alias("home")
        home_by_rank = lookup(postings.groupBy("rank").agg(representative))
        homes = postings.join(home_by_rank, "rank").groupBy("set_id", "size")
        return stored(homes.agg(F.min("home")["set_id"].alias("home")))

    def _salts(self) -> Column:
        """Return an aggregate expression for the number of blocks a group of sets needs."""
        load = F.greatest(
            F.count("*") / self.settings.block_sets,
            F.sum("size") / self.settings.block_shingles,
        )
        return F.least(F.ceil(load), F.count("*")).alias("salts")

    def _cores(self, min_similarity: Fraction) -> DataFrame:
        """Return sets at least `min_similarity` similar to their `home`, in multi-block clusters."""
        large_clusters = lookup(
            self._homes.groupBy("home").agg(self._salts()).filter("salts > 1")
        )
        centres = (
            self._contenders.select(F.col("set_id").alias("home"), "shingles")
            .join(large_clusters, "home")
            .select(
                "home",
                _explode_salts().alias("salt"),
                F.col("shingles").alias("centre"),
            )
        )
        salted = self._homes.join(large_clusters, "home").select(
            "set_id", "home", _hash_salt().alias("salt")
        )
        overlap = F.size(F.array_intersect("shingles", "centre")).cast("long")
        numerator, denominator = min_similarity.as_integer_ratio()
        return stored(
            self._contenders.join(lookup(salted), "set_id")
            .join(centres.hint("merge"), ["home", "salt"])
            .filter(
                (numerator + denominator) * overlap
                >= numerator * (F.col("size") + F.size("centre"))
            )
            .select("set_id", "home", "copies")
        )

    def _blocked(self, cores: DataFrame) -> DataFrame:
        """Add `family` and `block` columns to the prefixes.

        A cluster's core and non-core sets form two families. Large families are salted into blocks.
        """
        core_flags = cores.select("set_id", F.lit(True).alias("in_core"))
        homes = self._homes.join(core_flags, "set_id", "left").fillna(
            {"in_core": False}
        )
        family = 2 * F.col("home") + F.col("in_core").cast("long")
        families = homes.withColumn("family", family)
        salt_counts = lookup(families.groupBy("family").agg(self._salts()))
        blocks = families.join(salt_counts, "family").select(
            "set_id",
            "in_core",
            "family",
            "salts",
            F.xxhash64("family", _hash_salt()).alias("block"),
        )
        return stored(self._prefixes.hint("merge").join(blocks, "set_id"))

    def _visits(self, blocked_sets: DataFrame) -> DataFrame:
        """Pair each set with every block (`other`) of the families it matches under all orders."""
        set_columns = ["set_id", "in_core", "family", "salts"]
        postings = blocked_sets.select(
            *set_columns, F.posexplode("prefixes").alias("order", "prefix")
        )
        postings = postings.select(
            *set_columns, "order", F.explode("prefix").alias("rank")
        )
        index = postings.select(
            "order", "rank", F.col("family").alias("host"), "salts"
        ).distinct()
        return (
            postings.drop("salts")
            .join(lookup(index), ["order", "rank"])
            .filter("NOT in_core OR family <> host")
            .groupBy("set_id", "host", "salts")
            .agg(
                F.expr("bit_count(bit_or(shiftleft(1L, `order`)))").alias("orders_met")
            )
            .filter(F.col("orders_met") == self.settings.n_orders)
            .withColumn("salt", _explode_salts())
            .select("set_id", F.xxhash64("host", "salt").alias("other"))
        )

    def _tiles(self, cores: DataFrame) -> GroupedData:
        """Group sets by block pair: each tile holds the sets of either block that match the other."""
        blocked_sets = self._blocked(cores)
        full_sets = self._contenders.hint("merge").join(
            blocked_sets.drop("size"), "set_id"
        )
        tile_key = [
            F.least("block", "other").alias("low"),
            F.greatest("block", "other").alias("high"),
        ]
        columns = [
            "block",
            "set_id",
            "doc_id",
            "copies",
            "size",
            "prefixes",
            "shingles",
        ]
        replicated = full_sets.hint("merge").join(self._visits(blocked_sets), "set_id")
        partitioned = replicated.select(*tile_key, *columns).repartition(
            get_shuffle_partitions(blocked_sets), "low", "high"
        )
        return partitioned.groupBy("low", "high")

    def _groups(self, core_similarity: Fraction) -> DataFrame:
        """Return the first row, component leader and link count of each set with copies or links.

        Cores are built at `core_similarity`, and all sets in a core are treated as mutually linked.
        """
        settings = self.settings
        cores = self._cores(core_similarity)
        core_totals = lookup(cores.groupBy("home").agg(F.sum("copies").alias("total")))
        implied_edges = cores.join(core_totals, "home").selectExpr(
            "set_id AS node", "home AS parent", "total - copies AS n_near"
        )
        schema = "node long, parent long, n_near long"
        verified_edges = self._tiles(cores).applyInArrow(
            lambda tile: _sum_links(tile, settings), schema
        )
        edges = stored(verified_edges.unionByName(implied_edges))
        near_counts = edges.groupBy("node").agg(F.sum("n_near").alias("n_near"))
        linked = near_counts.join(find_connected_components(edges), "node", "left")
        grouped = stored(
            self._sets.join(linked, F.col("set_id") == F.col("node"), "left")
            .select(
                "fingerprint",
                "first",
                F.coalesce("parent", "set_id").alias("root"),
                (F.col("copies") - 1 + F.coalesce("n_near", F.lit(0))).alias("n_links"),
            )
            .filter("n_links > 0")
        )
        leaders = lookup(grouped.groupBy("root").agg(F.min("first").alias("leader")))
        return lookup(grouped.join(leaders, "root").drop("root"))


def _hash_salt() -> Column:
    return F.pmod(F.xxhash64("set_id"), F.col("salts"))


def _explode_salts() -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.col("salts") - 1))


def _pack_rank(frequency_bucket: Column, tie_breaker: Column) -> Column:
    """Combine the high bits of `frequency_bucket` with the low bits of `tie_breaker`."""
    low_mask = 2**TIE_BITS - 1
    return frequency_bucket.bitwiseAND(~low_mask).bitwiseOR(
        tie_breaker.bitwiseAND(low_mask)
    )


def _iter_shingle_sets(texts: Strings, width: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingle hashes in ascending order."""
    words, offsets = texts.lower().words(NOT_BLANK)
    word_hashes = words.hashes()
    remaining = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(words))
    window_hashes = word_hashes.copy()
    for step in range(1, width):
        extended = window_hashes[:-step] * GOLDEN + word_hashes[step:]
        np.copyto(window_hashes[:-step], extended, where=remaining[:-step] > step)
    window_hashes = splitmix64(window_hashes).view(np.int64)
    for start, end in pairwise(offsets.tolist()):
        shingles = np.sort(window_hashes[start:end][: max(end - start - width + 1, 1)])
        yield np.concatenate(
            [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
        )


def _summarize_shingle_sets(texts: Strings, width: int, share: float) -> list:
    """Return each set's fingerprint, size, and shingles in the lowest `share` of the hash range."""
    shingle_sets = list(_iter_shingle_sets(texts, width))
    max_hash = min(int(share * 2**64), 2**64 - 1) - 2**63
    return [
        [
            hashlib.md5(shingles, usedforsecurity=False).digest()
            for shingles in shingle_sets
        ],
        [len(shingles) for shingles in shingle_sets],
        [
            shingles[: shingles.searchsorted(max_hash, "right")]
            for shingles in shingle_sets
        ],
    ]


def _prefix_overlap_matrix(prefixes: pa.ListArray) -> np.ndarray:
    """Return a packed bit matrix indicating which pairs of prefixes overlap."""
    encoded = prefixes.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    row_indices = prefixes.value_parent_indices().to_numpy()
    bitmaps = np.zeros((len(encoded.dictionary), -(-len(prefixes) // 8)), np.uint8)
    np.bitwise_or.at(
        bitmaps, (codes, row_indices >> 3), (128 >> (row_indices & 7)).astype(np.uint8)
    )
    starts = lengths_to_offsets(prefixes.value_lengths().to_numpy())[:-1]
    return np.bitwise_or.reduceat(bitmaps[codes], starts)


def _verify_candidate_pairs(
    tile: pa.Table, settings: JoinSettings
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the left and right row indices and the similarity of each matching pair in a tile."""
    numerator, denominator = settings.ratio
    sizes = tile["size"].to_numpy()
    blocks = tile["block"].to_numpy()
    prefixes = tile["prefixes"].combine_chunks()
    filters = (
        _prefix_overlap_matrix(pc.list_element(prefixes, k))
        for k in range(settings.n_orders)
    )
    is_candidate = np.unpackbits(
        reduce(np.bitwise_and, filters), axis=1, count=len(sizes)
    ).view(bool)
    length_filter = denominator * sizes[:, None] >= numerator * sizes
    is_candidate &= length_filter & length_filter.T
    if tile["low"][0] != tile["high"][0]:
        is_candidate &= blocks[:, None] != blocks
    left, right = np.nonzero(np.triu(is_candidate, 1))

    encoded = tile["shingles"].combine_chunks().flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    offsets = lengths_to_offsets(sizes)
    in_left = np.zeros(len(encoded.dictionary), bool)
    overlap = np.zeros(len(left), np.int64)
    for row, first_pair, n_pairs in zip(
        *np.unique(left, return_index=True, return_counts=True)
    ):
        left_codes = codes[offsets[row] : offsets[row + 1]]
        right_rows = right[first_pair : first_pair + n_pairs]
        in_left[left_codes] = True
        is_shared = in_left[
            codes[concat_ranges(offsets[right_rows], sizes[right_rows])]
        ]
        in_left[left_codes] = False
        starts = lengths_to_offsets(sizes[right_rows])[:-1]
        overlap[first_pair : first_pair + n_pairs] = np.add.reduceat(
            is_shared, starts, dtype=np.int64
        )
    union = sizes[left] + sizes[right] - overlap
    is_match = denominator * overlap >= numerator * union
    return left[is_match], right[is_match], (overlap / union)[is_match]


def _build_edge_table(tile: pa.Table, settings: JoinSettings) -> pa.Table:
    tile = tile.sort_by("doc_id")
    left, right, similarity = _verify_candidate_pairs(tile, settings)
    doc_ids = tile["doc_id"].cast(pa.int64())
    return pa.table(
        {
            "left_id": doc_ids.take(left),
            "right_id": doc_ids.take(right),
            "similarity": similarity,
        }
    )


def _sum_links(tile: pa.Table, settings: JoinSettings) -> pa.Table:
    """Return each linked set's smallest reachable set ID and linked document count within a tile."""
    tile = tile.sort_by("set_id")
    left, right, _ = _verify_candidate_pairs(tile, settings)
    src = np.concatenate([left, right])
    dst = np.concatenate([right, left])
    n_near = np.zeros(tile.num_rows, np.int64)
    np.add.at(n_near, src, tile["copies"].to_numpy()[dst])
    labels = np.arange(tile.num_rows)
    while (labels[left] != labels[right]).any():
        np.minimum.at(labels, src, labels[dst])
        labels = labels[labels]
    set_ids = tile["set_id"].to_numpy()
    return pa.table(
        {"node": set_ids, "parent": set_ids[labels], "n_near": n_near}
    ).filter(n_near > 0)
