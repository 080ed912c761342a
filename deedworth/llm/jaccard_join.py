"""Exact Jaccard similarity self-join on documents' word shingles, using prefix trees.

1. Identical shingle sets are deduplicated, so exact duplicates add no further cost.
2. A prefilter drops sets with too many unique shingles to match any other set. It reads only part of each set, and
   only a small fraction of a corpus passes.
3. The remaining sets are sorted in one global shingle order, rarest first. Similar sets then share a shingle in their
   prefixes, while boilerplate sorts too late to appear in a prefix.
4. Sets that share a prefix shingle are grouped into a block. Large blocks are split into tiles, and each task joins one
   tile pair at a time: it builds a prefix tree from one tile and probes it with the other.
5. Tasks emit only each set's link count and a spanning forest, never the pairs themselves. The forests are merged into
   connected components.

Every step is exact, barring collisions of 64-bit shingle hashes. Counting the links among ``m`` distinct but mutually
similar texts takes ``O(m * m)`` time, distributed across tasks of bounded size. Deduplication does not need counts, so
it first joins adjacent tiles and then skips pairs that are already connected, which takes close to ``O(m)`` time.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    log2,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    struct,
    when,
    xxhash64,
)

from deedworth.llm.arrays import Ragged
from deedworth.llm.columns import map_text, row_key
from deedworth.llm.components import connected_components
from deedworth.llm.prefix_tree import BitSets, PrefixTree
from deedworth.llm.tables import materialise
from deedworth.llm.text import hash_shingles, hash_words
from deedworth.operators.lookup import Lookup
from deedworth.operators.partitions import get_shuffle_partitions

# The prefilter extends a set's prefix by about its size divided by this value.
_EXTRA_PREFIX_LENGTH = 12
# Fixed per-set overhead added to the shingle count when sizing tiles, which also bounds the number of sets per tile.
_SET_WEIGHT = 256
# With at most this many tiles per block, comparing all tile pairs is cheaper than working out which ones to skip.
_TILE_COUNT_THRESHOLD = 8


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``percent``.

    Text is tokenised on ASCII whitespace, with A to Z lowercased. A text with fewer than ``width`` words forms a single
    shingle. A text that is null or has no words has an empty set and no links. Every row counts as a document,
    including duplicates and rows with a null id. A task holds two tiles of about ``tile_shingles`` shingles at a time.
    """

    width: int = 5
    percent: int = 80
    tile_shingles: int = 2**19

    def __post_init__(self):
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError("width must be positive, and percent between 1 and 100")

    def link(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each row.

        ``component_id`` is the smallest id in the row's connected component, including its own. ``n_links`` is the
        number of other rows it is directly linked to.
        """
        return self._groups(docs, count_links=True).select(
            "doc_id",
            col("size").alias("n_shingles"),
            coalesce("first_id", "doc_id").alias("component_id"),
            coalesce("n_links", lit(0)).alias("n_links"),
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Return exactly one unchanged row of ``docs`` per connected component: the one with the smallest id."""
        grouped = self._groups(docs, count_links=False).where("first_key IS NOT NULL")
        is_canonical = (col("row_key") == col("first_key")).alias("stays")
        decisions = materialise(
            grouped.groupBy("row_key", is_canonical).count(), "decisions"
        )
        rows = docs.select(
            struct("*").alias("row"), "doc_id", row_key().alias("row_key")
        )
        rows = Lookup.measure(decisions.drop("count"), "row_key").attach(
            rows, spread_by="doc_id"
        )
        if decisions.where("stays AND count > 1").count() == 0:
            return rows.where("stays IS NOT FALSE").select("row.*")
        # At least one canonical row has duplicates. Shuffle only the canonical rows to deduplicate them.
        deduped = (
            rows.where("stays")
            .groupBy("row_key")
            .agg(min_by("row", col("row").cast("string")).alias("row"))
        )
        return (
            rows.where("stays IS NULL")
            .select("row")
            .union(deduped.select("row"))
            .select("row.*")
        )

    def _groups(self, docs: DataFrame, count_links: bool) -> DataFrame:
        """Return one row per document. Linked rows get ``n_links`` and their component's canonical id and key."""
        texts = docs.select("doc_id", row_key().alias("row_key"), "text")
        shingled = texts.select(
            "doc_id", "row_key", self._shingle_set("text").alias("shingles")
        ).withColumns(
            {
                "size": F.size("shingles").cast("bigint"),
                "owner": xxhash64("shingles"),
                "digest": concat_ws(
                    ":", xxhash64("shingles"), xxhash64(lit(1), "shingles")
                ),
            }
        )
        members = materialise(shingled.drop("shingles"), "members")
        sets = materialise(self._sieved_sets(members, shingled), "sets")
        ordered = materialise(
            self._in_global_order(self._candidates(texts, sets), sets), "ordered"
        )
        blocked = materialise(
            self._blocks(ordered).withColumn("weight", F.size("shared") + _SET_WEIGHT),
            "blocked",
        )
        linked = materialise(
            _aggregate_set_links(sets, self._links(blocked, count_links)), "linked"
        )
        return Lookup.measure(linked, "digest").attach(members, spread_by="row_key")

    def _shingle_set(self, text: str) -> Column:
        width = self.width
        return map_text(
            lambda texts: hash_shingles(hash_words(texts), width).as_sets().to_arrow(),
            "array<long>",
            text,
        )

    def _least_overlap(self, size: Column) -> Column:
        """Return the minimum overlap required for a match, which is also a lower bound on the matching set's size."""
        return _ceil_div(size * self.percent, 100)

    def _sieved_sets(self, members: DataFrame, shingled: DataFrame) -> DataFrame:
        """Return the distinct sets that have duplicates or pass the prefilter, flagging the latter as ``candidate``.

        If two identically ordered sets share ``o`` shingles, they still share ``k`` after the last ``o - k`` shingles
        of each are removed. Shingles are ordered by hash here.
        """
        size = col("size")
        min_overlap = self._least_overlap(size)
        prefix_length = least(
            size, size - min_overlap + _ceil_div(size, _EXTRA_PREFIX_LENGTH)
        ).cast("int")
        unique_counts = (
            shingled.select(
                "owner", explode(F.slice("shingles", 1, prefix_length)).alias("shingle")
            )
            .groupBy("shingle")
            .agg(F.min("owner").alias("owner"), F.max("owner").alias("last_owner"))
            .where("owner = last_owner")
            .groupBy("owner")
            .agg(count("*").alias("own"))
        )
        canonical = F.min(
            struct(isnull("doc_id").alias("nameless"), "doc_id", "row_key")
        ).alias("first")
        sets = (
            members.where(size > 0)
            .groupBy("owner", "digest", "size")
            .agg(count("*").alias("copies"), canonical)
        )
        passes_filter = prefix_length - coalesce("own", lit(0)) >= _ceil_div(
            min_overlap, _EXTRA_PREFIX_LENGTH
        )
        # With billions of sets, a few collide on the 64-bit owner hash. Their counts are merged, so let them all pass.
        has_collision = count("*").over(Window.partitionBy("owner")) > 1
        return (
            sets.join(unique_counts, "owner", "left")
            .select(
                "digest",
                "size",
                "copies",
                "first",
                (passes_filter | has_collision).alias("candidate"),
            )
            .where("candidate OR copies > 1")
            .withColumn("set_id", monotonically_increasing_id())
        )

    def _candidates(self, texts: DataFrame, sets: DataFrame) -> DataFrame:
        """Return ``(set_id, shingle)`` for every shingle of the sets that passed the prefilter."""
        lookup = Lookup.measure(
            sets.where("candidate").select("first.row_key", "set_id"), "row_key"
        )
        candidates = (
            lookup.attach(texts, spread_by="doc_id")
            .where("set_id IS NOT NULL")
            .dropDuplicates(["set_id"])
        )
        shingled = materialise(
            candidates.select("set_id", self._shingle_set("text").alias("shingles")),
            "candidates",
        )
        return shingled.select("set_id", explode("shingles").alias("shingle"))

    def _in_global_order(self, shingles: DataFrame, sets: DataFrame) -> DataFrame:
        """Collect each set's ``shared`` shingles, rarest first. Its unique shingles count only towards its size."""
        frequencies = materialise(
            shingles.groupBy("shingle").count().where("count > 1"), "holders"
        )
        frequency_bucket = floor(log2("count") * 2)
        sort_key = shiftleft(frequency_bucket, 56).bitwiseOR(
            shiftrightunsigned("shingle", 8)
        )
        # Both sides are plain tables, so AQE can split the skewed partition of a very common shingle.
        keyed = shingles.join(frequencies.hint("merge"), "shingle").select(
            "set_id", sort_key.alias("place")
        )
        ordered = keyed.groupBy("set_id").agg(
            sort_array(collect_list("place")).alias("shared")
        )
        ordered = ordered.join(sets.select("set_id", "size", "copies"), "set_id")
        return ordered.where(F.size("shared") >= self._least_overlap(col("size")))

    def _blocks(self, ordered: DataFrame) -> DataFrame:
        """Add a ``blocks`` column with each set's blocking keys, in ascending order.

        The smaller set of a matching pair has a shared shingle within an even shorter prefix than the larger set. A
        shingle's blocking key is the smallest id of the sets that have it in that short prefix. Near duplicates are
        therefore grouped into a few blocks instead of one per shingle.
        """
        size, num_shared = col("size"), F.size("shared")
        prefix = F.slice(
            "shared", 1, (num_shared - self._least_overlap(size) + 1).cast("int")
        )
        short_prefix_length = (
            num_shared - _ceil_div(size * 2 * self.percent, 100 + self.percent) + 1
        )
        prefixes = ordered.select(
            "set_id", short_prefix_length.alias("short"), prefix.alias("prefix")
        )
        prefixes = prefixes.select(
            "set_id", "short", posexplode("prefix").alias("rank", "place")
        )
        block = F.min(when(col("rank") < col("short"), col("set_id"))).alias("block")
        block_keys = prefixes.groupBy("place").agg(block, count("*").alias("sets"))
        block_keys = materialise(
            block_keys.where("sets > 1 AND block IS NOT NULL").drop("sets"), "meetings"
        )
        blocks = prefixes.join(block_keys.hint("merge"), "place").groupBy("set_id")
        return ordered.join(
            blocks.agg(sort_array(collect_set("block")).alias("blocks")), "set_id"
        )

    def _links(self, blocked: DataFrame, count_links: bool) -> DataFrame:
        """Join tile pairs into ``(set_id, links, root)``. Without ``count_links``, only the components are complete."""
        entries = blocked.select(
            "*",
            posexplode("blocks").alias("rank", "block"),
            lit(False).alias("connected"),
        )
        tiled, tile_counts = self._tiled(entries)
        tile, num_tiles = col("tile"), col("tiles")
        if (
            count_links
            or tile_counts.where(num_tiles > _TILE_COUNT_THRESHOLD).isEmpty()
        ):
            return self._join_tiles(tiled, sequence(lit(0), num_tiles - 1))

        links = self._join_tiles(
            tiled,
            array_distinct(array(*(pmod(tile + i, num_tiles) for i in (-1, 0, 1)))),
        )
        roots = connected_components(links.select("set_id", "root"))
        for key in ("set_id", "block"):
            entries = Lookup.measure(roots.toDF(key, f"{key}_root"), key).attach(
                entries, spread_by="set_id"
            )
        is_connected = coalesce("set_id_root", "set_id") == coalesce(
            "block_root", "block"
        )
        tiled, _ = self._tiled(entries.withColumn("connected", is_connected))
        num_target_tiles = when(col("connected"), col("loose")).otherwise(num_tiles)
        pending = tiled.where((num_tiles > 1) & (num_target_tiles > 0))
        return links.union(
            self._join_tiles(pending, sequence(lit(0), num_target_tiles - 1))
        )

    def _tiled(self, entries: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Assign each entry a ``tile`` within its block, and also return the tile counts of multi-tile blocks.

        The first ``loose`` tiles hold the sets that are not yet ``connected`` to the set whose id is the blocking key.
        """
        num_pending, num_connected = (
            _ceil_div(
                F.sum(when(condition, col("weight")).otherwise(0)), self.tile_shingles
            )
            for condition in (~col("connected"), col("connected"))
        )
        counts = entries.groupBy("block").agg(
            num_pending.alias("loose"), (num_pending + num_connected).alias("tiles")
        )
        counts = materialise(counts.where("tiles > 1"), "tiling")
        salt = xxhash64("set_id")
        num_pending = col("loose")
        num_tiles = col("tiles")
        tile = when(
            col("connected"), num_pending + pmod(salt, num_tiles - num_pending)
        ).otherwise(pmod(salt, num_pending))
        tiled = (
            Lookup.measure(counts, "block")
            .attach(entries, spread_by="set_id")
            .withColumn("tile", tile)
        )
        return tiled.fillna({"tile": 0, "tiles": 1}), counts

    def _join_tiles(self, tiled: DataFrame, target_tiles: Column) -> DataFrame:
        """Replicate each set to one tile pair ``(block, low, high)`` per target tile, and join each pair."""
        exploded = tiled.withColumn("other", explode(target_tiles))
        percent = self.percent
        tile_pairs = exploded.select(
            *("block", "tile", "set_id", "size", "copies", "shared"),
            least("tile", "other").alias("low"),
            greatest("tile", "other").alias("high"),
            F.slice("blocks", 1, col("rank")).alias("earlier"),
        )
        # Tile pairs are small but expensive to process, so AQE must not coalesce their partitions.
        tile_pairs = tile_pairs.repartition(
            get_shuffle_partitions(tiled.sparkSession), "block", "low", "high"
        )
        links = tile_pairs.groupBy("block", "low", "high").applyInArrow(
            lambda tile_pair: _join_tile_pair(tile_pair, percent),
            "set_id bigint, links bigint, root bigint",
        )
        return materialise(links, "links")


def _ceil_div(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend + (divisor - 1), lit(divisor))


def _join_tile_pair(tile_pair: pa.Table, percent: int) -> pa.Table:
    """Join two tiles. For each linked set, return its linked row count and its local component's smallest set id."""
    set_ids, sizes, copies, tiles = (
        tile_pair[name].to_numpy() for name in ("set_id", "size", "copies", "tile")
    )
    build_rows, probe_rows = (
        np.flatnonzero(tiles == tile_pair[side][0].as_py()) for side in ("low", "high")
    )
    shared, universe_size = _reindex_shared_elements(
        Ragged.from_arrow(tile_pair["shared"])
    )
    prior_blocks, block_count = _reindex_shared_elements(
        Ragged.from_arrow(tile_pair["earlier"])
    )
    tree = PrefixTree(shared.take(build_rows), sizes[build_rows])
    probe_prior_blocks = BitSets(prior_blocks.take(probe_rows), block_count)

    link_counts = np.zeros(len(set_ids), np.int64)
    roots = set_ids.copy()
    for leaf, similar in tree.join(
        BitSets(shared.take(probe_rows), universe_size), sizes[probe_rows], percent
    ):
        row = build_rows[leaf]
        # To avoid double counting, count a pair only in its first shared block, and in one direction within a tile.
        matches = probe_rows[
            similar[probe_prior_blocks.count_shared(prior_blocks[row], similar) == 0]
        ]
        matches = matches[(tiles[matches] != tiles[row]) | (matches > row)]
        link_counts[row] += copies[matches].sum()
        link_counts[matches] += copies[row]
        if (roots[matches] != roots[row]).any():
            roots_to_merge = np.append(roots[matches], roots[row])
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    return pa.table({"set_id": set_ids, "links": link_counts, "root": roots}).filter(
        link_counts > 0
    )


def _reindex_shared_elements(sets: Ragged) -> tuple[Ragged, int]:
    """Drop elements that occur in only one set, and reindex the rest from 0, preserving their order."""
    elements, counts = np.unique(sets.values, return_counts=True)
    indices = np.searchsorted(elements, sets.values)
    dense_ids = np.cumsum(counts > 1) - 1
    return sets.with_values(dense_ids[indices]).where(
        counts[indices] > 1
    ), np.count_nonzero(counts > 1)


def _aggregate_set_links(sets: DataFrame, links: DataFrame) -> DataFrame:
    """Return the link count and the component's canonical row for each set whose rows have links."""
    roots = connected_components(links.select("set_id", "root")).toDF("set_id", "root")
    linked = (
        sets.join(
            links.groupBy("set_id").agg(F.sum("links").alias("links")), "set_id", "left"
        )
        .join(roots, "set_id", "left")
        .selectExpr(
            "digest",
            "first",
            "copies - 1 + coalesce(links, 0) AS n_links",
            "coalesce(root, set_id) AS root",
        )
    )
    linked = materialise(linked.where("n_links > 0"), "rooted")
    canonical = linked.groupBy("root").agg(F.min("first").alias("first"))
    canonical = materialise(
        canonical.selectExpr(
            "root", "first.doc_id AS first_id", "first.row_key AS first_key"
        ),
        "firsts",
    )
    return (
        Lookup.measure(canonical, "root")
        .attach(linked.drop("first"), spread_by="digest")
        .drop("root")
    )
