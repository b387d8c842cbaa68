"""Near-duplicate detection using MinHash LSH, candidate verification and connected components.

Documents with identical shingle sets are deduplicated before any comparison. The rest are hashed
into buckets, one per signature band, and compared in three stages:

1. Each document is grouped with the bucket leader it shares the most bands with. This pass takes
   linear time and connects most of any near-duplicate cluster, however large. It is repeated on
   oversized buckets, with new block assignments, as long as it halves their candidate pair count.
2. Documents still in oversized buckets share a template or passage, which does not imply that they
   are near duplicates. Unless an all-pairs comparison is cheaper, they are split into finer buckets
   by their rarest shingles; see ``prefix_filter``.
3. Buckets that still span multiple components are searched exhaustively, skipping pairs within a
   component, which cannot affect the result. Small buckets go first, as their edges often resolve
   the large ones. No candidate is ever dropped.

All comparisons are partitioned into tiles of bounded size. Signatures are shuffled to a tile first,
and texts are joined in only for documents that pass signature verification.
"""

from __future__ import annotations

from functools import partial
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    ifnull,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    signum,
    size,
    struct,
    substring,
    when,
    xxhash64,
)

from starsift.llm import frames, minhash
from starsift.llm.components import connected_components
from starsift.llm.frames import MaterializedFrame, store
from starsift.llm.minhash import MinHashConfig
from starsift.llm.prefix_filter import prefix_buckets
from starsift.llm.workers import map_batches
from starsift.operators.lookup import look_up
from starsift.operators.ranking import with_row_ids

# A tile has one or two blocks, each of about this many documents or, for long documents, shingles.
BLOCK_DOCUMENTS = 128
BLOCK_SHINGLES = 2**20

# A bucket is oversized if it has more than this many blocks outside its core.
CROWDED_BLOCKS = 1

# Prefix filtering one shingle costs about as much as comparing this many signature pairs.
# This affects performance only, not results.
PAIRS_PER_SHINGLE = 16

_DOCUMENT_COLUMNS = ("sketch_id", "node", "n_shingles", "component")

# A pair can be skipped in a bucket where both of its members are marked passive.
_MEMBER_COLUMNS = ("bucket", "band", "passive", *_DOCUMENT_COLUMNS)


def find_near_duplicates(
    docs: DataFrame, rules: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    Texts are split on ASCII whitespace, with ``A-Z`` lower-cased. Every match is confirmed on the
    full sets of 64-bit shingle hashes of the whole texts. ``component_id`` is the minimum id in
    the connected component, and the document with that id is ``kept``.

    A null or blank text has no shingles and no matches. A row with a null id has no matches either;
    its component is null and it is kept. Rows sharing an id are treated as one document, which can
    match on any of their texts. Other columns are ignored, and empty input gives an empty result.
    """
    return _find_duplicate_groups(docs, rules).select("key.doc_id", "*").drop("key")


def drop_near_duplicates(
    docs: DataFrame, rules: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` keeps, with all their columns.

    Rows with the same id and text are deduplicated.
    """
    decisions = _find_duplicate_groups(docs, rules).groupBy("key", "kept").count()
    duplicate_keys = store(decisions.filter("NOT kept OR count > 1").drop("count"))
    rows = frames.pack_rows(docs)
    deduplicated = duplicate_keys.joined_in_place(rows, "key", "anti")
    kept_duplicates = store(duplicate_keys.rows.filter("kept"))
    if kept_duplicates.count:
        deduplicated = deduplicated.union(
            kept_duplicates.joined_to(rows, "key", "semi").dropDuplicates(["key"])
        )
    return deduplicated.select("row.*")


class _PendingBuckets(NamedTuple):
    """The members of buckets that still have candidate pairs to compare.

    A bucket's core is a subset that needs no internal comparisons: its largest component or its
    passive members, whichever is larger. Each member row has an ``in_core`` flag and the bucket's
    block counts, ``core_blocks`` and ``loose_blocks`` (non-core). The ``leader`` is the shortest
    document, which is the most likely to consist of only the members' shared content.

    Attributes:
        crowding: Estimated number of pairs in an exhaustive search of the oversized buckets.
        widest: Maximum number of non-core blocks in any bucket.
    """

    members: DataFrame
    crowding: float
    widest: int

    @classmethod
    def among(cls, members: DataFrame) -> _PendingBuckets:
        """Compute pending bucket statistics. ``members`` must have an up-to-date ``component``."""
        members = members.select(*_MEMBER_COLUMNS)
        component_stats = members.groupBy("bucket", "component").agg(
            F.sum(_block_fraction()).alias("load"),
            F.sum(when(col("passive"), 0).otherwise(_block_fraction())).alias("active"),
            min_by("node", "n_shingles").alias("node"),
            F.min("n_shingles").alias("n_shingles"),
        )
        non_core_load = least(F.sum("load") - F.max("load"), F.sum("active"))
        buckets = component_stats.groupBy("bucket").agg(
            when(non_core_load < F.sum("active"), max_by("component", "load")).alias(
                "core"
            ),
            ceil(F.sum("load") - non_core_load).alias("core_blocks"),
            ceil(non_core_load).alias("loose_blocks"),
            (
                non_core_load * (F.sum("load") - non_core_load / 2) * BLOCK_DOCUMENTS**2
            ).alias("pairs"),
            min_by("node", "n_shingles").alias("leader"),
        )
        buckets = store(buckets.filter("loose_blocks > 0"), 0)
        oversized_pairs = F.sum(when(_is_oversized(), col("pairs")))
        n_pairs, max_blocks = buckets.rows.agg(
            oversized_pairs, F.max("loose_blocks")
        ).first()
        in_core = ifnull(col("component") == col("core"), "passive")
        members = buckets.joined_to(members, "bucket", "inner").withColumn(
            "in_core", in_core
        )
        return cls(members, n_pairs or 0, max_blocks or 0)


def _find_duplicate_groups(docs: DataFrame, rules: MinHashConfig) -> DataFrame:
    return frames.materialize_with_cleanup(
        docs.sparkSession, partial(_cluster_documents, frames.keyed_texts(docs), rules)
    )


def _cluster_documents(texts: DataFrame, rules: MinHashConfig) -> DataFrame:
    schema = f"{frames.KEY_SCHEMA}, n_shingles bigint, digest binary, signature binary"
    sketches = map_batches(texts, partial(minhash.sketch, rules), schema)
    sketches = with_row_ids(sketches.withColumn("node", col("key.doc_id")), "sketch_id")
    find_edges = partial(_find_verified_links, sketches, texts, rules)

    distinct, exact_edges = _deduplicate_sketches(
        sketches.filter("n_shingles > 0 AND node IS NOT NULL")
    )
    members = _bucket_members(distinct, rules)
    edges = exact_edges
    candidates = members.withColumn("component", col("node"))
    prev_pairs = float("inf")
    for iteration in count():
        roots = connected_components(
            edges.union(find_edges(_tiles_by_leader(candidates, iteration)))
        )
        pending = _PendingBuckets.among(_with_components(members, roots))
        if not 0 < pending.crowding <= prev_pairs / 2:
            break
        edges, prev_pairs = roots.rows, pending.crowding
        candidates = pending.members.filter(_is_oversized())
    if pending.crowding:
        pending = _refine_oversized_buckets(pending, sketches, texts, rules)

    for block_limit in (CROWDED_BLOCKS * 4**exponent for exponent in count()):
        within_limit = col("loose_blocks") <= block_limit
        new_edges = store(
            find_edges(_tiles_by_bucket(pending.members.filter(within_limit)))
        )
        if new_edges.count:
            roots = connected_components(roots.rows.union(new_edges.rows))
        if pending.widest <= block_limit:
            break
        remaining = store(
            _with_components(pending.members.filter(~within_limit), roots).select(
                *_MEMBER_COLUMNS
            )
        )
        pending = _PendingBuckets.among(remaining.rows)
    return _with_components(
        sketches.select("key", "node", "n_shingles"), roots
    ).selectExpr(
        "key", "n_shingles", "component AS component_id", "node <=> component AS kept"
    )


def _deduplicate_sketches(sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return one sketch per shingle set, and edges between documents with identical sets."""
    groups = sketches.groupBy("digest").agg(
        F.min("sketch_id").alias("chosen"),
        F.min("node").alias("least"),
        F.count("*").alias("n"),
    )
    groups = store(groups.filter("n > 1").drop("n"))
    joined = groups.joined_to(sketches, "digest")
    distinct = joined.filter("chosen IS NULL OR chosen = sketch_id")
    return distinct, joined.filter("node != least").select("node", "least")


def _bucket_members(sketches: DataFrame, rules: MinHashConfig) -> DataFrame:
    """Return one row per document and non-singleton LSH bucket, with the bucket's ``leader``."""
    width = rules.band_size * minhash.MINHASH_BYTES
    band = col("band")
    bands = sketches.withColumn("band", explode(sequence(lit(0), lit(rules.bands - 1))))
    bucket = xxhash64(band, substring("signature", band * width + 1, width)).alias(
        "bucket"
    )
    bands = bands.select(bucket, "band", "sketch_id", "node", "n_shingles")
    leaders = bands.groupBy("bucket").agg(
        F.min("node").alias("leader"), F.count("*").alias("n")
    )
    leaders = store(leaders.filter("n > 1").drop("n"), 0)
    members = store(
        leaders.joined_to(leaders.screen(bands, "bucket"), "bucket", "inner")
    )
    return members.rows.withColumn("passive", lit(False))


def _tiles_by_leader(members: DataFrame, seed: int) -> DataFrame:
    """Assign each document to one block of the leader it shares the most buckets with.

    Each leader is replicated to all of its blocks.
    """
    collisions = store(members.groupBy(*_DOCUMENT_COLUMNS, "leader").count()).rows
    best_leader = min_by("leader", struct(-col("count"), "leader")).alias("leader")
    followers = store(
        collisions.filter("node != leader").groupBy(*_DOCUMENT_COLUMNS).agg(best_leader)
    )
    block_counts = followers.rows.groupBy("leader").agg(
        ceil(F.sum(_block_fraction())).alias("blocks")
    )
    assignments = collisions.filter("node = leader").drop("count").union(followers.rows)
    assignments = look_up(
        assignments, block_counts, ["leader"], how="inner", size=followers.size
    )
    all_blocks = sequence(lit(0), col("blocks") - 1)
    own_block = array(_assign_block("blocks", seed))
    block = explode(when(col("node") == col("leader"), all_blocks).otherwise(own_block))
    return assignments.withColumn("block", block).select(
        xxhash64("leader", "block").alias("tile"),
        "sketch_id",
        "component",
        lit(minhash.ANY_BAND).alias("band"),
        lit(0).alias("side"),
    )


def _refine_oversized_buckets(
    pending: _PendingBuckets,
    sketches: DataFrame,
    texts: DataFrame,
    rules: MinHashConfig,
) -> _PendingBuckets:
    """Replace all oversized buckets with their documents' prefix buckets, if that is cheaper.

    The prefix buckets cover every similar pair among these documents, so the documents are marked
    passive in the remaining buckets.
    """
    members = pending.members
    candidates = store(
        members.filter(_is_oversized()).select(*_DOCUMENT_COLUMNS).distinct()
    )
    if (
        pending.crowding
        <= PAIRS_PER_SHINGLE * candidates.rows.agg(F.sum("n_shingles")).first()[0]
    ):
        return pending
    candidates = store(
        candidates.joined_to(sketches.select("sketch_id", "key"), "sketch_id", "inner")
    )
    candidate_texts = _with_texts(candidates, texts).dropDuplicates(["sketch_id"])
    refined = prefix_buckets(candidate_texts, candidates.rows.drop("key"), rules)

    passive_flags = candidates._replace(
        rows=candidates.rows.select("sketch_id", lit(True).alias("passive"))
    )
    remaining = passive_flags.joined_to(
        members.filter(~_is_oversized()).drop("passive"), "sketch_id"
    )
    remaining = remaining.fillna(False, ["passive"]).select(*_MEMBER_COLUMNS)
    refined = refined.withColumn("band", lit(minhash.ANY_BAND))
    return _PendingBuckets.among(store(remaining.unionByName(refined)).rows)


def _tiles_by_bucket(members: DataFrame) -> DataFrame:
    """Build tiles that cover every pair of members in a bucket, except pairs within its core.

    Non-core blocks are numbered from 0 up, and core blocks from -1 down. A tile pairs a non-core
    block with another block, as sides -1 and 1, or with itself, as side 0.
    """
    in_core = col("in_core")
    own_block = when(in_core, -1 - _assign_block("core_blocks")).otherwise(
        _assign_block("loose_blocks")
    )
    min_block = when(in_core, 0).otherwise(-col("core_blocks"))
    assignments = members.withColumn(
        "other", explode(sequence(min_block, col("loose_blocks") - 1))
    )
    return assignments.select(
        xxhash64(
            "bucket", least(own_block, "other"), greatest(own_block, "other")
        ).alias("tile"),
        "sketch_id",
        "component",
        "band",
        signum(own_block - col("other")).cast("int").alias("side"),
    )


def _find_verified_links(
    sketches: DataFrame, texts: DataFrame, rules: MinHashConfig, tiles: DataFrame
) -> DataFrame:
    """Return edges between components that have near duplicates in the same tile."""
    key_columns = ["tile", "sketch_id"]
    signatures = sketches.select("sketch_id", "key", "n_shingles", "signature")
    assignments = store(tiles, 0)
    signatures = assignments.screen(signatures, "sketch_id").join(
        assignments.small_or_shuffled(), "sketch_id"
    )
    verified = map_batches(
        signatures.repartition("tile").sortWithinPartitions(key_columns),
        partial(minhash.verify, rules),
        f"tile bigint, sketch_id bigint, {frames.KEY_SCHEMA}, component bigint, partners array<bigint>",
    )
    verified = store(verified, 64 + 8 * size("partners"))
    if not verified.count:
        return verified.rows.selectExpr("component AS one", "component AS other")
    candidate_texts = _with_texts(verified, texts).repartition("tile")
    candidate_texts = candidate_texts.dropDuplicates(key_columns).sortWithinPartitions(
        key_columns
    )
    return map_batches(
        candidate_texts, partial(minhash.confirm, rules), "one bigint, other bigint"
    )


def _with_texts(wanted: MaterializedFrame, texts: DataFrame) -> DataFrame:
    """Replace each ``key`` with its text. Duplicate rows in ``texts`` may fan out the join."""
    if not wanted.is_small:
        # Deduplicate before the shuffle join to avoid skew from hot keys.
        texts = wanted.screen(texts, "key").dropDuplicates(["key"])
    return texts.join(wanted.small_or_shuffled(), "key").drop("key")


def _with_components(rows: DataFrame, roots: MaterializedFrame) -> DataFrame:
    return roots.joined_to(rows, "node").withColumn(
        "component", coalesce("root", "node")
    )


def _block_fraction() -> Column:
    """Return the fraction of a block's capacity that a document uses."""
    return greatest(lit(1 / BLOCK_DOCUMENTS), col("n_shingles") / BLOCK_SHINGLES)


def _is_oversized() -> Column:
    return col("loose_blocks") > CROWDED_BLOCKS


def _assign_block(block_count_col: str, seed: int = 0) -> Column:
    return pmod(xxhash64("sketch_id", lit(seed)), col(block_count_col))
