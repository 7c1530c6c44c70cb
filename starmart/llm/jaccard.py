"""An exact Jaccard self-join on word shingles, using prefix filtering under several global token orders.

1. A text with more unshared shingles than the threshold allows cannot match any other. A fixed
   slice of the hash space is enough to prune most texts, so most shingles are never shuffled.
2. The remaining texts' shingles are sorted by the first global order, rarest first. Texts that share a
   prefix token are assigned to the cell of that token's leader, the most representative of them.
3. Within a cell, a pair must share a prefix token under every order before it is verified.

Candidate pairs are never shuffled. Exact duplicates count as one text, and an oversized cell is split
into tiles of bounded size. For grouping, its members first try to connect to the leader within their own
block; only those that fail are compared with the other blocks, so large near-duplicate groups stay cheap.
Shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.arrays import RaggedArray
from starmart.llm.corpus import (
    Columns,
    stashed_column_name,
    join_on_text_digest,
    restore_columns,
    stash_columns,
    text_bytes,
    text_digest,
    text_or_empty,
    with_computed_columns,
)
from starmart.llm.prefix_filter import (
    LEADER,
    LEFT,
    RIGHT,
    WITHIN,
    all_links,
    spanning_links,
)
from starmart.llm.words import (
    WORD_PATTERN,
    hash_shingles,
    hash_words,
    lower_case,
    flag_distinct_and_duplicates,
)
from starmart.operators.components import connected_components
from starmart.operators.joins import prefilter_by_batch_keys, skew_join
from starmart.sources import scratch

# Size of the hash-space slice, as a multiple of the maximum fraction of unshared shingles in a matching text.
_SLICE_MARGIN = Fraction(3, 2)

# Per-member overhead added to the shingle count when sizing blocks. It also bounds the members per block.
_MEMBER_WEIGHT = 256


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than ``width``
    words forms a single shingle. A text that is null or has no words matches nothing, not even its
    duplicates. Repeated rows are exact duplicates, rows that share an id remain separate documents, and
    null ids sort last. Existing columns with the same names as the output columns are replaced.

    The number of global ``orders`` and the ``block_shingles`` of a tile affect performance, never the result.
    """

    width: int = 5
    threshold: float = 0.8
    orders: int = 3
    block_shingles: int = 1 << 18

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.width, self.orders, self.block_shingles) < 1
        ):
            raise ValueError(
                "The threshold must be above 0 and at most 1, and the other parameters positive"
            )

    def groups(self, docs: DataFrame) -> DataFrame:
        """Add ``n_shingles`` and ``component_id``, the lowest ``doc_id`` in the document's connected component."""
        rows = join_on_text_digest(docs, self._classes(docs))
        component = F.when(F.col("size") > 0, F.col("first.doc_id")).otherwise(
            F.col(stashed_column_name(docs, "doc_id"))
        )
        return restore_columns(
            docs, rows, n_shingles=F.col("size"), component_id=component
        )

    def keep_one_per_group(self, docs: DataFrame) -> DataFrame:
        """Deduplicate by keeping the row with the lowest ``doc_id`` in each group. Only one row is kept on a tie."""
        canonical_digests = (
            self._classes(docs)
            .where("size > 0 AND digest = first.digest")
            .select("digest")
        )
        rows = stash_columns(docs, digest=text_digest(), rank=_doc_id_sort_key())
        first_rows = rows.groupBy("digest").agg(
            F.min_by(F.struct(*rows.columns[:-2]), "rank").alias("row")
        )
        deduplicated = restore_columns(
            docs,
            first_rows.join(canonical_digests, "digest", "left_semi").select("row.*"),
        )
        return deduplicated.union(docs.where(~text_or_empty().rlike(WORD_PATTERN)))

    def pairs(self, docs: DataFrame) -> DataFrame:
        """Return every matching pair of distinct texts as ``doc_id``, ``other_id`` and ``similarity``.

        A text is represented by its lowest id. Its exact duplicates are paired with that id only.
        """

        def build_pairs() -> DataFrame:
            texts = self._survey(docs)
            sets, members = self._cells(docs, texts)
            tiles = self._tiles(members.withColumn("settled", F.lit(False)))
            links = self._compare(
                tiles, sets, all_links, "one long, other long, similarity double"
            ).distinct()
            ids = sets.join(texts, "digest").select("id", "first.doc_id")
            for endpoint in ("one", "other"):
                links = skew_join(links, ids.toDF(endpoint, f"{endpoint}_id"), endpoint)
            duplicates = skew_join(
                docs.select("doc_id", text_digest().alias("digest")), texts, "digest"
            )
            duplicates = duplicates.where("size > 0 AND NOT doc_id <=> first.doc_id")
            sorted_ids = F.array_sort(F.array("one_id", "other_id"))
            links = links.select(
                sorted_ids[0].alias("doc_id"),
                sorted_ids[1].alias("other_id"),
                "similarity",
            )
            return links.union(duplicates.select("first.doc_id", "doc_id", F.lit(1.0)))

        return scratch.materialize_and_clean_up(docs.sparkSession, build_pairs).rows

    @property
    def _exact_threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def _spare(self) -> Column:
        """Return the maximum number of a set's ``size`` shingles that a matching set can be missing."""
        numerator, denominator = self._exact_threshold.as_integer_ratio()
        return F.expr(f"size * {denominator - numerator} div {denominator}")

    def _classes(self, docs: DataFrame) -> DataFrame:
        """Return each distinct text's ``size`` and the ``first`` document of its connected component."""

        def label_components() -> DataFrame:
            texts = self._survey(docs)
            sets, members = self._cells(docs, texts)
            components = connected_components(
                self._spanning_links(sets, members), "one", "other"
            )
            components = components.union(
                components.select("component", "component").distinct()
            )
            linked = (
                sets.selectExpr("id AS node", "digest")
                .join(components, "node")
                .select("digest", "component")
            )
            canonical_docs = (
                linked.join(texts, "digest")
                .groupBy("component")
                .agg(F.min("first").alias("lowest"))
            )
            labelled_texts = texts.join(
                skew_join(linked, canonical_docs, "component"), "digest", "left"
            )
            return labelled_texts.select(
                "digest", "size", F.coalesce("lowest", "first").alias("first")
            )

        return scratch.materialize_and_clean_up(
            docs.sparkSession, label_components
        ).rows

    def _survey(self, docs: DataFrame) -> DataFrame:
        """Return each distinct text's ``size``, its ``first`` document and whether it ``may_link`` with another."""
        highest = min(
            int((1 - self._exact_threshold) * _SLICE_MARGIN * 2**64) - 2**63, 2**63 - 1
        )
        compute_slice = partial(_compute_size_and_slice, self.width, highest)

        def profile_texts() -> DataFrame:
            rows = docs.select("doc_id", text_digest().alias("digest"), "text")
            rows = scratch.save(
                with_computed_columns(
                    rows, text_bytes(), compute_slice, "size long, slice array<long>"
                ).drop("text")
            )
            rows = rows.rows.withColumn("owner", F.xxhash64("digest"))
            token_owners = rows.select(
                "owner", F.explode("slice").alias("token")
            ).groupBy("token")
            token_owners = token_owners.agg(
                F.min("owner").alias("owner"), F.max("owner").alias("last")
            )
            unshared_counts = (
                token_owners.where("owner = last")
                .groupBy("owner")
                .agg(F.count("*").alias("own"))
            )
            texts = rows.groupBy("owner", "digest", "size").agg(
                F.min(_doc_id_sort_key("digest")).alias("first")
            )
            # If two texts collide on the owner hash, the unshared count cannot be used to prune either.
            has_collision = F.count("*").over(Window.partitionBy("owner")) > 1
            may_link = (F.coalesce("own", F.lit(0)) <= self._spare()) | has_collision
            return texts.join(unshared_counts, "owner", "left").select(
                "digest", "size", "first", may_link.alias("may_link")
            )

        return scratch.materialize_and_clean_up(docs.sparkSession, profile_texts).rows

    def _cells(self, docs: DataFrame, texts: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the candidate texts' shingle sets, and each cell's members with their rarest-first prefixes."""
        spark = docs.sparkSession
        candidates = texts.where("may_link").select("digest", "size")

        def shingle_candidates() -> DataFrame:
            rows = docs.select(
                text_digest().alias("digest"), text_or_empty().alias("text")
            )
            rows = (
                prefilter_by_batch_keys(rows, candidates, "digest", candidates.count())
                .dropDuplicates(["digest"])
                .join(candidates, "digest")
            )
            rows = with_computed_columns(
                rows,
                text_bytes(),
                partial(_compute_full_shingle_sets, self.width),
                "shingles array<long>",
            )
            return rows.select(
                F.monotonically_increasing_id().alias("id"),
                "digest",
                "size",
                "shingles",
            )

        sets = scratch.materialize_and_clean_up(spark, shingle_candidates).rows
        return (
            sets.drop("size"),
            scratch.materialize_and_clean_up(spark, lambda: self._members(sets)).rows,
        )

    def _members(self, sets: DataFrame) -> DataFrame:
        prefixes = scratch.save(self._rarest_prefixes(sets)).rows
        postings = prefixes.select(
            "id",
            "size",
            "shared",
            "oddness",
            F.posexplode("prefix").alias("place", "token"),
        )
        leader = F.min(F.struct("oddness", "id"))["id"].alias("cell")
        buckets = postings.groupBy("token").agg(
            leader, F.min("size").alias("smallest"), F.count("*").alias("n")
        )
        # Positional filter: a matching pair's entire overlap lies at or after its first common token.
        numerator, denominator = self._exact_threshold.as_integer_ratio()
        positional_filter = f"(shared - place) * {denominator + numerator} >= (size + smallest) * {numerator}"
        members = (
            skew_join(postings, buckets.where("n > 1"), "token")
            .where(positional_filter)
            .select("cell", "id")
            .distinct()
        )
        return skew_join(members, prefixes.select("id", "size", "prefix"), "id")

    def _rarest_prefixes(self, sets: DataFrame) -> DataFrame:
        """Compute each set's rarest-first prefix, omitting the leading tokens that occur in no other set."""
        tokens = sets.select("id", "size", F.explode("shingles").alias("token"))
        doc_frequencies = (
            tokens.groupBy("token")
            .agg(F.count("*").alias("holders"))
            .where("holders > 1")
        )
        per_set = skew_join(tokens, doc_frequencies, "token").groupBy("id", "size")
        per_set = per_set.agg(
            F.count("*").alias("shared"),
            (F.col("size") / F.sum("holders")).alias("oddness"),
            F.sort_array(F.collect_list(F.struct("holders", "token")))["token"].alias(
                "prefix"
            ),
        )
        prefix_length = self._spare() + 1 - (F.col("size") - F.col("shared"))
        return per_set.where(prefix_length > 0).withColumn(
            "prefix", F.slice("prefix", 1, prefix_length.cast("int"))
        )

    def _spanning_links(self, sets: DataFrame, members: DataFrame) -> DataFrame:
        compare = partial(
            self._compare,
            sets=sets,
            kernel=spanning_links,
            schema="one long, other long",
        )
        cells = members.groupBy("cell").agg(self._blocks(F.lit(True)).alias("blocks"))
        oversized_cells = scratch.save(cells.where("blocks > 1"))
        if not oversized_cells.count:
            return compare(
                members.select(
                    "id",
                    "prefix",
                    F.col("cell").alias("tile"),
                    F.lit(WITHIN).alias("side"),
                )
            )

        is_leader = F.col("id") == F.col("cell")
        blocks = F.when(is_leader, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(
            F.array(_assign_block("blocks"))
        )
        block_members = skew_join(members, oversized_cells.rows, "cell").withColumn(
            "block", F.explode(blocks)
        )
        tile_cols = {
            "tile": F.xxhash64("cell", "block"),
            "side": F.when(is_leader, LEADER).otherwise(WITHIN),
        }
        first_pass_links = scratch.save(
            compare(block_members.withColumns(tile_cols))
        ).rows
        linked_to_leader = first_pass_links.selectExpr(
            "one AS cell", "other AS id", "true AS settled"
        ).distinct()
        members = members.join(linked_to_leader, ["cell", "id"], "left").fillna(
            {"settled": False}
        )
        return first_pass_links.union(compare(self._tiles(scratch.save(members).rows)))

    def _blocks(self, condition: Column) -> Column:
        """Return the number of blocks needed for the members of a cell that satisfy ``condition``."""
        weight = F.sum(F.when(condition, F.col("size") + _MEMBER_WEIGHT).otherwise(0))
        return F.least(F.ceil(weight / self.block_shingles), F.count_if(condition))

    def _tiles(self, members: DataFrame) -> DataFrame:
        """Build a tile per pair of blocks in a cell, unless both hold only members already linked to the leader."""
        is_linked = F.col("settled")
        cells = members.groupBy("cell").agg(
            self._blocks(~is_linked).alias("open"),
            self._blocks(is_linked).alias("closed"),
        )
        block = F.when(is_linked, F.col("open") + _assign_block("closed")).otherwise(
            _assign_block("open")
        )
        block_members = skew_join(members, cells.where("open > 0"), "cell").withColumn(
            "block", block
        )
        return block_members.selectExpr(
            "*", "explode(sequence(0, open + if(settled, 0, closed) - 1)) AS facing"
        ).selectExpr(
            "*",
            "xxhash64(cell, least(block, facing), greatest(block, facing)) AS tile",
            f"CASE WHEN block = facing THEN {WITHIN} WHEN block < facing THEN {LEFT} ELSE {RIGHT} END AS side",
        )

    def _compare(
        self, tiles: DataFrame, sets: DataFrame, kernel: Callable, schema: str
    ) -> DataFrame:
        with_shingles = skew_join(
            tiles.select("tile", "side", "id", "prefix"),
            sets.select("id", "shingles"),
            "id",
        )
        partitioned = with_shingles.repartition("tile").sortWithinPartitions(
            "tile", "side", "id"
        )
        return partitioned.mapInArrow(
            partial(kernel, self._exact_threshold, self.orders), schema
        )


def _build_shingle_sets(width: int, texts: RaggedArray) -> RaggedArray:
    shingles = hash_shingles(hash_words(lower_case(texts)), width)
    return shingles.holding(shingles.values.view(np.int64)).where(
        flag_distinct_and_duplicates(shingles)[0]
    )


def _compute_size_and_slice(width: int, highest: int, texts: RaggedArray) -> Columns:
    sets = _build_shingle_sets(width, texts)
    return {
        "size": sets.lengths,
        "slice": sets.where(sets.values <= highest).to_lists(),
    }


def _compute_full_shingle_sets(width: int, texts: RaggedArray) -> Columns:
    return {"shingles": _build_shingle_sets(width, texts).to_lists()}


def _doc_id_sort_key(*tie_breakers: str) -> Column:
    return F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", *tie_breakers)


def _assign_block(num_blocks_col: str) -> Column:
    return F.pmod(F.xxhash64("id"), F.col(num_blocks_col))
