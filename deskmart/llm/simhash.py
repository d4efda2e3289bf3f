"""Near-duplicate text detection using SimHash fingerprints and covering locality-sensitive hashing (LSH).

Based on Pagh, "Locality-sensitive Hashing without False Negatives" (2016). For a Hamming radius r, each bit position
is assigned a non-zero (r + 1)-bit code. Every non-zero (r + 1)-bit selector defines one mask: the positions whose
code shares an odd number of set bits with it. For any r codes, some selector is orthogonal to all of them, so two
fingerprints within Hamming distance r are equal under at least one mask. There are no false negatives.

Oversized buckets are neither truncated nor compared pairwise. A bucket's members can differ only outside its mask,
so it is recursively split with covering masks over the remaining positions until all buckets fit the size limit.
"""

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import cycle, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskmart.llm.batches import (
    get_lengths,
    lengths_to_offsets,
    sliced_udf,
    slice_by_size,
    slice_by_count,
    unique_column_name,
    encode_utf8,
)
from deskmart.llm.groups import find_connected_components, union_find
from deskmart.operators.joins import lookup_join
from deskmart.sources.literal import create_literal_df
from deskmart.storage.scratch import staged

BITS = 64
HASH_SEED = 42
MAX_RADIUS = 7
# Bits are summed as uint16, so limit the hashes per sum to avoid overflow.
HASHES_PER_SUM = 2**16 - 1
BUCKET_KEY = ["mask", "masked"]


def compute_fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the SimHash of ``text`` as a signed integer: the bits set in over half of its XXH64 shingle hashes.

    Words are split on ASCII whitespace, and only ASCII letters are lowercased. Text shorter than ``shingle_words``
    words forms a single shingle; text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = zip(*(words[start:] for start in range(min(shingle_words, len(words)))))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), ">u8"
    )
    bit_counts = np.zeros(BITS, np.int64)
    for chunk in slice_by_count(len(hashes), HASHES_PER_SUM):
        bit_counts += (
            np.unpackbits(hashes[chunk].view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), signed=True
    )


def fingerprint(text_col: str | Column = "text", shingle_words: int = 3) -> Column:
    """Apply ``compute_fingerprint`` to a column, treating null text as empty."""

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                compute_fingerprint(text, shingle_words)
                for text in encode_utf8(texts).to_pylist()
            ],
            pa.int64(),
        )

    return sliced_udf(fingerprint_batch, "long")(text_col)


def build_covering_masks(radius: int, base_mask: int = 0) -> list[int]:
    """Return signed masks extending ``base_mask`` such that any ``radius`` free bits are excluded by some mask.

    Single-bit codes are assigned first, so every mask gains a bit if more than ``radius`` bits are free.
    """
    codes = sorted(range(1, 2 ** (radius + 1)), key=int.bit_count)
    free_bits = [
        bit
        for bit in (*(1 << position for position in range(BITS - 1)), -(1 << BITS - 1))
        if not bit & base_mask
    ]
    masks = (
        sum(
            bit
            for bit, code in zip(free_bits, cycle(codes))
            if (code & selector).bit_count() % 2
        )
        for selector in codes
    )
    return sorted({base_mask | mask for mask in masks})


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3, bucket_rows: int = 256
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``radius``.

    Returns ``doc_id``, ``fingerprint`` and ``component_id``, the smallest document id in the component. Only ids
    and fingerprints are shuffled, and fingerprints are deduplicated before the search.

    Null, empty and blank texts have fingerprint 0 and are matched normally; long texts are not truncated. Rows with
    a null id are never matched and get a null component. Duplicate rows are preserved, other columns are ignored,
    and empty input gives empty output.
    """
    doc_fingerprints = staged(
        docs.select("doc_id", fingerprint("text", shingle_words).alias("fingerprint"))
    )
    nodes = staged(
        doc_fingerprints.dropna()
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("first_id"))
    )
    edges = link_fingerprints(nodes.select("fingerprint"), radius, bucket_rows)
    components = find_connected_components(
        nodes.withColumn("node", F.col("fingerprint")), edges
    )
    labelled_df = lookup_join(
        doc_fingerprints,
        staged(components.select("fingerprint", "component_id")),
        ["fingerprint"],
        spread_by=["doc_id"],
    )
    return labelled_df.selectExpr(
        "doc_id",
        "fingerprint",
        "if(doc_id IS NULL, NULL, component_id) AS component_id",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Keep the document with the smallest id in each ``group_near_duplicates`` component, preserving all columns.

    At most one row is kept per id: the one whose text sorts first. Rows with a null id are always kept.
    """
    key_col = unique_column_name(docs, "key")
    is_first_col = unique_column_name(docs, "is_first")
    duplicate_ids = staged(
        group_near_duplicates(docs, shingle_words, radius)
        .dropna()
        .groupBy("doc_id")
        .agg(
            F.expr("bool_or(doc_id = component_id) AS is_first"),
            F.count("*").alias("copies"),
        )
        .filter("NOT is_first OR copies > 1")
        .select(F.col("doc_id").alias(key_col), F.col("is_first").alias(is_first_col))
    )
    unique_docs = docs.join(
        duplicate_ids, F.col("doc_id") == F.col(key_col), "left_anti"
    )
    repeated_canonical_ids = duplicate_ids.filter(is_first_col)
    if repeated_canonical_ids.isEmpty():
        return unique_docs
    repeated_docs = docs.join(
        repeated_canonical_ids, F.col("doc_id") == F.col(key_col), "left_semi"
    )
    deduped_docs = repeated_docs.groupBy("doc_id").agg(
        F.min_by(F.struct("*"), F.coalesce("text", F.lit(""))).alias("row")
    )
    return unique_docs.union(deduped_docs.select("row.*"))


def link_fingerprints(
    fingerprints: DataFrame, radius: int = 3, bucket_rows: int = 256
) -> DataFrame:
    """Return edges (``node``, ``other``) between distinct fingerprints.

    The edges give the same connected components as linking all pairs within ``radius``. Buckets larger than
    ``bucket_rows`` are split further, which does not affect connectivity.
    """
    if not 0 <= radius <= MAX_RADIUS or bucket_rows < 2**radius:
        raise ValueError(
            f"The radius must be 0 to {MAX_RADIUS}, and bucket_rows at least 2 ** radius."
        )
    entries = _assign_buckets(
        fingerprints, F.lit(build_covering_masks(radius)).cast("array<long>")
    )
    leaf_entries = []
    while True:
        oversized = staged(
            entries.groupBy(*BUCKET_KEY)
            .count()
            .filter(F.col("count") > bucket_rows)
            .select(*BUCKET_KEY)
        )
        leaf_entries.append(
            lookup_join(
                entries,
                oversized,
                BUCKET_KEY,
                spread_by=["fingerprint"],
                how="left_anti",
            )
        )
        # Safe to collect: the mask count is bounded by radius and depth, however many buckets are oversized.
        covers = [
            (row.mask, build_covering_masks(radius, row.mask))
            for row in oversized.select("mask").distinct().collect()
        ]
        if not covers:
            break
        pending_df = lookup_join(
            entries, oversized, BUCKET_KEY, spread_by=["fingerprint"], how="left_semi"
        )
        covers_df = F.broadcast(
            create_literal_df(
                pending_df.sparkSession, covers, "mask long, cover array<long>"
            )
        )
        entries = staged(
            _assign_buckets(
                pending_df.join(covers_df, "mask"), F.col("cover")
            ).distinct()
        )

    buckets = (
        level_df.repartition(*BUCKET_KEY)
        .groupBy(*BUCKET_KEY)
        .agg(F.collect_list("fingerprint").alias("members"))
        for level_df in leaf_entries
    )
    candidate_buckets = (
        reduce(DataFrame.unionByName, buckets)
        .filter(F.size("members") > 1)
        .select("members")
    )
    # The edges depend on batch boundaries, so materialize them to keep task retries from mixing different results.
    return staged(
        candidate_buckets.mapInArrow(
            lambda batches: _link_buckets(batches, radius), "node long, other long"
        )
    )


def _assign_buckets(fingerprints: DataFrame, masks: Column) -> DataFrame:
    exploded_df = fingerprints.select("fingerprint", F.explode(masks).alias("mask"))
    return exploded_df.selectExpr("*", "fingerprint & mask AS masked")


def _link_buckets(
    batches: Iterable[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in slice_by_size(batch["members"], 2**18):
            buckets = batch["members"][rows]
            members = buckets.flatten().to_numpy()
            sizes = get_lengths(buckets)
            bucket_ends = np.repeat(lengths_to_offsets(sizes)[1:], sizes)
            nodes, member_to_node = np.unique(members, return_inverse=True)
            roots = np.arange(len(nodes))
            left_idx = np.arange(len(members))
            for offset in range(1, sizes.max()):
                left_idx = left_idx[left_idx + offset < bucket_ends[left_idx]]
                match_idx = left_idx[
                    np.bitwise_count(
                        (members[left_idx] ^ members[left_idx + offset]).view(np.uint64)
                    )
                    <= radius
                ]
                roots = union_find(
                    roots, member_to_node[match_idx], member_to_node[match_idx + offset]
                )
            is_child = roots != np.arange(len(nodes))
            yield pa.record_batch(
                {"node": nodes[is_child], "other": nodes[roots[is_child]]}
            )
