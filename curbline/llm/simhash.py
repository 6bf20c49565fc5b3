"""Near-duplicate detection using SimHash fingerprints and Golay-code fuzzy join keys.

Fingerprints are deduplicated first, then joined on their fuzzy keys and verified by Hamming
distance. Each task emits only the edges needed to preserve connectivity. No match is missed.
"""

import math
from collections.abc import Iterator
from itertools import count, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh64_intdigest

from curbline.distributed.components import connected_components
from curbline.distributed.kernels import label_components
from curbline.distributed.lookups import join_lookup
from curbline.distributed.scratch import spill
from curbline.functions.sql import column_map, aliased_columns
from curbline.llm.golay import GolayKeys, bit_patterns
from curbline.llm.texts import wrap_in_struct, map_texts, to_utf8_bytes

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HOT_BUCKET_THRESHOLD = 2048

_SEED = 42
_HASHES_PER_VOTE = 65_535


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash of a text as a signed 64-bit integer.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Words are split on
    whitespace and ASCII-lowercased. A text shorter than a shingle is treated as one shingle, and a
    text with no words has fingerprint zero.
    """
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASHES_PER_VOTE):
        bits = np.unpackbits(hashes[start : start + _HASHES_PER_VOTE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Group near duplicates and return each row's ``doc_id``, ``fingerprint`` and ``component_id``.

    ``component_id`` is the smallest id in the connected component, where edges join fingerprints
    at most ``max_distance`` bits apart. Null, empty and blank texts are duplicates of each other.
    Rows are grouped by their own text regardless of id; a group whose ids are all null has a null
    ``component_id``. Long texts are not truncated. Other columns are ignored, and empty input
    returns no rows.
    """
    fingerprint_col = map_texts(
        lambda text: fingerprint(text, shingle_words), "bigint", to_utf8_bytes()
    )
    fingerprints = spill(docs.select("doc_id", fingerprint_col.alias("fingerprint")))
    return group_fingerprints(fingerprints, max_distance)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the documents with the smallest id in each near-duplicate group, with all columns.

    If several rows share such an id, one is kept per distinct text. Rows with null ids are all kept.
    """
    duplicate_ids = spill(
        near_duplicate_groups(docs, shingle_words, max_distance)
        .groupBy("doc_id")
        .agg(*aliased_columns(leads="any(doc_id = component_id)", n_rows="count(*)"))
        .filter("NOT leads OR n_rows > 1")
    )
    wrapped = wrap_in_struct(docs).withColumns(column_map(doc_id="doc.doc_id"))
    unique_docs = join_lookup(
        wrapped, duplicate_ids.select("doc_id"), ["doc_id"], "left_anti"
    ).select("doc.*")
    repeated_canonical_ids = duplicate_ids.filter("leads").select("doc_id")
    if repeated_canonical_ids.isEmpty():
        return unique_docs
    duplicates = join_lookup(wrapped, repeated_canonical_ids, ["doc_id"], "left_semi")
    deduped = duplicates.groupBy("doc_id", "doc.text").agg(
        *aliased_columns(doc="min_by(doc, to_json(doc))")
    )
    return unique_docs.union(deduped.select("doc.*"))


def group_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    hot_bucket_threshold: int = HOT_BUCKET_THRESHOLD,
) -> DataFrame:
    """Add ``component_id`` to a materialized DataFrame of ``doc_id`` and ``fingerprint``.

    Args:
        max_distance: Maximum Hamming distance, from 0 to 4 bits.
        hot_bucket_threshold: Keys with more fingerprints than this are split up rather than
            compared in a single task. Affects performance only, never the result.
    """
    if not 0 <= max_distance <= 4:
        raise ValueError(f"max_distance must lie between 0 and 4, not {max_distance}")
    distinct_fingerprints = spill(
        fingerprints.groupBy("fingerprint").agg(
            *aliased_columns(first="min(doc_id)", n="count(*)")
        )
    )
    edges = _build_similarity_edges(
        distinct_fingerprints.select("fingerprint"), max_distance, hot_bucket_threshold
    )
    roots = connected_components(edges.withColumns(column_map(place="target")))
    components = spill(
        distinct_fingerprints.join(
            roots.toDF("fingerprint", "root"), "fingerprint", "left"
        )
        .filter("root IS NOT NULL OR n > 1")
        .selectExpr("fingerprint", "first", "coalesce(root, fingerprint) AS root")
    )
    canonical_ids = components.groupBy("root").agg(
        *aliased_columns(leader="min(first)")
    )
    component_lookup = join_lookup(components, canonical_ids, ["root"]).select(
        "fingerprint", "leader"
    )
    return join_lookup(
        fingerprints, component_lookup, ["fingerprint"], "left"
    ).selectExpr("doc_id", "fingerprint", "coalesce(leader, doc_id) AS component_id")


def _build_similarity_edges(
    distinct_fingerprints: DataFrame, max_distance: int, hot_bucket_threshold: int
) -> DataFrame:
    """Return (``source``, ``target``) edges with the same connectivity as all matching pairs."""
    golay = GolayKeys(max_distance)

    def add_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, fingerprints = golay.keys(batch["fingerprint"].to_numpy())
            yield pa.record_batch({"key": keys, "fingerprint": fingerprints})

    def join_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            keys, fingerprints = (column.to_numpy() for column in batch.columns)
            sizes = np.unique(keys, return_counts=True)[1]
            # The first and last buckets may span batch or partition boundaries.
            is_local = (np.repeat(sizes, sizes) <= hot_bucket_threshold) & ~np.isin(
                keys, keys[[0, -1]]
            )
            source, target = _link_within_buckets(
                keys[is_local], fingerprints[is_local], max_distance
            )
            yield pa.record_batch({"source": source, "target": target})
            deferred = np.unique(fingerprints[~is_local])
            null_targets = pa.nulls(len(deferred), pa.int64())
            yield pa.record_batch({"source": deferred, "target": null_targets})

    joined = spill(
        distinct_fingerprints.mapInArrow(add_keys, "key bigint, fingerprint bigint")
        .repartitionByRange("key", "fingerprint")
        .sortWithinPartitions("key")
        .mapInArrow(join_buckets, "source bigint, target bigint")
    )
    deferred = joined.filter("target IS NULL").select("source").distinct()
    return joined.dropna().union(_link_by_midpoint(deferred, max_distance)).distinct()


def _link_within_buckets(
    keys: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compare fingerprints within runs of equal keys and link each to its component's minimum."""
    nodes, node_idx = np.unique(fingerprints, return_inverse=True)
    root = np.arange(len(nodes))
    rows = np.arange(len(keys))
    for lag in count(1):
        rows = rows[rows + lag < len(keys)]
        rows = rows[keys[rows] == keys[rows + lag]]
        if not len(rows):
            break
        diff_bits = (fingerprints[rows] ^ fingerprints[rows + lag]).view(np.uint64)
        matches = rows[np.bitwise_count(diff_bits) <= max_distance]
        root = label_components(
            len(nodes), root[node_idx[matches]], root[node_idx[matches + lag]]
        )[root]
    is_non_root = nodes != nodes[root]
    return nodes[is_non_root], nodes[root][is_non_root]


def _link_by_midpoint(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Build edges for fingerprints in hot or split buckets, at a cost linear in their number.

    Any two matching fingerprints share a midpoint in Hamming space. Each fingerprint is exploded
    into its candidate midpoints and linked to the smallest fingerprint within half of
    ``max_distance`` of each one. At distance two, at most 65 fingerprints share a midpoint.
    """
    masks = ", ".join(
        f"bigint('{mask}')" for mask in bit_patterns(64, math.ceil(max_distance / 2))
    )
    candidate = f"if(bit_count(step) <= {max_distance // 2}, source, NULL)"
    return (
        fingerprints.selectExpr("source", f"explode(array({masks})) AS step")
        .selectExpr(
            "source", f"min({candidate}) OVER (PARTITION BY source ^ step) AS target"
        )
        .filter("source <> target")
    )
