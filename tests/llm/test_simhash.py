"""Tests for SimHash clustering against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from curbline.llm import queries
from curbline.llm.golay import GolayKeys, bit_patterns
from curbline.llm.simhash import drop_near_duplicates, fingerprint, group_fingerprints
from tests import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    write_data_folder,
    make_document_table,
    documents,
    generate_text,
    rows,
)


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [words[n : n + 3] for n in range(max(len(words) - 2, bool(words)))]
    hashes = [xxh64_intdigest(b" ".join(shingle), seed=42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def brute_force_clusters(fingerprints, max_distance):
    pairs = combinations(enumerate(fingerprints), 2)
    edges = [(a, b) for (a, x), (b, y) in pairs if (x ^ y).bit_count() <= max_distance]
    component_ids = brute_force.components(edges)
    return [component_ids.get(doc_id, doc_id) for doc_id in range(len(fingerprints))]


def flip_random_bits(value, n_bits, rng):
    return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))


def to_signed_int64(values):
    return np.array(values, np.uint64).view(np.int64)


def test_golay_decoding_returns_one_or_six_indices():
    golay = GolayKeys(2)
    indices = golay.indices(bit_patterns(23, 3))
    assert not indices[:, 0].any()
    assert [len(set(word_indices)) for word_indices in indices.tolist()] == [
        1
    ] * 277 + [6] * 1771


@pytest.mark.parametrize("max_distance", range(5))
def test_fingerprints_within_max_distance_share_a_bucket_key(max_distance):
    golay = GolayKeys(max_distance)
    rng = random.Random(3)
    error_masks = bit_patterns(64, max_distance)
    for _ in range(8):
        base = to_signed_int64([rng.getrandbits(64)])
        neighbors = (
            base
            ^ error_masks[
                rng.sample(range(len(error_masks)), min(len(error_masks), 5000))
            ]
        )
        keys, fingerprints = golay.keys(neighbors)
        assert set(fingerprints[np.isin(keys, golay.keys(base)[0])]) == set(neighbors)


def test_random_fingerprints_have_few_key_collisions():
    keys, _ = GolayKeys(2).keys(
        np.random.default_rng(0).integers(-(2**63), 2**63, 20_000)
    )
    assert len(keys) <= 16 * 20_000 and len(keys) - len(set(keys)) < 50


def test_bit_counts_do_not_overflow_on_long_text():
    assert fingerprint(b"a " * 70_000) == fingerprint(b"a a a")


def test_simhash_groups_match_reference_implementation(spark, tmp_path):
    texts = [
        f"{generate_text(n % 6, 300)} {generate_text(n, n % 7)}" for n in range(60)
    ] + EDGE_CASE_TEXTS
    texts += ["a b c d", texts[0].upper()]
    fingerprints = [reference_simhash(text) for text in texts]
    expected = zip(
        range(len(texts)),
        (f"{fp:016x}" for fp in fingerprints),
        brute_force_clusters(fingerprints, 2),
    )
    data_dir = write_data_folder(tmp_path, documents=make_document_table(texts))
    assert rows(queries.simhash_groups(spark, data_dir)) == list(expected)


@pytest.mark.parametrize(
    ("session", "max_distance", "crowded"),
    [("spark", 2, 2048), ("spark", 3, 2048), ("spark", 1, 1), ("scattered", 2, 3)],
)
def test_clustering_is_exact_for_chains_and_skewed_or_split_buckets(
    request, session, max_distance, crowded
):
    rng = random.Random(4)
    fingerprints = [flip_random_bits(2**63, rng.randrange(5), rng) for _ in range(300)]
    for _ in range(15):
        fingerprints.append(rng.getrandbits(64))
        for _ in range(20):
            fingerprints.append(
                flip_random_bits(fingerprints[-1], rng.randrange(max_distance + 2), rng)
            )
    rng.shuffle(fingerprints)

    table = pa.table(
        {
            "doc_id": range(len(fingerprints)),
            "fingerprint": to_signed_int64(fingerprints),
        }
    )
    table = request.getfixturevalue(session).createDataFrame(table)
    groups = rows(
        group_fingerprints(table, max_distance, crowded), "doc_id", "component_id"
    )
    assert groups == list(enumerate(brute_force_clusters(fingerprints, max_distance)))


def test_drop_near_duplicates_keeps_one_document_per_cluster(spark):
    text_a = generate_text(1)
    text_b = generate_text(2)
    docs_df = documents(
        spark,
        [text_a, text_a, text_a, text_b, None, "", text_a],
        ids=[1, 1, 2, 3, 4, 5, None],
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert rows(deduped_df, "doc_id", "fingerprint") == [
        (n, "own fingerprint") for n in (1, 3, 4, None)
    ]


def test_drop_near_duplicates_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
