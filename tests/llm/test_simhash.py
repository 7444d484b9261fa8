"""Tests for SimHash fingerprints and connected components, validated against all-pairs comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import lit, xxhash64
from xxhash import xxh64

from orderlake.llm import queries, simhash
from tests.compare import collect_by_key, values
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_edge_case_id_documents,
    generate_prose,
    load_texts,
)
from tests.shop import frame


def reference_fingerprint(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxh64(" ".join(shingle).encode(), seed=42).intdigest() for shingle in shingles
    ]
    bit_counts = (sum(value >> bit & 1 for value in hashes) for bit in range(64))
    return sum(
        1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(hashes)
    )


def brute_force(fingerprints: dict[int, int], radius: int) -> dict[int, int]:
    components = {}
    for root_id in sorted(fingerprints):
        queue = [] if root_id in components else [root_id]
        components.setdefault(root_id, root_id)
        for doc_id in queue:
            for other_id, fingerprint in fingerprints.items():
                if (
                    other_id not in components
                    and (fingerprint ^ fingerprints[doc_id]).bit_count() <= radius
                ):
                    components[other_id] = root_id
                    queue.append(other_id)
    return components


@pytest.mark.parametrize(
    "text", [*EDGE_CASE_TEXTS, "A b", "a b c d", "É é\vx\fy", "a b " * 9]
)
def test_fingerprint_matches_reference_implementation(text):
    assert simhash.fingerprint(
        (text or "").encode(), 3
    ) % 2**64 == reference_fingerprint(text)


def test_shingle_hash_matches_spark_xxhash64(spark):
    [(expected,)] = values(spark.range(1).select(xxhash64(lit("é b c")).alias("hash")))
    assert simhash.fingerprint("é  B\nc".encode(), 3) == expected


@pytest.mark.parametrize(
    "radius, lane_rows, slab_rows",
    [(3, 10_000, 10_000), (3, 100, 150), (0, 100, 50), (6, 500, 600), (9, 1, 600)],
)
def test_transitive_matches_and_skewed_buckets_match_brute_force(
    spark, radius, lane_rows, slab_rows
):
    rng = random.Random(radius)
    fingerprints = [0, 2**64 - 1, 2**63]
    for _ in range(1500):
        base_fingerprint = rng.choice(
            [rng.getrandbits(64), rng.getrandbits(16), *fingerprints[-2:]]
        )
        flipped_bits = rng.sample(range(64), rng.randint(0, radius + 1))
        fingerprints.append(base_fingerprint ^ sum(1 << bit for bit in flipped_bits))
    rng.shuffle(fingerprints)
    signed_fingerprints = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    fingerprints_df = frame(
        spark, "doc_id long, fingerprint long", enumerate(signed_fingerprints, -9)
    )
    result_df = simhash.hamming_components(
        fingerprints_df, radius, lane_rows, slab_rows
    )
    expected = brute_force(dict(enumerate(fingerprints, -9)), radius)
    assert collect_by_key(result_df, "doc_id", "component_id") == expected


@pytest.mark.parametrize(
    "wanted_lanes, n_masks", [(0, 4), (50_000, 4), (10**7, 10), (10**9, 20)]
)
def test_any_three_bit_flips_leave_a_bucket_key_unchanged(wanted_lanes, n_masks):
    masks = simhash.bucket_masks(3, wanted_lanes)
    assert len(masks) == n_masks
    for bits in combinations([1 << bit for bit in range(64)], 3):
        assert any(mask & sum(bits) == 0 for mask in masks)


def test_keeps_first_document_per_component_and_preserves_columns(spark):
    long_text = generate_prose(0, 500_000)
    texts = [
        generate_prose(1, 80),
        None,
        long_text,
        "",
        f"{long_text} more",
        generate_prose(1, 80).upper(),
        " \n",
    ]
    docs = make_documents(spark, texts)
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert values(deduplicated_df, "doc_id") == [(0,), (1,), (2,)]


def test_handles_null_ids_duplicate_ids_and_empty_input(spark):
    columns = ["doc_id", "component_id"]
    assert values(
        simhash.near_duplicates(make_edge_case_id_documents(spark, "a b c")), *columns
    ) == [(1, 1)]
    assert values(simhash.near_duplicates(make_documents(spark, [])), *columns) == []


def test_query_matches_brute_force(spark, data_dir):
    fingerprints = {
        n: reference_fingerprint(text)
        for n, text in load_texts(spark, data_dir).items()
    }
    expected = [
        (n, f"{fingerprints[n]:016x}", root_id)
        for n, root_id in brute_force(fingerprints, 3).items()
    ]
    assert values(queries.simhash_near_dedup(spark, data_dir)) == sorted(expected)
