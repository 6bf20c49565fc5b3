"""Toxicity scoring with a factorization machine over hashed terms.

An additive model weights an insult and a group name independently, whereas pairwise factors capture
their interaction. Features are binary (term presence), so a long text cannot dilute an insult.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc

from curbline.distributed.lookups import join_lookup
from curbline.distributed.sampling import sample_at_most
from curbline.distributed.scratch import spill
from curbline.functions.sql import column_map, aliased_columns
from curbline.llm.counting import count_keys
from curbline.llm.factorization import (
    FactorizationMachine,
    TrainingConfig,
    fit_factorization_machine,
)
from curbline.llm.texts import (
    alphanumeric_words,
    map_text_chunks,
    map_texts,
    fibonacci_hash,
    to_utf8_bytes,
    word_hashes,
)

THRESHOLD = 0.7
MAX_EXAMPLES = 50_000
MAX_TERMS = 4096

# Word prefixes of these byte lengths are also terms, which generalize to other forms of the word.
_STEM_BYTES = (5, 6, 7)
# Critical value of the G statistic at p = 0.001.
_MIN_ASSOCIATION = 10.83
_N_COMMON_TERMS = 128
_SKETCH_TERMS = 4


@dataclass(frozen=True)
class ToxicityModel:
    """A factorization machine and the term hash for each of its features."""

    terms: np.ndarray
    machine: FactorizationMachine

    def score(self, texts: Column) -> Column:
        """Return the probability that each UTF-8 text is toxic."""

        def score_chunk(chunk: list[bytes]) -> np.ndarray:
            terms = pa.array(
                [hashed_terms(text) for text in chunk], pa.list_(pa.int32())
            )
            return self.machine.probabilities(
                *_extract_features(terms, self.terms), len(chunk)
            )

        return map_text_chunks(score_chunk, "double", texts)


def hashed_terms(text: bytes) -> np.ndarray:
    """Return the sorted, distinct 32-bit hashes of a text's case-folded words and stems.

    A stem shared by several distinct words adds an extra term: one harmless word may share a
    prefix with an insult by chance, but two rarely do.
    """
    words = list(
        set(alphanumeric_words(text.decode(errors="replace").casefold().encode()))
    )
    prefixes = np.array(words, "S8").view("<i8")
    stems = [
        (prefixes & (1 << 8 * n) - 1)[prefixes >> 8 * (n - 1) != 0] for n in _STEM_BYTES
    ]
    hashes = np.sort(fibonacci_hash(np.concatenate([word_hashes(words), *stems])))
    shared_stems = fibonacci_hash(hashes[1:][hashes[1:] == hashes[:-1]])
    hashes = np.sort(np.concatenate([hashes, shared_stems]).astype(np.int32))
    return np.append(hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]])


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_TERMS,
    training: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Fit a toxicity model on labelled documents, using only their text for features.

    Spark extracts and counts the terms. The model is then fitted on a matrix with one bit per
    example and selected term. The two limits bound its size, to at most 26 MB by default.

    Args:
        labels: Rows of ``doc_id`` and ``toxic``, 0 or 1. Rows with a null are ignored, and a
            document with conflicting labels is toxic. With no examples, every text scores 0.5.
        max_examples: Above this many labelled documents, a deterministic uniform sample is used.
            Duplicate and near-duplicate texts count once per label.
        max_terms: Maximum number of terms selected by association with the label. The most
            frequent terms are added as well, since a term may matter only in an interaction.
    """
    doc_labels = (
        labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(*aliased_columns(label="max(int(boolean(toxic)))"))
    )
    sample = sample_at_most(doc_labels, max_examples, key="doc_id")
    labelled = spill(
        join_lookup(docs.select("doc_id", "text"), sample, ["doc_id"])
        .select(
            "label",
            map_texts(hashed_terms, "array<int>", to_utf8_bytes()).alias("terms"),
        )
        .withColumns(
            column_map(
                sketch=f"xxhash64(label, slice(terms, 1, {_SKETCH_TERMS}))",
                content="xxhash64(label, terms)",
                row="monotonically_increasing_id()",
            )
        )
    )
    # Deduplicate on the lowest hashes, which near-duplicates usually share. Otherwise every word
    # of a repeated toxic text would look toxic.
    deduped_rows = labelled.groupBy("sketch").agg(
        *aliased_columns(row="min_by(row, content)")
    )
    deduped_rows = sample_at_most(deduped_rows, max_examples, key="sketch").select(
        "row"
    )
    examples = join_lookup(labelled, deduped_rows, ["row"], "left_semi")
    terms = _select_terms(examples.select("label", "terms"), max_terms)
    bits, targets = _build_feature_matrix(
        examples.select("sketch", "label", "terms"), terms
    )
    return ToxicityModel(
        terms, fit_factorization_machine(bits, targets, len(terms), training)
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (1 if ``score >= threshold``, else 0) per row.

    A null or empty text scores the same as a text with no known terms. Null and duplicate ids are
    preserved. Long texts are not truncated, other columns are ignored, and empty input returns no
    rows. No shuffle is required.
    """
    scored = docs.select("doc_id", model.score(to_utf8_bytes()).alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving all columns."""
    return docs.filter(model.score(to_utf8_bytes()) < threshold)


def _select_terms(examples: DataFrame, max_terms: int) -> np.ndarray:
    def extract_term_label_keys(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for terms, label in zip(batch["terms"], batch["label"].to_pylist()):
            yield 2 * terms.values.to_numpy().astype(np.int64) + label

    def sum_xlogx(*counts: str) -> str:
        return " + ".join(f"({count}) * ln(greatest({count}, 1))" for count in counts)

    n_total, n_toxic = examples.selectExpr("count(*)", "count_if(label = 1)").first()
    cells = sum_xlogx(
        "toxic", "n - toxic", f"{n_toxic} - toxic", f"{n_total - n_toxic} - n + toxic"
    )
    marginals = sum_xlogx("n", f"{n_total} - n", f"{n_toxic}", f"{n_total - n_toxic}")
    counts = spill(
        count_keys(examples, extract_term_label_keys)
        .groupBy(*aliased_columns(term="int(shiftright(key, 1))"))
        .agg(*aliased_columns(n="sum(n)", toxic="sum(n * (key & 1))"))
        .filter("n > 1")
        .withColumns(
            column_map(
                association=f"2 * ({cells} + {sum_xlogx(f'{n_total}')} - ({marginals}))"
            )
        )
    )
    significant_terms = counts.filter(f"association > {_MIN_ASSOCIATION}")
    selected_terms = [
        *significant_terms.orderBy(desc("association"), "term")
        .select("term")
        .take(max_terms),
        *counts.orderBy(desc("n"), "term").select("term").take(_N_COMMON_TERMS),
    ]
    return np.unique(np.array(selected_terms, np.int32))


def _build_feature_matrix(
    examples: DataFrame, terms: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bit-packed document-term matrix and the labels, in a deterministic row order."""
    bytes_per_row = len(terms) // 8 + 1

    def pack_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, features = _extract_features(batch["terms"], terms)
            bits = np.zeros((len(batch), bytes_per_row), np.uint8)
            np.bitwise_or.at(
                bits, (rows, features // 8), (128 >> features % 8).astype(np.uint8)
            )
            packed = pa.array([row.tobytes() for row in bits], pa.binary())
            yield batch.select(["sketch", "label"]).append_column("bits", packed)

    table = examples.mapInArrow(
        pack_features, "sketch bigint, label int, bits binary"
    ).toArrow()
    table = table.sort_by("sketch")
    bits = np.frombuffer(b"".join(table["bits"].to_pylist()), np.uint8)
    return bits.reshape(-1, bytes_per_row), table["label"].to_numpy()


def _extract_features(
    doc_terms: pa.ListArray, terms: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and the index into ``terms`` of every known term in ``doc_terms``."""
    features = pc.index_in(doc_terms.flatten(), pa.array(terms))
    matched_idx = pc.indices_nonzero(features.is_valid()).to_numpy().astype(np.int64)
    end_offsets = np.cumsum(doc_terms.value_lengths().to_numpy(), dtype=np.int64)
    return (
        np.searchsorted(end_offsets, matched_idx, "right"),
        features.drop_null().to_numpy(),
    )
