"""Classify URLs with allow/block rules, falling back to a model trained on the rule-matched URLs.

Allowed and blocked URLs each train a variable-order Markov model over characters. A URL's score is
the difference between its per-character log-likelihoods, calibrated on held-out URLs into the
probability that it should be blocked. Characters are UTF-8 bytes.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct
from pyspark.sql.types import ArrayType, StructType

from curbline.distributed.scratch import Relay, spill
from curbline.functions.sql import (
    column_map,
    double,
    case_when,
    aliased_columns,
    string,
)
from curbline.llm.blocks import (
    Arrays,
    distinct,
    look_up,
    pack,
    store_blocks,
    unpack_blocks,
)
from curbline.llm.counting import count_keys, find_sorted
from curbline.llm.texts import chunks, map_text_chunks, to_utf8_bytes

# A wrongly blocked page is lost, whereas a wrongly allowed one still goes through other filters.
THRESHOLD = 0.9
MAX_ORDER = 5
MAX_NGRAMS = 1_000_000

# Sentinel bytes that never occur in valid UTF-8.
_BEGIN, _END = b"\xfe", b"\xff"
_MIN_CONTEXT_COUNT = 3
_CALIBRATION_FOLDS = 5


class Rule(NamedTuple):
    """An ``allow`` or ``block`` rule for a path prefix on a host and its subdomains."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class MarkovModel:
    """A variable-order model of next-byte probabilities, with Witten-Bell smoothing.

    An n-gram is a context and a byte, packed into an integer after a leading 1 bit. Its probability
    is its own ``share`` plus its context's ``escape`` times the lower-order probability.
    """

    order: int
    grams: np.ndarray
    share: np.ndarray
    contexts: np.ndarray
    escape: np.ndarray

    @classmethod
    def from_counts(cls, order: int, counts: pa.Table) -> "MarkovModel":
        """Build a model from rows of ``gram``, ``n`` and ``mass``.

        The probability mass of omitted n-grams is assigned to the escape probability.
        """
        ngrams, n, mass = (
            counts.sort_by("gram")[name].to_numpy() for name in ("gram", "n", "mass")
        )
        contexts, context_idx = np.unique(ngrams >> 8, return_inverse=True)
        return cls(
            order, ngrams, n / mass, contexts, 1 - np.bincount(context_idx, n / mass)
        )

    def completed(self, keys: np.ndarray, shares: np.ndarray) -> "MarkovModel":
        """Return a model for the sorted ``keys``, merging in ``shares`` from ``UrlModel.rest``."""
        ngrams = keys[keys > 0]
        contexts = -keys[keys < 0][::-1]
        share = (
            np.append(self.share, 0)[find_sorted(self.grams, ngrams)] + shares[keys > 0]
        )
        escape = np.append(self.escape, 1)[find_sorted(self.contexts, contexts)]
        return MarkovModel(
            self.order, ngrams, share, contexts, escape - shares[keys < 0][::-1]
        )

    def log_likelihoods(self, urls: list[bytes]) -> np.ndarray:
        """Return each URL's mean natural-log probability per byte, including the end marker."""
        probability = 1 / 256
        for ngrams in _iter_ngrams(urls, self.order):
            share = np.append(self.share, 0)[find_sorted(self.grams, ngrams)]
            escape = np.append(self.escape, 1)[find_sorted(self.contexts, ngrams >> 8)]
            probability = share + escape * probability
        lengths = np.array([len(url) + 1 for url in urls], np.int64)
        return (
            np.add.reduceat(np.log(probability), lengths.cumsum() - lengths) / lengths
        )


@dataclass(frozen=True)
class UrlModel:
    """Two Markov models and a linear map from their log-likelihood ratio to rejection log-odds.

    Attributes:
        rest: Materialized lookup table of any n-grams beyond the in-memory limit. Each row has an
            n-gram ``key`` and its ``accepted`` and ``rejected`` shares. Rows keyed by a negated
            context hold the sums of those shares for that context.
    """

    accepted: MarkovModel
    rejected: MarkovModel
    slope: float = 1.0
    intercept: float = 0.0
    rest: DataFrame | None = None

    def with_log_ratio(self, df: DataFrame) -> DataFrame:
        """Add ``log_ratio``, the rejected minus the accepted log-likelihood per byte of ``url``."""
        if self.rest is not None:
            return _compute_log_ratio_by_join(df, self)

        def score_chunk(chunk: list[bytes]) -> np.ndarray:
            return self.rejected.log_likelihoods(chunk) - self.accepted.log_likelihoods(
                chunk
            )

        return df.withColumn(
            "log_ratio", map_text_chunks(score_chunk, "double", to_utf8_bytes("url"))
        )


def apply_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return each row's ``page_id``, ``url``, ``host``, ``path``, matched ``rule`` and ``verdict``.

    The host runs from the first ``://`` to ``/``, ``?``, ``#`` or the end, with A-Z lowercased; the
    path continues to ``?``, ``#`` or the end. Both are empty for a null URL or one without ``://``.
    The longest matching rule takes precedence, with ties going to ``block``. If no rule matches,
    ``rule`` and ``verdict`` are null.
    """
    if invalid_verdicts := {rule.verdict for rule in rules} - {"allow", "block"}:
        raise ValueError(
            f"a rule must allow or block, not {', '.join(sorted(invalid_verdicts))}"
        )
    cases = [("false", "struct('' AS rule, '' AS verdict)")]
    for verdict, host, path in sorted(
        rules, key=lambda r: (len(r.host + r.path), r), reverse=True
    ):
        host_matches = f"endswith('.' || host, {string('.' + host.lower())})"
        rule_struct = (
            f"struct({string(host + path)} AS rule, {string(verdict)} AS verdict)"
        )
        cases.append(
            (f"{host_matches} AND startswith(path, {string(path)})", rule_struct)
        )
    url_part = "regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', {})"
    return (
        pages.selectExpr(
            "page_id",
            "url",
            f"translate({url_part.format(1)}, '{ascii_uppercase}', '{ascii_lowercase}') AS host",
            f"{url_part.format(2)} AS path",
        )
        .withColumns(column_map(ruling=case_when(cases)))
        .select("page_id", "url", "host", "path", "ruling.*")
    )


def fit_url_model(
    examples: DataFrame, max_order: int = MAX_ORDER, max_grams: int = MAX_NGRAMS
) -> UrlModel | None:
    """Fit a model on rows of ``url`` and ``rejected``, ignoring unlabelled rows.

    The URLs are split 80/20 into training and calibration sets. Returns None unless the training
    set contains both classes.

    Args:
        max_order: Maximum context length, up to 6 bytes. Contexts seen fewer than three times are
            dropped.
        max_grams: Maximum number of each model's most frequent n-grams sent to the tasks. The rest
            are looked up with a join, so this does not affect scores.
    """
    if not 0 <= max_order <= 6:
        raise ValueError(f"max_order must lie between 0 and 6, not {max_order}")
    examples = spill(
        examples.filter("rejected IS NOT NULL")
        .select(to_utf8_bytes("url").alias("url"), "rejected")
        .withColumns(
            column_map(calibrates=f"pmod(xxhash64(url), {_CALIBRATION_FOLDS}) = 0")
        )
    )
    train_examples = examples.filter("NOT calibrates")
    if train_examples.select("rejected").distinct().count() < 2:
        return None

    def extract_ngram_label_keys(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for label in (0, 1):
            urls = batch["url"].filter(batch["rejected"].to_numpy(False) == label)
            for row_slice in chunks(urls):
                for ngrams in _iter_ngrams(urls[row_slice].to_pylist(), max_order):
                    yield 2 * ngrams + label

    # A context has at most 256 n-grams, which bounds the size of each window partition.
    window = "OVER (PARTITION BY key % 2, key DIV 512)"
    counts = spill(
        count_keys(train_examples, extract_ngram_label_keys)
        .withColumns(column_map(seen=f"sum(n) {window}", mass=f"sum(n + 1) {window}"))
        .filter(f"seen >= {_MIN_CONTEXT_COUNT}")
        .selectExpr("key % 2 AS label", "key DIV 2 AS gram", "n", "mass")
    )
    return _calibrate_model(
        _split_model(counts, max_order, max_grams), examples.filter("calibrates")
    )


def classify_urls(
    pages: DataFrame, rules: Sequence[Rule], threshold: float = THRESHOLD
) -> DataFrame:
    """Run :func:`apply_rules`, add ``log_ratio`` and ``block_probability``, and fill null verdicts.

    A URL that matches no rule is blocked if its probability exceeds ``threshold``. A null URL is
    scored as an empty string. If the rules yield no examples of one class, no model is fitted: both
    scores are null and unmatched URLs are allowed. Null and duplicate ids are preserved. Long URLs
    are not truncated, other columns are ignored, and empty input returns no rows.
    """
    rule_results = apply_rules(pages, rules)
    if model := fit_url_model(
        rule_results.selectExpr("url", "verdict = 'block' AS rejected")
    ):
        log_odds = f"{double(model.slope)} * log_ratio + {double(model.intercept)}"
        scored = model.with_log_ratio(rule_results)
        scored = scored.withColumns(
            column_map(block_probability=f"1 / (1 + exp(-({log_odds})))")
        )
    else:
        scored = rule_results.selectExpr(
            "*", "double(NULL) log_ratio", "double(NULL) block_probability"
        )
    model_verdict = f"if(block_probability > {double(threshold)}, 'block', 'allow')"
    return scored.withColumns(column_map(verdict=f"coalesce(verdict, {model_verdict})"))


def _split_model(counts: DataFrame, order: int, max_grams: int) -> UrlModel:
    """Keep each model's most frequent n-grams in memory and materialize the rest as a table."""
    histogram = (
        counts.groupBy("label", "n").count().toArrow().sort_by([("n", "descending")])
    )
    labels, n, n_entries = (column.to_numpy() for column in histogram.columns)
    models, cutoffs = [], []
    for label in (0, 1):
        label_mask = labels == label
        cutoffs.append(
            n[label_mask][n_entries[label_mask].cumsum() > max_grams].max(initial=0)
        )
        top_ngrams = counts.filter(f"label = {label} AND n > {cutoffs[label]}").drop(
            "label"
        )
        models.append(MarkovModel.from_counts(order, top_ngrams.toArrow()))
    if not any(cutoffs):
        return UrlModel(*models)
    overflow = (
        counts.filter(f"n <= if(label = 1, {cutoffs[1]}, {cutoffs[0]})")
        .selectExpr(
            "explode(array(gram, -(gram DIV 256))) AS key", "label", "n / mass AS share"
        )
        .groupBy("key")
        .agg(
            *aliased_columns(
                accepted="sum(share * (1 - label))", rejected="sum(share * label)"
            )
        )
    )
    return UrlModel(*models, rest=spill(overflow))


def _compute_log_ratio_by_join(df: DataFrame, model: UrlModel) -> DataFrame:
    """Pack the rows into blocks and score each by looking up its n-grams in ``model.rest``."""
    accepted = model.accepted
    rejected = model.rejected

    def pack_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[row_slice] for batch in batches for row_slice in chunks(batch["url"])
        ):
            urls = chunk["url"].to_pylist()
            offsets = np.cumsum([0, *map(len, urls)])
            yield pa.record_batch(
                {
                    "rows": pa.ListArray.from_arrays([0, len(chunk)], chunk["row"]),
                    "size": [int(offsets[-1]) + len(urls)],
                    "urls": [pack(np.frombuffer(b"".join(urls), np.uint8))],
                    "bounds": [pack(offsets)],
                    "log_ratio": [pack(np.empty(0))],
                }
            )

    def get_urls(block: Arrays) -> list[bytes]:
        return [
            block["urls"][start:end].tobytes()
            for start, end in pairwise(block["bounds"])
        ]

    def get_lookup_keys(block: Arrays) -> np.ndarray:
        ngrams = np.concatenate(
            [*map(distinct, _iter_ngrams(get_urls(block), accepted.order))]
        )
        return np.append(distinct(-(ngrams >> 8)), ngrams)

    def score_block(block: Arrays, matches: Arrays) -> Arrays:
        keys = get_lookup_keys(block)
        urls = get_urls(block)
        rejected_loglik = rejected.completed(keys, matches["rejected"]).log_likelihoods(
            urls
        )
        accepted_loglik = accepted.completed(keys, matches["accepted"]).log_likelihoods(
            urls
        )
        return {"log_ratio": rejected_loglik - accepted_loglik}

    def unpack_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_rows, block in zip(batch["rows"], unpack_blocks(batch)):
                yield pa.record_batch(
                    {"row": block_rows.values, "log_ratio": block["log_ratio"]}
                )

    wrapped = df.select(struct("*").alias("row"), to_utf8_bytes("url").alias("url"))
    schema = StructType().add("rows", ArrayType(df.schema)).add("size", "long")
    for name in ("urls", "bounds", "log_ratio"):
        schema.add(name, "binary")
    blocks = store_blocks(wrapped.mapInArrow(pack_rows, schema), Relay())
    (n_bytes,) = blocks.selectExpr("nvl(sum(size), 0)").first()
    n_keys = n_bytes * (accepted.order + 1) + model.rest.count()
    scored = look_up(blocks, model.rest, get_lookup_keys, score_block, n_keys).select(
        "rows", "log_ratio"
    )
    output_schema = StructType().add("row", scored.schema["rows"].dataType.elementType)
    output_schema.add("log_ratio", "double")
    return scored.mapInArrow(unpack_rows, output_schema).select("row.*", "log_ratio")


def _iter_ngrams(urls: list[bytes], max_order: int) -> Iterator[np.ndarray]:
    """Yield the n-grams ending at every URL byte and end marker, for each context length from 0."""
    padded = b"".join(
        _BEGIN * max_order + url.replace(_BEGIN, b"?") + _END for url in urls
    )
    symbols = np.frombuffer(padded, np.uint8).astype(np.int64)
    positions = np.flatnonzero(symbols != _BEGIN[0])
    packed = 0
    for order in range(max_order + 1):
        packed = packed | symbols[positions - order] << 8 * order
        yield packed | 1 << 8 * (order + 1)


def _calibrate_model(model: UrlModel, held_out: DataFrame) -> UrlModel:
    """Fit Platt scaling on a histogram of the scores, whose range does not grow with the data."""
    histogram = (
        model.with_log_ratio(held_out)
        .groupBy(F.round("log_ratio", 3).alias("score"))
        .agg(
            *aliased_columns(
                rejected="count_if(rejected)", accepted="count_if(NOT rejected)"
            )
        )
        .toArrow()
        .sort_by("score")
    )
    score, rejected, accepted = (column.to_numpy() for column in histogram.columns)
    if not (rejected.any() and accepted.any()):
        return model
    # Smoothed targets keep the coefficients finite when the classes are perfectly separable.
    target = rejected * (1 - 1 / (rejected.sum() + 2)) + accepted / (accepted.sum() + 2)
    design = np.column_stack([score, np.ones_like(score)])
    n = rejected + accepted
    coef = np.zeros(2)
    for _ in range(100):
        probability = (1 + np.tanh(design @ coef / 2)) / 2
        hessian = design.T * (
            n * probability * (1 - probability)
        ) @ design + 1e-3 * np.eye(2)
        coef += np.linalg.solve(
            hessian, design.T @ (target - n * probability) - 1e-3 * coef
        )
    return replace(model, slope=float(coef[0]), intercept=float(coef[1]))
