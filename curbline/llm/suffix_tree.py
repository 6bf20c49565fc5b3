"""A probabilistic suffix tree over words (D. Ron, Y. Singer and N. Tishby, 1996).

The tree is built one level at a time. Spark counts the next tokens of every frequent context, and
a context becomes a state only if their distribution diverges enough from that of its longest
retained suffix. A context can qualify even if a shorter one did not.

A sequence is frequent if it occurs at least ``MIN_COUNT`` times, regardless of corpus size. Levels
therefore grow with the corpus, so they are materialized as tables and only their most frequent
entries are broadcast.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from curbline.distributed.lookups import apply_join_hint
from curbline.distributed.scratch import Relay, spill
from curbline.functions.sql import column_map, double, aliased_columns
from curbline.llm.blocks import Arrays, look_up, unpack_blocks
from curbline.llm.counting import frequent_keys
from curbline.llm.vocabulary import (
    END,
    MIN_COUNT,
    Vocabulary,
    count_tokens,
    training_mask,
    assign_sequential_ids,
    text_offsets,
    sum_per_text,
)

# Number of pseudo-counts from the suffix's distribution used to smooth a state's counts.
_PRIOR_DRAWS = 20
# Maximum entries broadcast per level. This saves lookups and does not affect scores.
_COMMON_ENTRIES = 500_000


@dataclass(frozen=True)
class Level:
    """The frequent sequences with contexts of ``depth`` symbols, and the contexts kept as states.

    A sequence's key is ``context_id * width + suffix_id``, where the suffix is the sequence without
    its first symbol. Both ids refer to the parent level. A state's key has suffix id 0.

    Attributes:
        entries: Rows of ``key``, ``id``, ``gain`` and a count ``n``. A state has id 1, and its gain
            is added to the next token's log10 probability. A sequence's gain is added on top.
        size: The number of sequences.
    """

    depth: int
    width: int
    entries: DataFrame
    size: int

    def applied(self, blocks: DataFrame, is_last: bool = False) -> DataFrame:
        """Apply this level to the parent level's materialized blocks, updating gains and depths.

        ``sequence`` is the id of the sequence that ends at a token, or 0 if it is not frequent.
        Only the next level reads it, so it is left at 0 when ``is_last`` is set.
        """
        entries = self._scoring_entries() if is_last else self.entries
        depth = self.depth
        width = self.width
        id_type = np.min_scalar_type(self.size)

        def get_lookup_keys(block: Arrays) -> np.ndarray:
            context_mask, sequence_mask = _candidate_masks(block, depth)
            state_keys, sequence_keys = _keys(block, depth, width)
            return np.append(
                state_keys.compress(context_mask), sequence_keys.compress(sequence_mask)
            )

        def update_block(block: Arrays, matches: Arrays) -> Arrays:
            context_idx, sequence_idx = map(
                np.flatnonzero, _candidate_masks(block, depth)
            )
            n_contexts = len(context_idx)
            n_tokens = len(block["sequence"])
            sequence = np.zeros(n_tokens, id_type)
            gain = np.zeros(n_tokens)
            sequence[sequence_idx] = matches["id"][n_contexts:]
            gain[context_idx] = matches["gain"][:n_contexts]
            gain[sequence_idx] += matches["gain"][n_contexts:]
            block["depth"][context_idx.compress(matches["id"][:n_contexts] > 0)] = depth
            gain = block["gain"] + sum_per_text(block, gain)
            return {"sequence": sequence, "depth": block["depth"], "gain": gain}

        n_keys = count_tokens(blocks) + 2 * self.size
        return look_up(
            blocks,
            entries.drop("n"),
            get_lookup_keys,
            update_block,
            n_keys,
            self._common(entries),
        )

    def _scoring_entries(self) -> DataFrame:
        """Return all states and the sequences with nonzero gain, with sequence ids set to 0."""
        is_state = f"key % {self.width} = 0"
        scoring_entries = self.entries.filter(f"{is_state} OR gain != 0")
        return scoring_entries.withColumns(column_map(id=f"bigint({is_state})"))

    @staticmethod
    def _common(entries: DataFrame) -> Arrays:
        histogram = (
            entries.groupBy("n").count().toArrow().sort_by([("n", "descending")])
        )
        counts, n_entries = (column.to_numpy() for column in histogram.columns)
        cutoff = counts[n_entries.cumsum() > _COMMON_ENTRIES].max(initial=0)
        top_entries = (
            entries.filter(f"n > {cutoff}").toArrow().sort_by([("n", "descending")])
        )
        return {name: top_entries[name].to_numpy() for name in ("key", "id", "gain")}


@dataclass(frozen=True)
class SuffixTree:
    """A fitted suffix tree: the alphabet at the root, and one level per context length."""

    alphabet: Vocabulary
    levels: tuple[Level, ...]

    def walk(self, blocks: DataFrame, relay: Relay) -> DataFrame:
        """Compute each text's ``gain`` over its base score and each token's context ``depth``."""
        blocks = relay.spill(self.alphabet.encoded(blocks))
        for level in self.levels:
            blocks = relay.spill(
                level.applied(blocks, is_last=level is self.levels[-1])
            )
        return blocks


def fit_suffix_tree(
    blocks: DataFrame, alphabet: Vocabulary, max_depth: int, relay: Relay
) -> tuple[SuffixTree, DataFrame]:
    """Fit a tree on the blocks used to build ``alphabet`` and return it with the scored blocks."""
    blocks = relay.spill(alphabet.encoded(blocks))
    levels = []
    parent_level = spill(alphabet.symbols())
    size = alphabet.size
    for depth in range(1, max_depth + 1):
        width = size + 1
        counts, size = assign_sequential_ids(
            _count_frequent_sequences(blocks, depth, width, alphabet.n_tokens)
        )
        if not size:
            break
        parent_level, entries = _build_next_level(
            parent_level, counts, width, alphabet.n_tokens
        )
        levels.append(Level(depth, width, entries, size))
        blocks = relay.spill(levels[-1].applied(blocks, is_last=depth == max_depth))
    return SuffixTree(alphabet, tuple(levels)), blocks


def _context_ids(block: Arrays, depth: int) -> np.ndarray:
    """Return the id of the ``depth``-symbol sequence before each token, or 0 if it is infrequent.

    The end symbol is also the context of a text's first word. Contexts never span texts.
    """
    context_ids = np.roll(block["sequence"], 1)
    context_ids[text_offsets(block)] = END if depth == 1 else 0
    return context_ids


def _candidate_masks(block: Arrays, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return two per-token masks: the context is frequent, and the sequence may be frequent.

    A sequence can be frequent only if both its context and its suffix are.
    """
    context_mask = _context_ids(block, depth) > 0
    return context_mask, context_mask & (block["sequence"] > 0)


def _keys(block: Arrays, depth: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the state key of each token's context and the key of the sequence ending there."""
    state_keys = np.multiply(_context_ids(block, depth), width, dtype=np.int64)
    return state_keys, np.add(state_keys, block["sequence"], dtype=np.int64)


def _count_frequent_sequences(
    blocks: DataFrame, depth: int, width: int, n_tokens: int
) -> DataFrame:
    if width**2 > np.iinfo(np.int64).max:
        raise OverflowError(f"pairs of {width - 1} sequences do not fit a 64-bit key")

    def extract_keys(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for block in unpack_blocks(batch):
            _, sequence_mask = _candidate_masks(block, depth)
            _, sequence_keys = _keys(block, depth, width)
            yield sequence_keys.compress(sequence_mask & training_mask(block))

    texts = blocks.select("held_out", "n_tokens", "sequence")
    return frequent_keys(texts, extract_keys, n_tokens, MIN_COUNT)


def _build_next_level(
    parent_level: DataFrame, counts: DataFrame, width: int, n_tokens: int
) -> tuple[DataFrame, DataFrame]:
    """Return the next level's sequences, in the schema of ``parent_level``, and its entries.

    A context is retained if its count times the Kullback-Leibler divergence from its suffix
    exceeds the Bayesian information criterion penalty for its parameters. The test uses observed
    frequencies, since a context could otherwise pass just by undoing its suffix's smoothing.
    """
    suffixes = parent_level.selectExpr(
        "id AS suffix", "frequency AS expected", "probability AS prior"
    )
    sequences = counts.selectExpr(
        "id", "n", f"key DIV {width} context", f"key % {width} suffix"
    )
    sequences = spill(sequences.join(suffixes.hint("merge"), "suffix"))
    aggregations = aliased_columns(
        n_listed="sum(n)",
        surprise="sum(n * ln(n / expected))",
        expected_rest="greatest(1 - sum(expected), 1e-15)",
        prior_rest="greatest(1 - sum(prior), 1e-15)",
        cost=f"count(*) * {double(math.log(n_tokens) / 2)}",
    )
    divergence = (
        "surprise + n_rest * ln(greatest(n_rest, 1) / expected_rest) - seen * ln(seen)"
    )
    denominator = f"(seen + {_PRIOR_DRAWS})"
    states = spill(
        sequences.groupBy("context")
        .agg(*aggregations)
        .join(
            parent_level.selectExpr("id AS context", "n AS seen").hint("merge"),
            "context",
        )
        .withColumns(column_map(n_rest="seen - n_listed"))
        .filter(f"{divergence} > cost")
        .selectExpr(
            "context",
            "seen",
            f"(n_rest / prior_rest + {_PRIOR_DRAWS}) / {denominator} escape",
        )
    )
    smoothed_prob = f"(n + {_PRIOR_DRAWS} * prior) / {denominator}"
    level = sequences.join(
        apply_join_hint(states, states.count()), "context", "left"
    ).selectExpr(
        f"context * {width} + suffix AS key",
        "id",
        "n",
        "nvl(n / seen, expected) AS frequency",
        f"nvl({smoothed_prob}, prior) AS probability",
        f"nvl(log10({smoothed_prob} / (prior * escape)), 0) AS gain",
    )
    state_entries = states.selectExpr(
        f"context * {width}", "1L", "log10(escape)", "seen"
    )
    return level.drop("key", "gain"), level.select("key", "id", "gain", "n").union(
        state_entries
    )
