"""Score texts by their likelihood under a suffix tree language model trained on the corpus.

Fluent text scores high per token and garbled text low. The tree predicts words seen at least three
times plus an unknown-word class; words within that class follow smoothed unigram frequencies.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.types import StructField, StructType

from curbline.distributed.scratch import Relay
from curbline.llm.blocks import unpack_blocks
from curbline.llm.suffix_tree import SuffixTree, fit_suffix_tree
from curbline.llm.vocabulary import build_vocabulary, sum_per_text, build_token_blocks

MAX_DEPTH = 3

_SCORE_SCHEMA = (
    "held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint,"
    " base_score double, score double, mean_depth double"
)


def fit_and_score(
    docs_df: DataFrame, held_out: Column | None = None, max_depth: int = MAX_DEPTH
) -> tuple[SuffixTree, DataFrame]:
    """Train on documents that are not held out; return the model and scores for all documents.

    The scores match :func:`score_documents`, with an added ``held_out`` column. Training rows are
    not deduplicated. If the training set is empty, every score is zero.

    Args:
        held_out: Predicate selecting documents to exclude from training. Null is treated as false.
        max_depth: Maximum context length in words.
    """
    relay = Relay(bucket_by="block")
    blocks_df = build_token_blocks(docs_df, coalesce(lit(held_out), lit(False)), relay)
    model, scored_df = fit_suffix_tree(
        blocks_df, build_vocabulary(blocks_df), max_depth, relay
    )
    return model, _compute_document_scores(scored_df, model.alphabet.n_tokens)


def score_documents(docs_df: DataFrame, model: SuffixTree) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the log10 probability of its words and end token.

    ``base_score`` is the unigram-only score. ``n_known`` counts how many of the ``n_tokens`` were
    seen among the model's ``train_tokens``, and ``mean_depth`` is the mean context length used. A
    null or empty text has only the end token. Null and duplicate ids are passed through. Long texts
    are not truncated, other columns are ignored, and empty input produces no rows.
    """
    relay = Relay(bucket_by="block")
    scored_df = model.walk(build_token_blocks(docs_df, lit(True), relay), relay)
    return _compute_document_scores(scored_df, model.alphabet.n_tokens).drop("held_out")


def _compute_document_scores(scored_df: DataFrame, train_tokens: int) -> DataFrame:
    def unpack_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_ids, block in zip(batch["doc_id"], unpack_blocks(batch)):
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids.values,
                        **{
                            name: block[name]
                            for name in ("held_out", "n_tokens", "n_known")
                        },
                        "train_tokens": np.full(len(doc_ids), train_tokens),
                        "base_score": block["base_score"],
                        "score": block["base_score"] + block["gain"],
                        "mean_depth": sum_per_text(block, block["depth"])
                        / block["n_tokens"],
                    }
                )

    id_field = StructField("doc_id", scored_df.schema["doc_id"].dataType.elementType)
    return scored_df.mapInArrow(
        unpack_scores, StructType([id_field, *StructType.fromDDL(_SCORE_SCHEMA)])
    )
