"""Sequence packing: exact token round trips, and scheduling against an iterative reference."""

import os
import random
import zlib
from collections import Counter, defaultdict
from string import ascii_letters

import numpy as np
import pytest
from tokenizers import Tokenizer

from curbline.llm import queries
from curbline.llm.packing import assemble_sequences, pack_documents
from curbline.llm.round_robin import DeficitRoundRobin
from curbline.llm.texts import to_utf8_bytes
from curbline.llm.tokenizing import TokenEncoder
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    write_data_folder,
    make_document_table,
    documents,
    generate_text,
    rows,
)


@pytest.fixture(scope="module")
def encoder():
    return queries.load_word_encoder()


def encode_texts(texts, file=queries.TOKENIZER_FILE):
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{file}")
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]


def reference_deficit_round_robin(lengths, weights, window, packet):
    """Simulate deficit round robin and return the queue index of each token in the stream."""
    uncredited = np.array(lengths, float)
    pending = list(lengths)
    deficits, stream = np.zeros(len(lengths)), []
    while any(pending):
        budget = window
        while (
            budget > 1e-9 and (active := np.array(weights) * (uncredited > 1e-9)).any()
        ):
            quanta = np.minimum(budget * active / active.sum(), uncredited)
            deficits = deficits + quanta
            uncredited = uncredited - quanta
            budget = budget - quanta.sum()
        for queue in range(len(lengths)):
            while 0 < (size := min(packet, pending[queue])) <= round(deficits[queue]):
                stream += [queue] * size
                pending[queue] -= size
                deficits[queue] -= size
    return stream


@pytest.mark.parametrize("packet", [1, 7, 64])
def test_closed_form_schedule_matches_iterative_reference(packet):
    lengths = [3000, 517, 1203, 2, 40]
    weights = [0.3141, 0.4142, 0.2718, 1e-4, 1e-7]
    schedule = DeficitRoundRobin(lengths, weights, 64, packet)
    stream = np.array(reference_deficit_round_robin(lengths, weights, 64, packet))
    for queue, length in enumerate(lengths):
        positions = schedule.position(np.full(length, queue), np.arange(length))
        assert positions.tolist() == np.flatnonzero(stream == queue).tolist()


def test_schedule_is_contiguous_at_large_offsets():
    lengths = [3 * 10**13 + 1, 10**13 + 7, 2 * 10**12]
    schedule = DeficitRoundRobin(lengths, lengths, 4096, 16)
    queues = np.arange(3)
    begin, end = (
        schedule.sent(queues, np.array(n)) for n in (9 * 10**9, 9 * 10**9 + 3)
    )
    tokens = np.concatenate([np.arange(a, b) for a, b in zip(begin, end)])
    positions = schedule.position(np.repeat(queues, end - begin), tokens)
    assert sorted(positions) == list(range(begin.sum(), end.sum()))


def test_packs_each_token_once_and_fills_sequences(scattered, tmp_path):
    texts = [
        *(generate_text(n, 20 + n) for n in range(120)),
        *EDGE_CASE_TEXTS,
        generate_text(0, 6000),
    ]
    sources = [["web", "web", "books", None, "it's"][n % 5] for n in range(len(texts))]
    folder = write_data_folder(
        tmp_path, documents=make_document_table(texts, sources=sources)
    )
    pieces = queries.packed_pieces(scattered, folder).collect()
    ids = encode_texts(texts)

    doc_offsets, seq_lengths = Counter(), Counter()
    for piece in sorted(pieces, key=lambda p: p.start):
        token_ids = ids[piece.doc_id][piece.start : piece.start + piece.length]
        assert (piece.start, piece.doc_tokens) == (
            doc_offsets[piece.doc_id],
            len(ids[piece.doc_id]),
        )
        assert token_ids and piece.ids_crc32 == zlib.crc32(
            np.array(token_ids, "<u4").tobytes()
        )
        doc_offsets[piece.doc_id] += piece.length
    assert [doc_offsets[n] for n in range(len(texts))] == [
        len(token_ids) for token_ids in ids
    ]
    for piece in sorted(pieces, key=lambda p: p.offset):
        assert piece.offset == seq_lengths[piece.sequence_id]
        seq_lengths[piece.sequence_id] += piece.length
    n_full, remainder = divmod(doc_offsets.total(), 4096)
    assert [seq_lengths[n] for n in range(len(seq_lengths))] == [4096] * n_full + [
        remainder
    ]


def test_windows_match_mixture_weights_under_any_partitioning(
    spark, scattered, encoder
):
    texts = [generate_text(n) for n in range(240)]
    sources = ["web", "web", "books", "code"] * 60
    options = {"mixture": {"books": 0.5, "code": 0.1}, "window": 256, "packet": 2}
    pieces = pack_documents(
        documents(spark, texts, sources=sources), encoder, **options
    ).collect()
    repartitioned_df = documents(scattered, texts, sources=sources).repartition(5)
    assert rows(pack_documents(repartitioned_df, encoder, **options)) == sorted(pieces)

    windows = defaultdict(Counter)
    for piece in pieces:
        windows[piece.sequence_id][piece.source] += piece.length
    books_end = max(
        n for n, source_counts in windows.items() if "books" in source_counts
    )
    assert books_end > 20
    for n in range(books_end - 1):
        assert windows[n] == pytest.approx(
            {"books": 128, "code": 25.6, "web": 102.4}, abs=6
        )
    assert windows[books_end + 2] == pytest.approx({"code": 51.2, "web": 204.8}, abs=6)
    drift = sum(windows[n]["code"] - 25.6 for n in range(books_end - 1))
    assert abs(drift) <= 2


def test_handles_null_and_duplicate_ids_and_more_sources_than_queues(spark, encoder):
    texts = [generate_text(1)] * 6
    sources = ["a", "a", "b", "c", "d", None]
    docs = documents(spark, texts, ids=[1, 1, None, None, 2, 3], sources=sources)
    pieces_df = pack_documents(docs, encoder, window=64, max_queues=2)
    sequences = rows(
        assemble_sequences(pieces_df, 64, pad_id=99_999), "sequence_id", "ids"
    )
    stream = np.frombuffer(b"".join(ids for _, ids in sequences), "<u4")
    assert sorted(stream[stream != 99_999]) == sorted(sum(encode_texts(texts), []))


@pytest.mark.parametrize(("n_words", "width"), [(2, 16), (3, 4), (15, 16)])
def test_sequence_is_padded_unless_length_is_power_of_two(
    spark, encoder, n_words, width
):
    pieces_df = pack_documents(documents(spark, ["a " * n_words]), encoder, window=16)
    ((n_tokens, ids),) = rows(assemble_sequences(pieces_df, 16), "n_tokens", "ids")
    padding = [0] * (width - n_tokens)
    assert (
        np.frombuffer(ids, "<u4").tolist()
        == encode_texts(["a " * n_words])[0] + padding
    )


def test_per_word_encoding_matches_full_text_encoding(spark, encoder):
    rng = random.Random(0)
    # Sample from all code points below U+0560, including combining marks, in random contexts.
    extras = [
        " ",
        "\n",
        "'s",
        "'",
        ".",
        "!?",
        "<|endoftext|>",
        "7",
        "\u00a0",
        "\u6f22",
    ] * 60
    parts = [*map(chr, range(0x560)), *extras, *ascii_letters * 20]
    texts = ["".join(rng.choices(parts, k=200)) for _ in range(1000)]
    encoded_df = documents(spark, texts).select(
        "doc_id", encoder.encoded(spark, to_utf8_bytes())
    )
    actual = [np.frombuffer(ids, encoder.dtype).tolist() for _, ids in rows(encoded_df)]
    assert actual == encode_texts(texts)


def test_whitespace_preserving_tokenizer_requires_full_text(spark):
    path = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    text = "Two  words\n"
    with pytest.raises(ValueError, match="whole texts"):
        TokenEncoder(path, 2, by_word=True)
    ((ids,),) = rows(
        pack_documents(documents(spark, [text]), TokenEncoder(path, 2)), "ids"
    )
    assert [np.frombuffer(ids, "<u4").tolist()] == encode_texts(
        [text], "byte_bpe_50k.json"
    )


def test_empty_input(spark, encoder):
    assert pack_documents(documents(spark, []), encoder).collect() == []


def test_packs_sources_with_invalid_utf8_names(spark):
    # Deliberately corrupt: both source names are single bytes that never occur in UTF-8.
    docs = spark.range(2).selectExpr(
        "id doc_id", "'' text", "string(unhex(hex(254 + id))) source"
    )
    pieces_df = pack_documents(docs, queries.load_word_encoder())
    assert rows(pieces_df, "doc_id", "source", "length") == [
        (0, "\ufffd", 1),
        (1, "\ufffd", 1),
    ]
