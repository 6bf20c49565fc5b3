"""Small test corpora. All text is synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
# Names that collide with the operators' output or intermediate columns.
CLASHING_COLUMNS = (
    "doc score spans ids lines kept found fingerprint component_id text_hash n_words row key n x"
    " cohort queue label host rule verdict block part held_out"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two Words",
    "ÉCLAIR éclair İstanbul STRAẞE ΟΔΟΣ \U0001f600\U0001f600 no\u00a0break\u2003here \x00 \x1c\x85",
    "\n\nline between blanks\r\n\n",
    "<|endoftext|> it's e\u0301 J\u030c",
    "x" * 3000,
    "again " * 300,
]


def generate_text(seed, n_words=60, vocab_size=2000):
    """Generate lines of synthetic words with a Zipf-like frequency distribution."""
    rng = random.Random(seed)
    syllables = "ba ke li mo nu ra se ti vo zu".split()
    word_ids = (int(vocab_size ** rng.random()) for _ in range(n_words))
    words = [
        "".join(syllables[int(digit)] for digit in str(word_id)) for word_id in word_ids
    ]
    lines = (" ".join(words[start : start + 20]) for start in range(0, n_words, 20))
    return "\n".join(f"{line.capitalize()}." for line in lines)


def make_document_table(texts, ids=None, langs=None, sources=None):
    """Build an Arrow table of documents with ``CLASHING_COLUMNS``. IDs default to a sequence."""
    columns = {
        "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        "lang": pa.array(langs or ["en"] * len(texts), pa.string()),
        "source": pa.array(sources or ["web"] * len(texts), pa.string()),
        "n_chars": pa.array(
            [None if text is None else len(text) for text in texts], pa.int64()
        ),
    }
    return with_clashing_columns(pa.table(columns))


def with_clashing_columns(table):
    for name in CLASHING_COLUMNS:
        table = table.append_column(
            name, pa.array([f"own {name}"] * len(table), pa.string())
        )
    return table


def documents(spark, texts, **columns):
    return spark.createDataFrame(make_document_table(texts, **columns)).coalesce(2)


def write_data_folder(data_dir, **tables):
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def rows(df, *columns):
    """Collect a DataFrame's rows as sorted tuples, with nulls last."""
    return sort_rows(map(tuple, df.select(*columns or "*").collect()))


def sort_rows(tuples):
    return sorted(tuples, key=lambda row: [(value is None, value) for value in row])
