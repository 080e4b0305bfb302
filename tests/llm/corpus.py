"""Small test corpora. All text here is synthetic."""

import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from skytally.llm.queries import TOKENIZER

# Names that operators use for intermediate and output columns, plus one that needs quoting.
CLASHING_COLUMNS = (
    "row row_ key found place group base start stop first count host rejected dropped copy document size shard slot "
    "score passages secrets n_lines n_dropped n_words kept kept_bytes ids offset component toxic weight a.b"
).split()


def generate_text(seed, n_words):
    """Generate random words, so that texts with different seeds share no long word sequence."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdeghiklmnorstué", k=rng.randint(2, 7)))
        for _ in range(n_words)
    )


def make_edge_case_documents():
    """Build documents with nulls, empty and very long texts, duplicate rows, a duplicate ID and unusual characters."""
    shared_text = "\n".join(generate_text(line, 30) for line in range(4))
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\v\f"),
        (4, "word"),
        (5, shared_text),
        (5, shared_text),
        (6, shared_text.upper()),
        (None, shared_text),
        (None, None),
        (7, generate_text(10, 40)),
        (7, generate_text(11, 40)),
        (8, "\n".join(generate_text(100 + line, 100) for line in range(1200))),
        (9, "a" * 3000),
        (10, "spam eggs " * 500),
        (11, "\x00 😀😀 naïve café İ   " + generate_text(12, 90)),
        (-(2**63), f"{generate_text(13, 5)}\n{shared_text}\n\n"),
        (2**63 - 1, f"  {shared_text}\r\n{shared_text}"),
    ]


def make_documents_df(
    spark, docs, id_column="doc_id", text_column="text", partitions=3
):
    ids = pa.array([doc[0] for doc in docs], pa.int64())
    texts = pa.array([doc[1] for doc in docs], pa.string())
    return spark.createDataFrame(
        pa.table({id_column: ids, text_column: texts})
    ).repartition(partitions)


def with_clashing_columns(df):
    return df.select("*", *(F.lit("mine").alias(name) for name in CLASHING_COLUMNS))


def assert_columns_preserved(result_df, replaced):
    """Assert that every clashing column not in `replaced` appears exactly once with its values unchanged."""
    assert len(set(result_df.columns)) == len(result_df.columns)
    preserved_cols = [f"`{name}`" for name in CLASHING_COLUMNS if name not in replaced]
    assert {tuple(row) for row in result_df.select(*preserved_cols).collect()} == {
        ("mine",) * len(preserved_cols)
    }


def read_rows(data_dir, name="documents", columns=("doc_id", "text")):
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def tokenizer_file(name=TOKENIZER):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
