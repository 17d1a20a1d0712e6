"""From raw documents to token ids: one cleaning step after the other, each written before the next begins.

``run(spark, data_dir)`` reads ``documents`` from a folder of tables and returns
the encoded rows.  Every stage takes ``(spark, docs, data_dir)`` and returns a
DataFrame; all but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewlog.llm import byte_bpe, contamination, language, near_copies, personal_data
from viewlog.sources.state import materialize
from viewlog.sources.tables import read_table

STAGES = [
    ("language identification", language.keep_identified),
    ("near copies", near_copies.keep_one_of_each),
    ("benchmark decontamination", contamination.drop_contaminated),
    ("personal data", personal_data.redact_documents),
    ("byte-level BPE", byte_bpe.encode_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored as Parquet in the shared checkpoint folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
