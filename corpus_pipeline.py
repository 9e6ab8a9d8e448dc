"""From raw documents to packed training sequences.

Stages run in order; each works on all that the one before it kept, and each result is
stored, so a lost executor costs at most one stage. All stages but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.llm.decontamination import drop_contaminated
from fleetlens.llm.near_duplicates import keep_one_of_each
from fleetlens.llm.packing import packed_sequences
from fleetlens.llm.quality_rules import keep_good
from fleetlens.llm.secret_links import mask_secrets
from fleetlens.llm.tables import read_documents, stored

STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each),
    ("benchmark passages", drop_contaminated),
    ("secrets", mask_secrets),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Places of all token pieces of the cleaned corpus in training sequences."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
