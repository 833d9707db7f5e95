"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages
except the last return the columns of ``documents``.

The first stage drops null texts and texts without letters, and the second drops duplicate rows.
Nulls in other columns and any extra columns pass through, except that ``n_chars`` is recomputed.
Texts are never truncated, ties are broken by the smallest id, and empty input gives empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from tallyhouse.llm import plans
from tallyhouse.llm.exact_copies import drop_exact_duplicates
from tallyhouse.llm.languages import filter_by_language_score
from tallyhouse.llm.near_copies import drop_near_duplicates
from tallyhouse.llm.pseudonyms import pseudonymise_text
from tallyhouse.sources.scratch import stored


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train language filters on the labelled documents and drop texts that match no language.

    Documents with a null label are excluded from training but still scored. If all labels are
    null, no language is learned and the result is empty.
    """
    return filter_by_language_score(docs, plans.train_corpus_language_filters(docs))


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest, then the smallest id.

    Null, empty and blank texts compare equal. Null ids sort last, and identical rows are kept once.
    """
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster documents sharing 80% of their five-word shingles and keep the smallest id in each.

    Rows with a null id or no words are retained, as are all rows that share a retained id.
    """
    return drop_near_duplicates(docs, percent=80)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymise PII in each text and recompute ``n_chars``. Null texts stay null."""
    pseudonymised = pseudonymise_text(col("text"), plans.get_pseudonym_key(spark)).text
    return docs.withColumn("text", pseudonymised).withColumn(
        "n_chars", length("text").cast("long")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack their chunks into sequences of 4,096 tokens.

    Each row is one document. A null or empty text yields one chunk: the end-of-document token.
    """
    return plans.pack_documents(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", keep_one_exact_copy),
    ("near_dedup", keep_one_near_copy),
    ("pii", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet."""
    docs = plans.read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
