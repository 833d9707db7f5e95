"""Predefined corpus queries. Each takes ``(spark, data_dir)`` and processes a full table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, octet_length, sha2, size

from tallyhouse.llm import bpe, languages, neighbours, packing
from tallyhouse.llm.exact_copies import find_exact_duplicates, text_digest
from tallyhouse.llm.licences import RESULT_COLUMNS, scan_licences
from tallyhouse.llm.near_copies import find_near_duplicates
from tallyhouse.llm.pseudonyms import pseudonymise
from tallyhouse.llm.repeats import remove_duplicate_substrings
from tallyhouse.llm.vocabularies import resolve_tokenizer_path, load_word_pieces
from tallyhouse.llm.word_pieces import COUNT_COLUMNS, count_tokens
from tallyhouse.sources.tables import table_path

PSEUDONYM_KEY_CONF = "spark.tallyhouse.pseudonyms.secret"
DEMO_KEY = "a public key, for trying the job out"

NEAR_DUPLICATE_PERCENT = 85
END_OF_DOCUMENT = 2


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all columns of the ``documents`` table in ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the pseudonymisation key from the session config.

    Falls back to the public demo key, which lets anyone reverse the pseudonyms.
    """
    return spark.conf.get(PSEUDONYM_KEY_CONF, DEMO_KEY)


def is_held_out() -> Column:
    """Check whether a document is in the one-third holdout set for language identification."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def train_corpus_language_filters(docs: DataFrame) -> languages.LanguageFilters:
    """Train language filters on the labelled documents outside the holdout set."""
    return languages.train_language_filters(docs.filter(~is_held_out()))


def pack_documents(docs: DataFrame) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each piece's position and checksum."""
    pieces = packing.tokenise_and_split(
        docs, resolve_tokenizer_path("word_bpe_49k.json"), END_OF_DOCUMENT
    )
    checksum = crc32("ids").alias("ids_crc32")
    return packing.pack_pieces(
        pieces.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def pseudonymised_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymise the PII in each text and report the number and types of values replaced."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return pseudonymise(docs, get_pseudonym_key(spark))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's byte-level BPE token count and digests of its ids and decoded text."""
    tokenizer_path = resolve_tokenizer_path("byte_bpe_50k.json")
    return bpe.encode_and_decode(
        read_documents(spark, data_dir), tokenizer_path
    ).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the approximate top 20 neighbours by inner product for each id divisible by 20."""
    vectors = spark.read.parquet(table_path(data_dir, "embeddings"))
    index = neighbours.build_index(vectors)
    return neighbours.nearest_neighbours(index, vectors.filter("vec_id % 20 = 0"), k=20)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its exact-duplicate group, ignoring whitespace."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    groups_df = find_exact_duplicates(docs.withColumn("text_sha256", text_digest()))
    return groups_df.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a connected component of near-duplicates.

    Documents are linked if their five-word shingles have a Jaccard similarity of at least 85%.
    """
    return find_near_duplicates(
        read_documents(spark, data_dir), percent=NEAR_DUPLICATE_PERCENT
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings that also occur in an earlier document.

    Returns each document's removal counts and a digest of its remaining text.
    """
    deduplicated_df = remove_duplicate_substrings(
        read_documents(spark, data_dir), min_length=50
    )
    return deduplicated_df.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's predicted language, score and holdout flag."""
    docs = read_documents(spark, data_dir)
    predictions_df = languages.identify_languages(
        docs, train_corpus_language_filters(docs)
    )
    return predictions_df.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words, greedy word pieces and unknown words per text with a 32,000-piece vocabulary."""
    vocabulary = load_word_pieces(resolve_tokenizer_path("piece_bpe_32k.model"))
    return count_tokens(read_documents(spark, data_dir), vocabulary).select(
        "doc_id", *COUNT_COLUMNS
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split all documents into pieces and pack them into sequences of at most 4,096 tokens."""
    return pack_documents(read_documents(spark, data_dir))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licences, their most restrictive family and the matching sentences."""
    return scan_licences(read_documents(spark, data_dir)).select(
        "doc_id", *RESULT_COLUMNS
    )
