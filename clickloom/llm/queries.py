"""Queries that run the corpus operators on stored tables. Each takes a Spark session and the data directory.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic), ``pages``
(page_id, url) and ``embeddings`` (vec_id, embedding, label).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_size, coalesce, col, crc32, floor, length, log2

from clickloom.llm.embedding_dedup import embedding_components
from clickloom.llm.exact_dedup import ExactDedup
from clickloom.llm.language_id import LanguageModel, train_language_id
from clickloom.llm.mixing import TemperatureMix, word_count
from clickloom.llm.ngram_join import NgramJoin
from clickloom.llm.quality import train_quality
from clickloom.llm.sentence_pieces import SentencePieces
from clickloom.llm.token_counts import TokenCounter
from clickloom.llm.toxicity import train_toxicity
from clickloom.llm.url_filter import RULE_SCHEMA, apply_url_rules
from clickloom.sources.tables import from_rows, table_path

URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]
TOXICITY_THRESHOLD = 0.7
QUALITY_THRESHOLD = 0.5
KEEP_LATEST_DEDUP = ExactDedup(keep="largest")
TRAINING_MIX = TemperatureMix(entropy=0.99, max_epochs=2, budget=0.8)


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``doc_id, held_out, score, predicted`` per document, holding out a third of the labels from training."""
    docs = read_corpus(spark, data_dir)
    held_out = _in_fold(1, of=3)
    model = train_toxicity(
        docs, _read_labels(spark, data_dir, "toxic").filter(~held_out)
    )
    return _predict_held_out(docs, held_out, model.score("text"), TOXICITY_THRESHOLD)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score quality in the same way as :func:`toxicity_scores`. The only metadata is the log2-bucketed length."""
    docs = read_corpus(spark, data_dir)
    held_out = _in_fold(1, of=3)
    metadata = [floor(log2(coalesce("n_chars", length("text"))))]
    model = train_quality(
        docs, _read_labels(spark, data_dir, "quality").filter(~held_out), metadata
    )
    return _predict_held_out(
        docs, held_out, model.score("text", metadata), QUALITY_THRESHOLD
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, returning ``doc_id, held_out, lang_pred, score``."""
    docs = read_corpus(spark, data_dir)
    prediction = language_model(docs).identify("text").alias("found")
    scored = docs.select("doc_id", _in_fold(0, of=5).alias("held_out"), prediction)
    return scored.select(
        "doc_id", "held_out", col("found.lang").alias("lang_pred"), "found.score"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply ``URL_RULES``, returning ``page_id, host, path, rule, verdict`` per page. Unmatched URLs are allowed."""
    verdicts = apply_url_rules(
        read_corpus(spark, data_dir, "pages"), from_rows(spark, URL_RULES, RULE_SCHEMA)
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, marking the largest id in each group as kept."""
    return KEEP_LATEST_DEDUP.groups(read_corpus(spark, data_dir))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and match count, using a Jaccard threshold of 0.8 on word 5-grams."""
    return NgramJoin().classes(read_corpus(spark, data_dir))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's connected component and match count, using a cosine threshold of 0.93 within each label."""
    return embedding_components(
        read_corpus(spark, data_dir, "embeddings"), 0.93, within=["label"]
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``doc_id, source, n_tokens, weight, epoch, progress`` per document occurrence in ``TRAINING_MIX``."""
    return (
        mix(read_corpus(spark, data_dir))
        .select("doc.doc_id", "doc.source", "*")
        .drop("doc")
    )


def token_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and the tree used to update it incrementally after edits."""
    return TokenCounter.load().build_index(read_corpus(spark, data_dir))


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document with a round-trip check; see :func:`encode_and_check`."""
    return encode_and_check(read_corpus(spark, data_dir))


def language_model(docs: DataFrame) -> LanguageModel:
    """Train a language ID model on the documents' declared languages, holding out a fifth of the documents."""
    return train_language_id(docs.filter(~_in_fold(0, of=5)))


def mix(docs: DataFrame) -> DataFrame:
    """Apply ``TRAINING_MIX`` to the documents, measuring their size by word count."""
    return TRAINING_MIX.realise(docs, word_count("text"))


def encode_and_check(docs: DataFrame) -> DataFrame:
    """Encode each row, returning ``doc_id, source, n_pieces, ids, round_trip``.

    ``round_trip`` is true if the ids decode to the original text.
    """
    encoded = SentencePieces.load().encode(
        docs.select("doc_id", "source", "text"), check="round_trip"
    )
    return encoded.select(
        "doc_id", "source", array_size("ids").alias("n_pieces"), "ids", "round_trip"
    )


def _in_fold(fold: int, of: int) -> Column:
    """Check whether a document is in ``fold``, given ``of`` deterministic folds. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _read_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    return read_corpus(spark, data_dir, "labels").select(
        "doc_id", col(label_col).alias("label")
    )


def _predict_held_out(
    docs: DataFrame, held_out: Column, score: Column, threshold: float
) -> DataFrame:
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
