"""Predefined ``(spark, data_dir)`` queries that apply each operator to a full corpus table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length

from barloom.llm.chat_formatting import format_chats, link_replies
from barloom.llm.decontamination import find_leaks
from barloom.llm.html_extraction import train_page_model
from barloom.llm.mixing import plan_mixture
from barloom.llm.near_duplicates import find_near_duplicates
from barloom.llm.quality import train_quality
from barloom.llm.sketches import SimilarityConfig
from barloom.llm.starter_pages import starter_pages
from barloom.llm.starter_urls import starter_urls
from barloom.llm.tables import (
    BENCHMARK,
    CONVERSATIONS,
    DOCUMENTS,
    EMBEDDINGS,
    LABELS,
    PAGES,
)
from barloom.llm.token_counts import length_histogram
from barloom.llm.top_k import quantise, top_k
from barloom.llm.toxicity import train_toxicity
from barloom.llm.url_filter import UrlRule, classify_urls, train_url_model

# Minimum scores (inclusive) for classifying a document as high quality or toxic.
QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5
SOURCE_WEIGHTS = (5, 2, 1)
URL_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per document and benchmark item it contains, verbatim or paraphrased."""
    return find_leaks(DOCUMENTS.read(spark, data_dir), BENCHMARK.read(spark, data_dir))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate words per document for a mixture of 150% of the corpus, capped at two epochs."""
    return plan_mixture(DOCUMENTS.read(spark, data_dir), SOURCE_WEIGHTS)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents by linking pairs with Jaccard similarity >= 0.85 on 3-word shingles."""
    config = SimilarityConfig(shingle_words=3, threshold=0.85)
    return find_near_duplicates(DOCUMENTS.read(spark, data_dir), config).drop("n_rows")


def reply_ordered_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as ChatML in reply order, with quoted text removed."""
    return format_chats(link_replies(CONVERSATIONS.read(spark, data_dir)))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text and its length in code points."""
    text = train_page_model(starter_pages(spark)).main_text("html")
    pages = PAGES.read(spark, data_dir).select("page_id", "url", text.alias("text"))
    return pages.withColumn("n_chars", length("text").cast("long"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, using the model when no rule matches."""
    model = train_url_model(starter_urls(spark))
    classified = classify_urls(PAGES.read(spark, data_dir), model, URL_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_score"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic, training without held-out labels."""
    docs = DOCUMENTS.read(spark, data_dir)
    model = train_toxicity(docs, training_labels(spark, data_dir))
    return _score_documents(docs, model.score("text"), TOXICITY_THRESHOLD)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of every twentieth embedding by quantised inner product."""
    vectors = EMBEDDINGS.read(spark, data_dir).withColumn(
        "vector", quantise("embedding", 64)
    )
    return top_k(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


def token_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents per token length, and the tokens kept when truncating at that length."""
    return length_histogram(DOCUMENTS.read(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of high quality, training without held-out labels."""
    docs = DOCUMENTS.read(spark, data_dir)
    model = train_quality(docs, training_labels(spark, data_dir))
    return _score_documents(docs, model.score("text"), QUALITY_THRESHOLD)


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training split of the labels, holding out 20% for evaluation."""
    return LABELS.read(spark, data_dir).filter(~_is_held_out())


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0


def _score_documents(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored = docs.select(
        "doc_id", _is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
